"""Person-level analyses across lead records."""
