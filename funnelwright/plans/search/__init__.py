"""Search term and paid keyword analysis."""
