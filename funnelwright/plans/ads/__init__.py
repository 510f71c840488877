"""Jobs that analyze ad platform statistics and link them to spend."""
