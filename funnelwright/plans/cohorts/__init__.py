"""Cohort analysis of conversion lag and the maturity of recent months."""
