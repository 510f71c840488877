"""Audits of input data and rules, and reconciliations between reports."""
