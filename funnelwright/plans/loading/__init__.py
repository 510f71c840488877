"""Ingestion of raw exports into typed tables, and updates to stored tables."""
