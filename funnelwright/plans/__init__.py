"""Batch jobs. Each takes a SparkSession and a dataset and returns a DataFrame."""
