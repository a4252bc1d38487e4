"""Batch jobs, grouped by topic. Each takes a SparkSession and a source, and returns a DataFrame."""
