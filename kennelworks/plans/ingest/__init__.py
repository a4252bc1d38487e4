"""Ingest CSV files into the raw tables and extract a test sample from them."""
