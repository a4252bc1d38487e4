"""Data sources: Parquet tables (batch or streaming) and CSV files."""
