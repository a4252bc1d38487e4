"""Data tests and data quality reports for the cleaning and pairing steps."""
