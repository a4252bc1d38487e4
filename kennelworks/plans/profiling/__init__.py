"""Exact profiles of the raw tables."""
