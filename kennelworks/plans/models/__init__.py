"""Definitions, data tests and builds for the six warehouse models."""
