"""Breed name standardization and discovery of missing rules."""
