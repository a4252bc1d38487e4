"""Shelter occupancy and capacity over time."""
