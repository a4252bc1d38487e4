"""Approximate data profiling with fixed-size sketches, for tables too large to count exactly."""
