"""Incrementally update stored tables with new and corrected records."""
