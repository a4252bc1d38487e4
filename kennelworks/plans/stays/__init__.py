"""Reports on length of stay and repeat intakes."""
