"""Reports on stay outcomes beyond adoption."""
