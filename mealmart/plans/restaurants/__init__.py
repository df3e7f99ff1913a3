"""Reports about restaurants."""
