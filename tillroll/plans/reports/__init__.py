"""Reports on the warehouse."""
