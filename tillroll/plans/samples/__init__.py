"""Jobs that generate synthetic inputs or sample existing ones for testing a load."""
