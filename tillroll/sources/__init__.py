"""Data sources and sinks: files, stored tables, the staging area and databases."""
