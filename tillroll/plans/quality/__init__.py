"""Data quality checks for the input files and the warehouse."""
