"""Import and export jobs for CSV files and SQL databases."""
