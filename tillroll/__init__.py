"""Load a shop's daily customer and order files into a warehouse table, maintain the table, and report on it."""
