"""Maintenance jobs that keep stored tables up to date and deduplicated."""
