"""Incremental jobs that process arriving order files exactly once, even across restarts."""
