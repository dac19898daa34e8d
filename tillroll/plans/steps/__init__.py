"""Jobs that run a single step of the daily load over a full feed, so its output can be inspected."""
