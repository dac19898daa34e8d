"""Source-agnostic DataFrame transformations."""
