"""Customer and demand models, and their evaluation metrics."""
