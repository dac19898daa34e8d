"""Jobs that train models on the order history."""
