"""General-purpose DataFrame transformations and game analytics."""
