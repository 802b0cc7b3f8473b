"""Reusable DataFrame transformations that stay distributed when run sizes are heavily skewed."""
