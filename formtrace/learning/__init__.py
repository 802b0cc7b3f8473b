"""Models trained on sensor readings, and similarity search across runs."""
