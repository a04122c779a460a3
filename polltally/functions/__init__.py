"""Column expressions for post text, keys and stored comments."""
