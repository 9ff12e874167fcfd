"""Column-level helpers: validity, rounding, keyed randomness, windows and statistics."""
