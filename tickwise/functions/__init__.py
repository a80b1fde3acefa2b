"""Column-level functions: JSON field coercions, exact decimals, time and wire helpers."""
