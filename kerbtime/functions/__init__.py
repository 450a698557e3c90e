"""Column expressions for timestamps, scheduled times, keys, coordinates and raw text."""
