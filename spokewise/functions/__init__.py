"""Column functions for distances, field parsing, UTC date arithmetic and report formatting."""
