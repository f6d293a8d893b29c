"""Clean and validate raw records, and assign their keys."""
