"""Reusable DataFrame operators: case-insensitive grouping, reshaping, ranking, stacking."""
