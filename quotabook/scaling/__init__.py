"""Skew-resistant joins, ordered scans, row numbering and grouping."""
