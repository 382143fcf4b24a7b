"""Skew-resistant operators for deduplication, lookup joins, row numbering and ordered series."""
