"""Skew-resistant joins, window aggregations, pair counts and graph algorithms."""
