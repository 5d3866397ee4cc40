"""Reusable DataFrame transformations, from raw text parsing to skew-resistant ranking and search."""
