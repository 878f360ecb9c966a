"""Exact similarity joins and searches."""
