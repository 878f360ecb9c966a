"""Queries and reference SQL for model evaluation and comparison."""
