"""Queries and plain SQL for the scoring service's request log."""
