"""Queries and plain SQL for per-card velocity features."""
