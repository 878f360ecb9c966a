"""Queries and reference SQL for card and merchant profiles."""
