"""Queries and reference SQL for drift, data quality and fraud rate monitoring."""
