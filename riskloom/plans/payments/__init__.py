"""Queries and reference SQL for payment ingestion and delivery."""
