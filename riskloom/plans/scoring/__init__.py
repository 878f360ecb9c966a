"""Queries and reference SQL for decoding and scoring requests and decisions."""
