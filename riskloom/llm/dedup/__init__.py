"""Passage-level deduplication for text corpora."""
