"""Queries and plain SQL for training data preparation and model training."""
