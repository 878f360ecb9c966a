"""Queries and plain SQL for shadow models and the model lifecycle."""
