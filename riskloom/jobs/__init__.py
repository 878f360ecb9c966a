"""Batch jobs. Each takes input and output locations, writes its results and is safe to rerun."""
