"""Queries and reference SQL for the online linear model and the threshold bandit."""
