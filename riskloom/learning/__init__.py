"""Online learning from feedback: the linear model and the threshold bandit."""
