"""The boosted-tree fraud model: inputs, scoring, training, evaluation and the registry."""
