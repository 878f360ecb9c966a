"""Weakly supervised span classifier, trained from labeler votes without ground-truth labels.

Spark counts each combination of kind, votes and shape in the corpus. There are at most 10 * 3^6 * 2^3
combinations regardless of corpus size, and their counts suffice to fit both the label model and the classifier.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.privacy.candidates import KINDS
from riskloom.llm.privacy.expressions import let
from riskloom.llm.privacy.labelers import LABELERS

# Prior accuracy of a labeler, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.8, 20
# Probability that a candidate is PII when every labeler abstains.
NO_VOTE_PROBABILITY = 0.05

_L2_PENALTY = 10.0
_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-9
_SHAPE_PATTERNS = {"value": (r"[ ().-]", r"^.{17}"), "before": (r"""[:=]\s*["']?\z""",)}
_NUM_FEATURES = len(LABELERS) + 1 + len(KINDS) + sum(map(len, _SHAPE_PATTERNS.values()))


class SpanModel(NamedTuple):
    """Each labeler's estimated reliability, and the weights of a logistic classifier over `span_features`."""

    reliabilities: dict[str, float]
    weights: list[float]

    def probability(self, span: Column) -> Column:
        terms = F.zip_with(
            span_features(span),
            F.lit(self.weights),
            lambda feature, weight: feature * weight,
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
        )


def span_features(span: Column) -> Column:
    """Build the feature vector: labeler votes, an all-abstain flag, the one-hot encoded kind and shape flags.

    The shape flags indicate whether the value contains separators, is long, or follows `:` or `=`.
    """
    shape_flags = [
        span[field].rlike(pattern)
        for field, patterns in _SHAPE_PATTERNS.items()
        for pattern in patterns
    ]

    def build_features(votes: Column) -> Column:
        flags = [
            F.forall(votes, lambda vote: vote == 0),
            *(span["kind"] == kind for kind in KINDS),
            *shape_flags,
        ]
        return F.concat(votes, F.array(*flags).cast("array<int>"))

    return let(
        F.array(*(labeler(span) for labeler in LABELERS.values())), build_features
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit a model on the `span` column of all rows. Empty input yields an equally weighted majority vote."""
    features_df = candidates.select(span_features(F.col("span")).alias("features"))
    feature_counts = sorted(features_df.groupBy("features").count().collect())
    features = np.array([row[0] for row in feature_counts], float).reshape(
        -1, _NUM_FEATURES
    )
    counts = np.array([row[1] for row in feature_counts], float)
    votes = features[:, : len(LABELERS)]
    reliabilities = estimate_reliabilities(votes, counts)
    labels = np.where(
        votes.any(axis=1), _sigmoid(votes @ _logit(reliabilities)), NO_VOTE_PROBABILITY
    )
    prior_weights = np.zeros(_NUM_FEATURES)
    prior_weights[: len(LABELERS)], prior_weights[len(LABELERS)] = _logit(
        PRIOR_RELIABILITY
    ), _logit(NO_VOTE_PROBABILITY)
    weights = _fit_logistic(features, labels, counts, prior_weights)
    return SpanModel(
        dict(zip(LABELERS, reliabilities.tolist(), strict=True)), weights.tolist()
    )


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation, inferring span labels from the votes.

    Only spans with at least two votes are used, since a single vote carries no information about accuracy.
    """
    vote_counts = (votes != 0) * (counts * (np.count_nonzero(votes, axis=1) > 1))[
        :, None
    ]
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        prob_correct = _sigmoid(votes * (votes @ _logit(reliabilities))[:, None])
        expected_correct = (vote_counts * prob_correct).sum(
            axis=0
        ) + PRIOR_RELIABILITY * PRIOR_VOTES
        previous = reliabilities
        reliabilities = np.clip(
            expected_correct / (vote_counts.sum(axis=0) + PRIOR_VOTES), 0.5, 0.99
        )
        if np.abs(reliabilities - previous).max() < _CONVERGENCE_TOLERANCE:
            break
    return reliabilities


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft labels, with L2 regularisation towards `prior`.

    Updates use an upper bound on the Hessian, so they never overshoot.
    """
    step_matrix = np.linalg.inv(
        features.T @ (features * counts[:, None]) / 4 + _L2_PENALTY * np.eye(len(prior))
    )
    weights = prior
    for _ in range(_MAX_ITERATIONS):
        gradient = features.T @ (
            counts * (_sigmoid(features @ weights) - labels)
        ) + _L2_PENALTY * (weights - prior)
        step = step_matrix @ gradient
        weights = weights - step
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            break
    return weights


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-value))


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
