"""Online logistic regression model that complements the tree ensemble and is updated in mini-batches.

Each row holds its 21 feature values in the `features` array. The model has 22 weights; all aggregations
over rows run in Spark.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.clock import utc_date
from riskloom.functions.features import FEATURES
from riskloom.functions.numbers import double_array_literal, is_finite, sigmoid
from riskloom.operators.rows import small_frame
from riskloom.operators.sums import sum_over_batches
from riskloom.sources.scratch import checkpoint_reliably, materialize_partitioned

TERMS = (*FEATURES, "intercept")
FRAUD_WEIGHT = 50.0
L2_PENALTY = 1e-4
LEARNING_RATE = 0.1
DEFAULT_SCORE = 0.5

# Newton's method stops once the expected improvement falls below this fraction of the objective.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_NEWTON_ITERATIONS = 100


@dataclass(frozen=True)
class LinearModel:
    """Scaler parameters and the corresponding model weights. The last weight is the intercept."""

    centers: list[float]
    spreads: list[float]
    weights: list[float]
    updates: int = 0

    @classmethod
    def untrained(cls) -> "LinearModel":
        return cls([0.0] * len(FEATURES), [1.0] * len(FEATURES), [0.0] * len(TERMS))

    @classmethod
    def scaled_to(cls, entries_df: DataFrame) -> "LinearModel":
        """Return a zero-weight model with its scaler fitted to the entries.

        The scaler uses each feature's mean and population standard deviation (1 for a constant feature).
        """
        stddev = F.when(F.min("col") < F.max("col"), F.stddev_pop("col")).otherwise(1.0)
        moments = sorted(
            entries_df.select(F.posexplode("features"))
            .groupBy("pos")
            .agg(F.avg("col"), stddev)
            .collect()
        )
        if not moments:
            return cls.untrained()
        return replace(
            cls.untrained(),
            centers=[row[1] for row in moments],
            spreads=[row[2] or 1.0 for row in moments],
        )

    def standardized(self) -> Column:
        centered = F.zip_with(
            "features",
            double_array_literal(self.centers),
            lambda value, mean: value - mean,
        )
        return F.zip_with(
            centered,
            double_array_literal(self.spreads),
            lambda value, stddev: value / stddev,
        )

    def margin(self, weights: Column) -> Column:
        products = F.zip_with(
            F.array_append(self.standardized(), 1.0),
            weights,
            lambda value, weight: value * weight,
        )
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    def cannot_score(self) -> Column:
        return F.lit(self.updates == 0) | ~F.forall("features", is_finite)

    def score(self, weights: Column | None = None) -> Column:
        """Return the fraud probability, using `weights` instead of the model's weights if provided.

        Defaults to 0.5 before the first update or when a feature is missing.
        """
        margin = self.margin(
            double_array_literal(self.weights) if weights is None else weights
        )
        probability = F.nanvl(sigmoid(margin), F.lit(DEFAULT_SCORE))
        return F.when(self.cannot_score(), DEFAULT_SCORE).otherwise(probability)

    def after_learning(
        self, batch_df: DataFrame, learning_rate: float = LEARNING_RATE
    ) -> "LinearModel":
        """Return the model after one gradient descent step using the batch's mean gradient.

        The scaler is fitted on the first batch and then frozen.
        """
        model = self if self.updates else self.scaled_to(batch_df)
        weights = model.weights - learning_rate * model.objective(batch_df).gradient
        return replace(model, weights=weights.tolist(), updates=model.updates + 1)

    def after_each(
        self, batches_df: DataFrame, learning_rate: float = LEARNING_RATE
    ) -> list["LinearModel"]:
        """Return the model after each `batch_no`, as if calling `after_learning` in order with the current scaler.

        Each step depends on the previous one, so they all run in a single task. The caller must limit the
        number of entries.
        """
        means, stddevs, initial_weights = (
            np.asarray(values) for values in (self.centers, self.spreads, self.weights)
        )
        penalty = L2_PENALTY * (np.arange(len(initial_weights)) < len(FEATURES))

        def run_gradient_descent(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = pa.Table.from_batches(list(record_batches))
            weights = initial_weights
            weight_history = []
            labels = entries["label"].to_numpy()
            x = np.ones((len(entries), len(initial_weights)))
            values = entries["features"].combine_chunks().flatten().to_numpy()
            x[:, :-1] = (values.reshape(len(x), -1) - means) / stddevs
            split_indices = np.flatnonzero(np.diff(entries["batch_no"].to_numpy())) + 1
            for x_batch, y_batch in zip(
                np.split(x, split_indices), np.split(labels, split_indices), strict=True
            ):
                error = np.where(y_batch == 1, FRAUD_WEIGHT, 1.0) * (
                    np.exp(-np.logaddexp(0, -x_batch @ weights)) - y_batch
                )
                weights = weights - learning_rate * (
                    error @ x_batch / len(x_batch) + penalty * weights
                )
                weight_history.append(weights)
            yield pa.record_batch({"weights": weight_history})

        sorted_df = (
            batches_df.coalesce(1)
            .sortWithinPartitions("batch_no")
            .select("batch_no", "features", "label")
        )
        weight_history = sorted_df.mapInArrow(
            run_gradient_descent, "weights array<double>"
        ).collect()
        return [
            replace(self, weights=row.weights, updates=count)
            for count, row in enumerate(weight_history, self.updates + 1)
        ]

    def objective(self, entries_df: DataFrame) -> "Objective":
        """Compute the L2-regularized mean weighted log loss, its gradient and its Hessian in a single pass."""
        means, stddevs, weights = (
            np.asarray(values) for values in (self.centers, self.spreads, self.weights)
        )
        num_weights = len(weights)

        def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
            labels = batch["label"].to_numpy()
            x = np.ones((len(labels), num_weights))
            x[:, :-1] = (
                batch["features"].flatten().to_numpy().reshape(-1, num_weights - 1)
                - means
            ) / stddevs
            margin = x @ weights
            sample_weight = np.where(labels == 1, FRAUD_WEIGHT, 1.0)
            probability = np.exp(-np.logaddexp(0, -margin))
            loss = sample_weight @ (np.logaddexp(0, margin) - margin * labels)
            hessian = (x.T * (sample_weight * probability * (1 - probability))) @ x
            return np.concatenate(
                (
                    [len(labels), loss],
                    (sample_weight * (probability - labels)) @ x,
                    hessian.ravel(),
                )
            )

        sums = sum_over_batches(
            entries_df.select("features", "label"), compute_partial_sums
        )
        loss, gradient, hessian = np.split(sums[1:] / sums[0], [1, 1 + num_weights])
        penalty = L2_PENALTY * (np.arange(num_weights) < len(FEATURES))
        return Objective(
            float(loss[0] + penalty @ weights**2 / 2),
            gradient + penalty * weights,
            hessian.reshape(num_weights, num_weights) + np.diag(penalty),
        )


class Objective(NamedTuple):
    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def train_daily_models(
    entries_df: DataFrame, learning_rate: float = LEARNING_RATE
) -> Iterator[tuple[date, int, LinearModel]]:
    """Train on each day's entries in date order, yielding the date, batch size and updated model."""
    daily_df = materialize_partitioned(
        entries_df.select(
            "features", "label", utc_date("enqueued_at").alias("batch_date")
        ),
        "batch_date",
    )
    model = LinearModel.untrained()
    for batch_date, batch_size in sorted(
        daily_df.groupBy("batch_date").count().collect()
    ):
        model = model.after_learning(
            daily_df.filter(F.col("batch_date") == batch_date), learning_rate
        )
        yield batch_date, batch_size, model


def compute_daily_weights(
    entries_df: DataFrame, learning_rate: float = LEARNING_RATE
) -> DataFrame:
    """Return all model weights after each step of `train_daily_models`."""
    history = [
        (batch_date, term, batch_size, weight)
        for batch_date, batch_size, model in train_daily_models(
            entries_df, learning_rate
        )
        for term, weight in zip(TERMS, model.weights, strict=True)
    ]
    return small_frame(
        entries_df.sparkSession,
        history,
        "batch_date date, term string, batch_size bigint, weight double",
    )


def fit_to_convergence(entries_df: DataFrame) -> tuple[LinearModel, float] | None:
    """Minimize the objective and return the fitted model and objective value, or None if either class is absent.

    With 22 weights, Newton's method needs about ten passes over the entries. L-BFGS needs hundreds,
    because several features are nearly collinear.
    """
    entries_df = checkpoint_reliably(entries_df.select("features", "label"))
    if entries_df.select("label").distinct().count() < 2:
        return None
    model = replace(LinearModel.scaled_to(entries_df), updates=1)
    objective = model.objective(entries_df)
    damping = 1.0
    for _ in range(_MAX_NEWTON_ITERATIONS):
        step = np.linalg.solve(objective.hessian, objective.gradient)
        if objective.gradient @ step <= _CONVERGENCE_TOLERANCE * objective.value:
            return model, objective.value
        candidate = replace(model, weights=(model.weights - damping * step).tolist())
        candidate_objective = candidate.objective(entries_df)
        if candidate_objective.value < objective.value:
            model = candidate
            objective = candidate_objective
            damping = 1.0
        else:
            damping /= 4
    raise RuntimeError(
        f"the linear model did not converge in {_MAX_NEWTON_ITERATIONS} passes"
    )
