"""Contextual bandit that learns which fraud threshold maximizes reward (LinUCB; Li et al., 2010).

Each arm's state is a sum over its decisions, so training is a single aggregation and the contributions
of different batches can be added or subtracted.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import HOUR, period_index, period_start, utc_hour
from riskloom.functions.features import FRAUD_THRESHOLD, MERCHANT_CATEGORIES
from riskloom.functions.numbers import double_array_literal
from riskloom.operators.rows import deduplicate_by_id, small_frame
from riskloom.sources.scratch import materialize_partitioned
from riskloom.sources.sinks import collect_partition_values

# Arm thresholds, exploration coefficient, and the reward for each decision outcome.
THRESHOLDS = (0.30, 0.35, 0.40, 0.45, 0.50, 0.55, 0.60, 0.65, 0.70)
EXPLORATION_ALPHA = 1.5
CAUGHT_FRAUD = 1.0
QUIET_APPROVAL = 0.1
FALSE_ALARM = -0.5
MISSED_FRAUD = -2.0

CONTEXT_FEATURES = ("hour_sin", "hour_cos", "category_norm", "fraud_score")
STATE_SCHEMA = """arm int, matrix_row int, threshold double, updates bigint,
    a_0 double, a_1 double, a_2 double, a_3 double, b double"""

_TIE_TOLERANCE = 1e-9
_MAX_CATEGORY_INDEX = len(MERCHANT_CATEGORIES) - 1
_CONTEXT_INDEX_PAIRS = list(
    combinations_with_replacement(range(len(CONTEXT_FEATURES)), 2)
)


def context(hour: Column, category: Column, score: Column) -> list[Column]:
    angle = 2 * math.pi * hour / 24
    values = (
        F.sin(angle),
        F.cos(angle),
        F.coalesce(category, F.lit(_MAX_CATEGORY_INDEX)) / _MAX_CATEGORY_INDEX,
        score,
    )
    return [
        value.alias(name) for name, value in zip(CONTEXT_FEATURES, values, strict=True)
    ]


def build_decision_contexts(scored_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate logged decisions and return their context features along with `columns`."""
    decisions_df = deduplicate_by_id(
        scored_df,
        "decision_id",
        "scored_at",
        "merchant_category_encoded",
        "fraud_score",
        *columns,
    )
    context_cols = context(
        utc_hour("scored_at"), F.col("merchant_category_encoded"), F.col("fraud_score")
    )
    return decisions_df.select("decision_id", "scored_at", *context_cols, *columns)


def infer_played_arms(scored_df: DataFrame, *columns: str) -> DataFrame:
    """Return each logged decision with its event ID, fraud flag, context and the `arm` nearest its threshold."""
    threshold = F.coalesce("chosen_threshold", F.lit(FRAUD_THRESHOLD))
    arm = sum(
        (threshold > round((lower + upper) / 2, 6)).cast("int")
        for lower, upper in pairwise(THRESHOLDS)
    )
    return build_decision_contexts(
        scored_df, "event_id", "is_fraud", "chosen_threshold", *columns
    ).withColumn("arm", arm)


def reward(is_flagged: Column) -> Column:
    fraud_reward = F.when(is_flagged, CAUGHT_FRAUD).otherwise(MISSED_FRAUD)
    non_fraud_reward = F.when(is_flagged, FALSE_ALARM).otherwise(QUIET_APPROVAL)
    return F.when(F.col("actual_label") == 1, fraud_reward).otherwise(non_fraud_reward)


def _state_aggregates(is_flagged: Column, row_weight: Column) -> list[Column]:
    x = [F.col(name) for name in CONTEXT_FEATURES]
    return [
        F.sum(row_weight).alias("updates"),
        F.array(
            *[F.sum(row_weight * x[i] * x[j]) for i, j in _CONTEXT_INDEX_PAIRS]
        ).alias("products"),
        F.array(*[F.sum(row_weight * reward(is_flagged) * value) for value in x]).alias(
            "rewards"
        ),
    ]


@dataclass(frozen=True)
class Bandit:
    """LinUCB state per arm: the update count, A = I + sum(x x') and b = sum(reward * x)."""

    updates: np.ndarray
    a: np.ndarray
    b: np.ndarray

    @classmethod
    def untrained(cls) -> "Bandit":
        num_arms = len(THRESHOLDS)
        dim = len(CONTEXT_FEATURES)
        return cls(
            np.zeros(num_arms, np.int64),
            np.tile(np.eye(dim), (num_arms, 1, 1)),
            np.zeros((num_arms, dim)),
        )

    @classmethod
    def from_table(cls, state_df: DataFrame) -> "Bandit":
        rows = np.array(sorted(state_df.collect())).reshape(
            len(THRESHOLDS), len(CONTEXT_FEATURES), -1
        )
        return cls(rows[:, 0, 3].astype(np.int64), rows[:, :, 4:-1], rows[:, :, -1])

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                arm,
                row,
                threshold,
                int(self.updates[arm]),
                *self.a[arm, row].tolist(),
                float(self.b[arm, row]),
            )
            for arm, threshold in enumerate(THRESHOLDS)
            for row in range(len(CONTEXT_FEATURES))
        ]
        return small_frame(spark, rows, STATE_SCHEMA)

    def after_learning(
        self, labelled_df: DataFrame, row_weight: Column | None = None
    ) -> "Bandit":
        """Return a bandit updated with labelled decisions. A `row_weight` of -1 retracts a row's contribution."""
        aggregates = _state_aggregates(
            F.col("is_fraud"), F.lit(1) if row_weight is None else row_weight
        )
        return self.plus(labelled_df.groupBy("arm").agg(*aggregates).collect())

    def plus(self, sums_by_arm: Iterable[Row]) -> "Bandit":
        updates = self.updates.copy()
        a = self.a.copy()
        b = self.b.copy()
        for sums in sums_by_arm:
            updates[sums.arm] += sums.updates
            b[sums.arm] += sums.rewards
            for (i, j), product in zip(
                _CONTEXT_INDEX_PAIRS, sums.products, strict=True
            ):
                a[sums.arm, i, j] = a[sums.arm, j, i] = a[sums.arm, i, j] + product
        return Bandit(updates, a, b)

    def choose(self, contexts_df: DataFrame) -> DataFrame:
        """Add the best `arm` for each context, along with its `threshold`, `upper_bound` and `expected_reward`."""
        inverses = np.linalg.inv(self.a)
        coefficients = np.einsum("aij,aj->ai", inverses, self.b)
        quadratic = np.stack(
            [inverses[:, i, j] * (1 if i == j else 2) for i, j in _CONTEXT_INDEX_PAIRS],
            axis=1,
        )
        # Non-nullable terms keep the generated code small enough for the JVM to compile.
        feature_cols = {
            f"_{name}": F.coalesce(name, F.lit(0.0)) for name in CONTEXT_FEATURES
        }
        means = _weighted_sum_exprs(coefficients, list(feature_cols))
        variances = _weighted_sum_exprs(
            quadratic,
            [
                f"_{CONTEXT_FEATURES[i]} * _{CONTEXT_FEATURES[j]}"
                for i, j in _CONTEXT_INDEX_PAIRS
            ],
        )
        bounds = [
            f"{mean} + {EXPLORATION_ALPHA}D * sqrt(abs({var}))"
            for mean, var in zip(means, variances, strict=True)
        ]
        is_best_arm = [
            F.get("_bounds", arm) >= F.col("upper_bound") - _TIE_TOLERANCE
            for arm in range(len(bounds))
        ]
        arm = F.col("arm")
        return (
            contexts_df.withColumns(feature_cols)
            .withColumn("_bounds", F.array(*map(F.expr, bounds)))
            .withColumn("upper_bound", F.array_max("_bounds"))
            .withColumn(
                "arm", F.array_position(F.array(*is_best_arm), True).cast("int") - 1
            )
            .withColumns(
                {
                    "threshold": double_array_literal(THRESHOLDS)[arm],
                    "expected_reward": F.array(*map(F.expr, means))[arm],
                }
            )
            .drop("_bounds", *feature_cols)
        )


def _weighted_sum_exprs(weights: np.ndarray, terms: Sequence[str]) -> list[str]:
    """Build a SQL weighted sum for each row of `weights`. SQL needs one JVM call instead of one per operation."""
    return [
        " + ".join(f"{w!r}D * {term}" for w, term in zip(row, terms, strict=True))
        for row in weights.tolist()
    ]


def reaches_threshold() -> Column:
    return F.col("fraud_score") >= F.col("threshold")


def build_policy_table(spark: SparkSession, bandit: Bandit) -> DataFrame:
    """Return the threshold the bandit selects for a borderline score, by merchant category and hour."""
    categories_df = spark.range(0, len(MERCHANT_CATEGORIES), numPartitions=1)
    grid_df = categories_df.select(
        F.col("id").cast("int").alias("merchant_category_encoded"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"),
    )
    context_cols = context(
        F.col("hour_of_day"), F.col("merchant_category_encoded"), F.lit(FRAUD_THRESHOLD)
    )
    policy_df = bandit.choose(grid_df.select("*", *context_cols))
    return policy_df.select(
        *grid_df.columns, "threshold", "upper_bound", "expected_reward"
    )


def replay(labelled_df: DataFrame) -> DataFrame:
    """Backtest an untrained bandit hour by hour, selecting arms for each hour's decisions before training on them.

    Returns the reward per hour and arm alongside the fixed-threshold baseline.
    """
    hour_index = period_index("scored_at", HOUR).alias("hour")
    hourly_df = materialize_partitioned(
        labelled_df.select(*CONTEXT_FEATURES, "actual_label", hour_index), "hour"
    )
    is_flagged = reaches_threshold()
    outcome = F.struct(
        F.count_if(is_flagged),
        F.round(F.sum(reward(is_flagged)), 1),
        F.round(F.sum(reward(F.col("fraud_score") >= FRAUD_THRESHOLD)), 1),
    )
    aggregates = [*_state_aggregates(is_flagged, F.lit(1)), outcome.alias("outcome")]
    bandit, results = Bandit.untrained(), []
    for hour in sorted(map(int, collect_partition_values(hourly_df, "hour"))):
        sums_by_arm = (
            bandit.choose(hourly_df.filter(F.col("hour") == hour))
            .groupBy("arm")
            .agg(*aggregates)
            .collect()
        )
        results += [
            (hour, sums.arm, sums.updates, *sums.outcome) for sums in sums_by_arm
        ]
        bandit = bandit.plus(sums_by_arm)
    schema = "hour_start bigint, arm int, decisions bigint, flagged bigint, reward double, baseline_reward double"
    results_df = small_frame(hourly_df.sparkSession, results, schema)
    return results_df.withColumn("hour_start", period_start(F.col("hour_start"), HOUR))
