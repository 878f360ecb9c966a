"""Batch jobs for the online linear model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.features import FEATURES, feature_vector
from riskloom.learning.feedback import BATCH_SIZE, QUEUE_ORDER, parse_valid_entries
from riskloom.learning.linear import TERMS, LinearModel, fit_to_convergence
from riskloom.learning.store import LearnerStore
from riskloom.operators.rows import deduplicate_by_id, small_frame
from riskloom.operators.skew import spread
from riskloom.sources.scratch import checkpoint_reliably
from riskloom.sources.tables import FEEDBACK_QUEUE, SCORED_TRANSACTIONS
from riskloom.sources.versioned import save


def standardize_feedback(
    spark: SparkSession, queue: str, scaler: str, output: str
) -> DataFrame:
    """Fit a scaler on the first feedback batch, standardize the entire queue, and save the scaler and the result."""
    feedback_df = checkpoint_reliably(
        parse_valid_entries(spread(FEEDBACK_QUEUE.read(spark, queue)))
    )
    model = LinearModel.scaled_to(feedback_df.orderBy(*QUEUE_ORDER).limit(BATCH_SIZE))
    scaler_stats = list(zip(FEATURES, model.centers, model.spreads, strict=True))
    save(
        small_frame(
            spark, scaler_stats, "feature string, mean double, deviation double"
        ),
        scaler,
    )
    feature_cols = [
        F.col("features")[index].alias(name) for index, name in enumerate(FEATURES)
    ]
    return save(
        feedback_df.withColumn("features", model.standardized()).select(
            "entry_id", "label", *feature_cols
        ),
        output,
    )


def refit_linear_model(spark: SparkSession, queue: str, state: str) -> DataFrame:
    """Refit the linear model on the full feedback history and save it as a warm start for online learning.

    Returns one row per term. If either class is missing, no model is fitted and the state is left unchanged.
    """
    fit_result = fit_to_convergence(
        parse_valid_entries(spread(FEEDBACK_QUEUE.read(spark, queue)))
    )
    rows = []
    if fit_result is not None:
        model, objective = fit_result
        LearnerStore(spark, state).save(model)
        terms = zip(
            TERMS,
            [*model.centers, 0.0],
            [*model.spreads, 1.0],
            model.weights,
            strict=True,
        )
        rows = [(*term, objective) for term in terms]
    return small_frame(
        spark,
        rows,
        "term string, center double, spread double, weight double, objective double",
    )


def score_with_online_model(
    spark: SparkSession, decisions: str, state: str, output: str
) -> DataFrame:
    """Rescore every logged decision with the saved linear model."""
    model = LearnerStore(spark, state).serving_model()
    decisions_df = deduplicate_by_id(
        SCORED_TRANSACTIONS.read(spark, decisions), "decision_id", "event_id", *FEATURES
    )
    scores_df = decisions_df.withColumn("features", feature_vector("double")).select(
        "decision_id",
        "event_id",
        model.score().alias("online_score"),
        model.cannot_score().alias("used_fallback"),
    )
    return save(scores_df, output)
