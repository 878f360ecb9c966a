"""Model promotion and rollback jobs."""

import logging
from dataclasses import astuple
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.clock import format_path_timestamp, timestamp_literal
from riskloom.models.forest import PRODUCTION
from riskloom.models.registry import ModelRegistry
from riskloom.monitoring.shadow import AUC_TOLERANCE, SHADOW_MINUTES, promotion_verdicts
from riskloom.operators.rows import small_frame
from riskloom.sources import files
from riskloom.sources.sinks import read_output, validate_stored_parameters, write_once
from riskloom.sources.tables import (
    FRAUD_OUTCOMES,
    MODEL_TREES,
    SCORED_TRANSACTIONS,
    SHADOW_RESULTS,
)

_log = logging.getLogger(__name__)


def promote_shadow_models(
    spark: SparkSession,
    shadow_results: str,
    decisions: str,
    outcomes: str,
    registry: str,
    runs: str,
    checked_at: datetime,
    shadow_minutes: int = SHADOW_MINUTES,
    tolerance: float = AUC_TOLERANCE,
) -> DataFrame:
    """Evaluate each shadow version against the primary model and promote those that do not regress.

    The comparison is appended to the `runs` table. Versions are promoted from oldest to newest, skipping
    any that have been in production before, so reruns are idempotent and never undo a rollback.
    If the registry contains models, only versions it can load are promoted.
    """
    scored_df = SCORED_TRANSACTIONS.read(spark, decisions)
    run_path = f"{runs}/check={format_path_timestamp(checked_at)}"
    input_paths = {
        "shadow_results": shadow_results,
        "decisions": decisions,
        "outcomes": outcomes,
    }
    run_params = {
        **input_paths,
        "shadow_minutes": shadow_minutes,
        "tolerance": tolerance,
    }
    if not files.exists(spark, run_path):
        shadow_df = SHADOW_RESULTS.read(spark, shadow_results)
        outcomes_df = FRAUD_OUTCOMES.read(spark, outcomes)
        verdicts_df = promotion_verdicts(
            shadow_df, scored_df, outcomes_df, checked_at, shadow_minutes, tolerance
        )
        write_once(
            verdicts_df.withColumn("checked_at", timestamp_literal(checked_at)),
            run_path,
            parameters=run_params,
        )
    validate_stored_parameters(spark, run_path, run_params)
    comparison_df = read_output(spark, run_path).drop("checked_at")
    model_registry = ModelRegistry(spark, registry)
    if model_registry.version_of(PRODUCTION) is None:
        served_df = scored_df.filter(
            F.col("scored_at") <= timestamp_literal(checked_at)
        )
        latest_decision = (
            served_df.orderBy(F.desc("scored_at"), F.desc("decision_id"))
            .select("model_version")
            .first()
        )
        if latest_decision and model_registry.can_serve(latest_decision.model_version):
            model_registry.start_history(PRODUCTION, latest_decision.model_version)
    eligible_df = comparison_df.filter(F.col("verdict") == "promote")
    for _, version in sorted(
        eligible_df.select(
            F.unix_micros("started_at"), "shadow_model_version"
        ).collect()
    ):
        if not model_registry.can_serve(version):
            _log.warning(
                "version %s has earned promotion, but %s does not hold it",
                version,
                registry,
            )
        elif not model_registry.has_held(PRODUCTION, version):
            model_registry.promote(version, checked_at)
    return comparison_df


def adopt_models(spark: SparkSession, trees: str, registry: str) -> DataFrame:
    """Initialize a registry from a model trees table."""
    ModelRegistry(spark, registry).adopt(MODEL_TREES.read(spark, trees))
    return alias_history(spark, registry)


def promote_model(
    spark: SparkSession, registry: str, version: str, at: datetime | None = None
) -> DataFrame:
    """Promote a registered version to production, effective from `at` (default: now)."""
    model_registry = ModelRegistry(spark, registry)
    if version not in model_registry.versions():
        raise LookupError(f"{registry} has no version {version!r}")
    model_registry.promote(version, at or datetime.now(UTC))
    return alias_history(spark, registry)


def roll_back_model(
    spark: SparkSession, registry: str, at: datetime | None = None
) -> DataFrame:
    """Roll back to the previous production version, effective from `at` (default: now)."""
    ModelRegistry(spark, registry).roll_back(at or datetime.now(UTC))
    return alias_history(spark, registry)


def alias_history(spark: SparkSession, registry: str) -> DataFrame:
    """Return all staging, promotion and rollback events in a registry."""
    changes = ModelRegistry(spark, registry).changes()
    rows = [
        (*astuple(change)[:-1], change.effective_at.isoformat()) for change in changes
    ]
    schema = "alias string, action string, model_version string, replaced_version string, effective_at string"
    return small_frame(spark, rows, schema)
