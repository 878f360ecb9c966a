"""Alert rules, evaluated on each minute boundary. A rule fires once its condition has been true for `hold_minutes`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import MINUTE, ceil_period_index, period_index
from riskloom.monitoring.fraud_rate import with_smoothed_rate
from riskloom.monitoring.service import ALL, SERIES_LABELS, is_error, sliding_counts
from riskloom.operators.episodes import find_firing_episodes
from riskloom.operators.rows import deduplicate_by_id, union_by_name


@dataclass(frozen=True)
class AlertRule:
    name: str
    severity: str
    limit: float
    hold_minutes: int

    def columns(self) -> list[Column]:
        return [
            F.lit(self.name).alias("alert_name"),
            F.lit(self.severity).alias("severity"),
            F.lit(self.hold_minutes).alias("hold_minutes"),
        ]


# The platform's default rules. Latency thresholds are p95 values in milliseconds; the others are ratios.
LATENCY_HIGH = AlertRule("InferenceLatencyHigh", "warning", limit=50, hold_minutes=2)
LATENCY_CRITICAL = AlertRule(
    "InferenceLatencyCritical", "critical", limit=100, hold_minutes=1
)
DRIFT_HIGH = AlertRule("FraudModelDriftHigh", "warning", limit=0.30, hold_minutes=10)
DRIFT_CRITICAL = AlertRule(
    "FraudModelDriftCritical", "critical", limit=0.40, hold_minutes=5
)
FRAUD_RATE_SPIKE = AlertRule(
    "FraudRateSpikeAnomaly", "warning", limit=0.15, hold_minutes=5
)
ERROR_RATE_HIGH = AlertRule(
    "ServingErrorRateHigh", "critical", limit=0.01, hold_minutes=2
)

_TAIL_PERCENT = 5


def detect_serving_episodes(
    request_log: DataFrame,
    latency_rules: Sequence[AlertRule] = (LATENCY_HIGH, LATENCY_CRITICAL),
    error_rule: AlertRule = ERROR_RATE_HIGH,
) -> DataFrame:
    """Detect episodes of high latency per model version and path, and of high error rate across all traffic."""
    requests = deduplicate_by_id(
        request_log, "log_id", "logged_at", *SERIES_LABELS, "http_status", "latency_ms"
    )
    rules_by_column = {
        f"slow_{index}": rule for index, rule in enumerate(latency_rules)
    }
    window_counts = sliding_counts(
        requests.withColumn("series", F.concat_ws("/", *SERIES_LABELS)),
        ["series"],
        {
            "calls": F.lit(True),
            "errors": is_error(),
            "timed": F.col("latency_ms").isNotNull(),
            **{
                column: F.col("latency_ms") > rule.limit
                for column, rule in rules_by_column.items()
            },
        },
    )
    # p95 exceeds a threshold if and only if more than 5% of requests do.
    rule_structs = [
        F.struct(*rule.columns(), F.col(column).alias("slow"))
        for column, rule in rules_by_column.items()
    ]
    slow_counts = window_counts.select(
        "window_end", "series", "timed", F.inline(F.array(*rule_structs))
    )
    error_ratio = window_counts.groupBy("window_end").agg(
        (F.sum("errors") / F.sum("calls")).alias("value"),
        F.lit(ALL).alias("series"),
        *error_rule.columns(),
    )
    breach_minutes = union_by_name(
        slow_counts.filter(100 * F.col("slow") > _TAIL_PERCENT * F.col("timed")),
        error_ratio.filter(F.col("value") > error_rule.limit),
    )
    minute = period_index("window_end", MINUTE)
    spans = breach_minutes.withColumns({"first_minute": minute, "last_minute": minute})
    return find_firing_episodes(spans, ["alert_name", "series", "severity"]).select(
        "alert_name", "series", "pending_since", "severity", "fired_at", "last_true_at"
    )


def detect_gauge_episodes(
    readings: DataFrame, series_keys: Sequence[str], rules: Sequence[AlertRule]
) -> DataFrame:
    """Detect episodes in which a gauge stayed above each rule's threshold.

    `readings` must have at most one `value` per series and `minute`. Each value is forward-filled until the
    next reading in its series, or through its `final_minute` if there is none.
    """
    rule_rows = F.inline(
        F.array(
            *[
                F.struct(*rule.columns(), F.lit(rule.limit).alias("limit"))
                for rule in rules
            ]
        )
    )
    keys = [*series_keys, "alert_name", "severity"]
    next_reading = F.lead("minute").over(Window.partitionBy(*keys).orderBy("minute"))
    spans = readings.select("*", rule_rows).withColumns(
        {
            "first_minute": F.col("minute"),
            "last_minute": F.coalesce(next_reading - 1, "final_minute"),
        }
    )
    breach_spans = spans.filter(
        (F.col("value") > F.col("limit"))
        & (F.col("first_minute") <= F.col("last_minute"))
    )
    return find_firing_episodes(breach_spans, keys)


def detect_drift_episodes(
    checks: DataFrame, rules: Sequence[AlertRule] = (DRIFT_HIGH, DRIFT_CRITICAL)
) -> DataFrame:
    """Detect episodes of high drift share between the first and last drift checks."""
    readings = checks.groupBy(
        ceil_period_index("checked_at", MINUTE).alias("minute")
    ).agg(
        F.max_by("drift_share", "checked_at").alias("value"),
        period_index(F.max("checked_at"), MINUTE).alias("final_minute"),
    )
    return detect_gauge_episodes(readings, [], rules).select(
        "alert_name",
        "pending_since",
        "severity",
        "fired_at",
        "last_true_at",
        F.col("peak").alias("peak_share"),
    )


def detect_fraud_rate_episodes(
    scored: DataFrame, rule: AlertRule = FRAUD_RATE_SPIKE
) -> DataFrame:
    """Detect episodes of high smoothed fraud rate per replica, up to the last logged decision."""
    last_logged_minute = scored.agg(period_index(F.max("scored_at"), MINUTE)).scalar()
    readings = (
        with_smoothed_rate(scored)
        .groupBy("replica_name", ceil_period_index("scored_at", MINUTE).alias("minute"))
        .agg(
            F.max_by("fraud_rate", F.struct("scored_at", "decision_id")).alias("value")
        )
        .withColumn("final_minute", last_logged_minute)
    )
    return detect_gauge_episodes(readings, ["replica_name"], [rule]).select(
        "replica_name",
        "pending_since",
        "fired_at",
        "last_true_at",
        F.col("peak").alias("peak_rate"),
    )
