"""The truth about a payment, from verdicts that arrive late and may be overturned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.rows import deduplicate_by_id
from riskloom.operators.skew import lookup_join


def get_latest_labels(outcomes: DataFrame, *also_by: Column) -> DataFrame:
    """Each event's latest verdict: `labelled_at` and `actual_label`.

    A reopened case (null label) decides nothing, and fraud wins between verdicts of one instant.
    """
    # Time and label packed into one number keep this a hash aggregate.
    precedence = F.unix_micros("labelled_at") * 2 + F.col("actual_label")
    decided = outcomes.dropna(subset=["actual_label"])
    latest = decided.groupBy("event_id", *also_by).agg(
        F.max(precedence).alias("_precedence")
    )
    return latest.withColumns(
        {
            "labelled_at": F.timestamp_micros(F.shiftright("_precedence", 1)),
            "actual_label": F.pmod("_precedence", F.lit(2)).cast("int"),
        }
    ).drop("_precedence")


def with_labels(rows: DataFrame, outcomes: DataFrame, how: str = "inner") -> DataFrame:
    """Add the `actual_label` of each row's event. An inner join leaves out the unlabelled."""
    return lookup_join(
        rows, get_latest_labels(outcomes).drop("labelled_at"), ["event_id"], how
    )


def get_labelled_decisions(
    scored: DataFrame, outcomes: DataFrame, *columns: Column | str
) -> DataFrame:
    """Some columns of each logged decision whose event has a label, with that `actual_label`."""
    return with_labels(
        deduplicate_by_id(scored, "decision_id", "event_id", *columns), outcomes
    )
