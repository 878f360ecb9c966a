"""Approximate velocity features that trade exact window starts for speed on very high-volume cards.

Every card's window starts are rounded down to a three-minute slot: up to three minutes early, never
late. Payments then expire from the windows one slot at a time instead of individually, which eliminates
most rows from the sweep over a hot card. Estimates are the same whether or not a card is treated as hot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.clock import HOUR, MINUTE
from riskloom.operators.rows import union_by_name
from riskloom.velocity import measures
from riskloom.velocity.backfill import windowed_totals
from riskloom.velocity.sweep import swept_totals

SLOT = 3 * MINUTE
ESTIMATED_FEATURES = (
    "tx_count_1h",
    "tx_count_24h",
    "amount_sum_1h",
    "amount_sum_24h",
    "distinct_merchants_1h",
)

_TOTALS = {
    name: (measure, width)
    for name, (measure, width) in measures.TOTALS.items()
    if width >= HOUR
}
_DISTINCT_COUNTS = {"distinct_merchants_1h": "merchant_id"}


def with_estimated_velocity(
    payments_df: DataFrame, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add approximate 1-hour and 24-hour counts and sums, and the 1-hour distinct merchant count."""
    points_df = measures.as_points(payments_df, keep)
    is_hot_card, _, partitions = measures.hot_cards(points_df)
    totals_dfs = [
        windowed_totals(
            points_df if is_hot_card is None else points_df.filter(~is_hot_card),
            slot=SLOT,
            partitions=partitions,
        )
    ]
    if is_hot_card is not None:
        totals_dfs.append(
            swept_totals(
                points_df.filter(is_hot_card),
                _TOTALS,
                _DISTINCT_COUNTS,
                SLOT,
                partitions,
            )
        )
    return union_by_name(
        *[measures.payments_with_features(df, ESTIMATED_FEATURES) for df in totals_dfs]
    )
