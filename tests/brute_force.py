"""Brute-force reference implementations of the library's distributed computations."""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from fractions import Fraction

import numpy as np

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def payments_in_window(
    payment: dict, payments: Iterable[dict], width: timedelta
) -> list[dict]:
    return [
        other
        for other in payments
        if other["card_id"] == payment["card_id"]
        and payment["event_time"] - width
        <= other["event_time"]
        <= payment["event_time"]
    ]


def sum_cents(payments: Iterable[dict]) -> int:
    return sum(round(row["amount"] * 100) for row in payments)


def compute_velocity(payment: dict, visible_payments: Sequence[dict]) -> dict:
    last_day = payments_in_window(payment, visible_payments, 24 * HOUR)
    last_hour = payments_in_window(payment, last_day, HOUR)
    return {
        "tx_count_1m": len(payments_in_window(payment, last_hour, MINUTE)),
        "tx_count_5m": len(payments_in_window(payment, last_hour, 5 * MINUTE)),
        "tx_count_1h": len(last_hour),
        "tx_count_24h": len(last_day),
        "amount_sum_1h": sum_cents(last_hour) / 100,
        "amount_avg_1h": round(Fraction(sum_cents(last_hour), len(last_hour))) / 100,
        "amount_max_1h": max(row["amount"] for row in last_hour),
        "amount_sum_24h": sum_cents(last_day) / 100,
        "distinct_merchants_1h": len({row["merchant_id"] for row in last_hour}),
        "distinct_countries_1h": len({row["country_code"] for row in last_hour}),
    }


def visible_at_arrival(payment: dict, payments: Iterable[dict]) -> list[dict]:
    return [
        other
        for other in payments
        if (other["received_at"], other["record_id"])
        <= (payment["received_at"], payment["record_id"])
        and other["received_at"] >= payment["received_at"] - 25 * HOUR
    ]


def roc_auc(scores_and_labels: Iterable[tuple[float, int]]) -> float | None:
    scores_and_labels = list(scores_and_labels)
    positives, negatives = (
        np.array([score for score, label in scores_and_labels if label == target])
        for target in (1, 0)
    )
    if not len(positives) or not len(negatives):
        return None
    return float(np.mean((np.sign(positives[:, None] - negatives) + 1) / 2))


def sorted_finite_values(values: Iterable[float | None]) -> np.ndarray:
    numbers = np.array(list(values), dtype=float)
    return np.sort(numbers[np.isfinite(numbers)])


def ks_statistic(left: np.ndarray, right: np.ndarray) -> float:
    return max(
        abs(np.mean(left <= value) - np.mean(right <= value))
        for value in np.union1d(left, right)
    )
