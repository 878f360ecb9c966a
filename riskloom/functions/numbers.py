"""Arithmetic that is defined for every input, including zero, NaN and infinity."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an array of doubles from a single string literal to avoid one JVM call per element."""
    return F.split(F.lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers and false for null, NaN and positive or negative infinity."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.coalesce(F.abs(as_column(value).cast("double")) < INFINITY, F.lit(False))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity, without converting to double."""
    divisor = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor), divisor)


def divide_half_even(value: Column, divisor: Column) -> Column:
    """Divide two integers exactly and round to the nearest integer, with ties to even."""
    quotient = floor_div(value, divisor)
    doubled_remainder = 2 * F.pmod(value, divisor)
    return quotient + (doubled_remainder + F.pmod(quotient, F.lit(2)) > divisor).cast(
        "long"
    )


def round_to_cents(amount: Column) -> Column:
    """Round half-even to two decimal places. Most amounts are already whole cents and skip the expensive `bround`."""
    return F.when(F.rint(amount * 100) / 100 == amount, amount).otherwise(
        F.bround(amount, 2)
    )


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def log_loss(margin: Column, label: Column) -> Column:
    """Compute log loss (natural log) from log-odds and a 0/1 label. Numerically stable for large margins."""
    return (
        F.greatest(margin, F.lit(0.0)) - margin * label + F.log1p(F.exp(-F.abs(margin)))
    )
