"""Array and checksum expressions that scale near-linearly, even on texts with very many matches."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan (e.g. running sum or maximum) of an integer array in O(log n) passes."""
    steps = F.sequence(
        F.lit(0), F.floor(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")
    )

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    return F.aggregate(steps, values.cast("array<int>"), apply_step)


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column, min_digits: int, max_digits: int) -> Column:
    """Check that the value has `min_digits` to `max_digits` digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, i: Column) -> Column:
        scaled = digit.cast("int") * (i % 2 + 1)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    total = F.aggregate(
        F.transform(F.split(F.reverse(extract_digits(value)), ""), weight_digit),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.when(
        F.length(extract_digits(value)).between(min_digits, max_digits), total % 10 == 0
    ).otherwise(False)


def passes_iban_check(value: Column) -> Column:
    """Validate the IBAN mod-97 checksum.

    With the first four characters moved to the end and letters mapped to 10-35, the remainder must be 1.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
