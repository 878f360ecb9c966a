import math
from datetime import UTC, datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from riskloom.functions import clock, strict_json
from riskloom.functions.numbers import (
    divide_half_even,
    double_array_literal,
    floor_div,
    is_finite,
    round_to_cents,
)
from riskloom.functions.sampling import in_sample
from riskloom.operators.rows import small_frame


def evaluate(spark, expression, schema: str, rows: list[tuple]) -> list:
    return (
        small_frame(spark, rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def test_integer_division_is_exact_for_negative_and_large_values(spark):
    pairs = [(7, 2), (5, 2), (-7, 2), (-1, 3600), (10, 4), (11, 3), (2**61 + 1, 2)]
    a, b = F.col("a"), F.col("b")
    results = evaluate(
        spark, F.array(floor_div(a, b), divide_half_even(a, b)), "a long, b long", pairs
    )
    assert results == [[a // b, round(Fraction(a, b))] for a, b in pairs]


def test_round_to_cents_uses_decimal_half_even_rounding(spark):
    cases = {
        2.675: 2.68,
        0.125: 0.12,
        0.004: 0.0,
        19.99: 19.99,
        1.005: 1.0,
        1e308: 1e308,
    }
    assert evaluate(
        spark, round_to_cents(F.col("x")), "x double", list(zip(cases))
    ) == list(cases.values())


def test_is_finite_rejects_null_nan_and_infinity(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert (
        evaluate(spark, is_finite("x"), "x double", list(zip(values)))
        == [True, True] + [False] * 4
    )


def test_double_array_literal_preserves_full_precision(spark):
    values = [0.1 + 0.2, -1e-300, 5e-324, 3.0]
    assert spark.range(1).select(double_array_literal(values)).first()[0] == values


def test_date_parts_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(2024, 5, 1, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 9, 5, 0, 1, UTC),
    ]
    parts = F.struct(
        clock.utc_date("t"),
        clock.utc_hour("t"),
        clock.utc_weekday("t"),
        clock.format_iso_timestamp("t"),
    )
    assert [
        tuple(row.values())
        for row in evaluate(spark, parts, "t timestamp", list(zip(timestamps)))
    ] == [
        (ts.date(), ts.hour, ts.weekday(), ts.isoformat().replace("+00:00", "Z"))
        for ts in timestamps
    ]


def test_iso_parsing_returns_timestamp_or_null_if_invalid(spark):
    valid = [
        "2025-04-15T23:30:00+09:00",
        "2024-02-29T00:00:00.5-03:30",
        "2025-04-15T10:00:00",
        "0001-01-02T00:00:00Z",
    ]
    invalid = [
        "2025-02-29T10:00:00Z",
        "2025-04-15T24:00:00",
        "2025-04-15T10:00:60",
        "2025-04-15 10:00:00",
        "2025-04-15T10:00:00.1234567",
        "2025-04-15T10:00:00+24:00",
        "2025-04-15T10:00:00Z\n",
        "0000-01-01T00:00:00",
        "",
    ]
    micros = F.unix_micros(
        clock.parse_iso_local_time(F.col("text"))
    ) - clock.parse_iso_offset(F.col("text"))
    expected = [clock.to_micros(datetime.fromisoformat(text)) for text in valid] + [
        None
    ] * len(invalid)
    assert (
        evaluate(spark, micros, "text string", list(zip(valid + invalid))) == expected
    )


def test_parse_json_object_requires_single_complete_object(spark):
    # Synthetic, intentionally malformed JSON.
    malformed = [
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1}]',
        '{"a": 1',
        '{"a": NaN}',
        "{'a': 1}",
    ]
    non_objects = ['[{"a": 1}]', "null", "3", "", None]
    valid = ["{}", ' {\n"a": null}\n', '{"z": {"q": 1, "q": 2}, "_seal": "x", "a": 1}']
    input_df = small_frame(
        spark, list(zip(malformed + non_objects + valid)), "text string"
    )
    parsed = strict_json.parse_json_object(input_df, "text", ["a"], "body")
    assert [
        row.text
        for row in parsed.filter(F.col("body").isNotNull()).select("text").collect()
    ] == valid


def test_higher_sample_rate_yields_superset(spark):
    sample_flags = F.array(
        *[in_sample("id", rate=rate, purpose="test") for rate in (0, 0.2, 0.6, 1)]
    )
    patterns = {
        tuple(row[0])
        for row in spark.range(500).select(sample_flags).distinct().collect()
    }
    assert patterns == {
        (False, True, True, True),
        (False, False, True, True),
        (False, False, False, True),
    }
    with pytest.raises(ValueError, match="between 0 and 1"):
        in_sample("id", rate=1.5, purpose="test")


def test_as_double_array_accepts_only_numeric_arrays(spark):
    valid_cases = {
        "[1, 2]": [1.0, 2.0],
        "[1, 0.1, -2.5e3, null]": [1.0, 0.1, -2500.0, None],
        f"[{10**37}, 0.{'0' * 29}1, {2**63 - 1}]": [1e37, 1e-30, float(2**63)],
        "[1e999, 0.001]": [math.inf, 0.001],
    }
    invalid_cases = [
        '[1, "2"]',
        '["1", 2, 3]',
        '["1"]',
        "[1.5, true]",
        "[[1]]",
        "[1, [2]]",
        '[1, {"a": 2}]',
        '"[1]"',
        "1",
    ]
    rows = [(text,) for text in (*valid_cases, *invalid_cases)]
    results = evaluate(
        spark, strict_json.as_double_array(F.parse_json("text")), "text string", rows
    )
    assert results == [*valid_cases.values(), *[None] * len(invalid_cases)]
