"""Helpers for running SQL in DuckDB and comparing results regardless of row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

Result = DataFrame | pa.Table


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_arrow(result: Result) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_rows(result: Result, *order: str) -> list[dict]:
    """Collect the rows as dictionaries sorted by `order`, with timestamps in UTC."""
    return sorted(
        to_arrow(result).to_pylist(), key=lambda row: [row[name] for name in order]
    )


def assert_same_rows(actual: Result, expected: Result) -> None:
    """Assert that rows are equal in any order. Doubles may differ by a relative 1e-9 and 32-bit floats in their last bit."""
    actual, expected = to_arrow(actual), to_arrow(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    types = {field.name: field.type for field in actual.schema}
    columns_floats_last = sorted(
        types, key=lambda name: pa.types.is_floating(types[name])
    )
    sort_keys = [
        (name, "ascending")
        for name in columns_floats_last
        if not pa.types.is_nested(types[name])
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        for name, dtype in types.items():
            tolerance = 2e-7 if dtype == pa.float32() else 1e-9
            assert _values_match(
                actual_row[name], expected_row[name], tolerance
            ), f"{name}: {actual_row[name]!r} != {expected_row[name]!r} in {actual_row}"


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
