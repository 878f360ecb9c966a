"""Deduplication and reshaping helpers. Deduplication uses aggregates to reduce hot keys before the shuffle."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key according to `order`."""
    return _select_row_per_key(df, keys, order, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to `order`."""
    return _select_row_per_key(df, keys, order, F.min_by)


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], agg_func
) -> DataFrame:
    values = F.struct(*[name for name in df.columns if name not in keys])
    selected = df.groupBy(*keys).agg(
        agg_func(values, F.struct(*order)).alias("_picked")
    )
    return selected.select(*keys, "_picked.*").select(*df.columns)


def deduplicate_by_id(
    df: DataFrame, id_column: str, *columns: Column | str
) -> DataFrame:
    """Select the ID and `columns`, then deduplicate. Assumes rows with the same ID are exact duplicates."""
    return df.select(id_column, *columns).distinct()


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns through a generator so the optimizer cannot inline them into downstream filters."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
        ),
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Sequence[str],
    variable_column: str = "feature",
) -> DataFrame:
    """Unpivot to long format, with each column's name in `variable_column` and its `value` cast to double."""
    as_doubles = df.select(
        *id_columns, *[F.col(column).cast("double") for column in value_columns]
    )
    return as_doubles.unpivot(
        list(id_columns), list(value_columns), variable_column, "value"
    )


def small_frame(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame for small data such as model weights. Uses Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema).coalesce(1)


def create_labels_df(spark: SparkSession, column: str, labels: Iterable) -> DataFrame:
    """Create a DataFrame with one row per label, so reports can include labels that have no data."""
    return spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias(column)
    )
