"""Strict JSON parsing that never coerces types or accepts partial documents.

Fields are read as variants, which preserve their JSON type. Unknown fields are skipped without being parsed.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(
    df: DataFrame, json_col: str, fields: Iterable[str], output_col: str
) -> DataFrame:
    """Add `output_col` as a struct with one variant per field; null unless the input is exactly one JSON object."""
    fields_ddl = ", ".join(f"`{field}`: variant" for field in fields)
    parsed_df = _parse_with_checksum(
        df, json_col, f"struct<{fields_ddl}, _seal: variant>", output_col
    )
    return parsed_df.withColumn(
        output_col,
        _first_if_checksum_valid(json_col, output_col, F.get(output_col, 1)["_seal"]),
    )


def parse_json_value(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add `output_col` as a variant; null unless the input is exactly one complete JSON value."""
    parsed_df = _parse_with_checksum(df, json_col, "variant", output_col)
    return parsed_df.withColumn(
        output_col,
        _first_if_checksum_valid(
            json_col, output_col, variant_field(F.get(output_col, 1), "_seal")
        ),
    )


def _parse_with_checksum(
    df: DataFrame, json_col: str, element_type: str, output_col: str
) -> DataFrame:
    # Spark's parsers ignore trailing content after the first value. To detect it, wrap the input in an
    # array with its checksum as the second element. Unlike a fixed sentinel, the input cannot spoof it.
    wrapped_json = F.concat(
        F.lit("["),
        json_col,
        F.lit(',{"_seal":'),
        F.xxhash64(json_col).cast("string"),
        F.lit("}]"),
    )
    elements = F.from_json(wrapped_json, f"array<{element_type}>", _STANDARD_JSON)
    # Use a generator so the JSON is parsed once; a plain column would be inlined into downstream filters.
    return df.withColumn(output_col, F.explode(F.array(elements)))


def _first_if_checksum_valid(json_col: str, array_col: str, checksum: Column) -> Column:
    return F.when(
        checksum.try_cast("long") == F.xxhash64(json_col), F.get(array_col, 0)
    )


def variant_field(value: Column, name: str) -> Column:
    """Extract a field from a variant object as a variant."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def variant_type(value: Column) -> Column:
    """Return a variant's Spark type name for use with the predicates below, or null if the value is absent."""
    return F.schema_of_variant(value)


def is_null(type_name: Column) -> Column:
    return type_name == "VOID"


def is_absent_or_null(type_name: Column) -> Column:
    return type_name.isNull() | is_null(type_name)


def is_string(type_name: Column) -> Column:
    return type_name == "STRING"


def is_integer(type_name: Column) -> Column:
    """Return true for a number that fits in 64 bits and is written without a fraction or exponent."""
    return type_name == "BIGINT"


def is_number(type_name: Column) -> Column:
    return F.substring_index(type_name, "(", 1).isin("BIGINT", "DECIMAL", "DOUBLE")


def is_object(type_name: Column) -> Column:
    return type_name.startswith("OBJECT")


def as_double(value: Column) -> Column:
    """Cast a variant to double, or return null if it is not a JSON number."""
    return F.when(is_number(variant_type(value)), value.try_cast("double"))


def as_double_array(value: Column) -> Column:
    """Cast a variant to an array of doubles, or return null if it is not a numeric JSON array. Preserves null elements.

    Checking the array's type validates every element, because numeric types only merge with other numeric types.
    """
    return F.when(
        variant_type(value).rlike("^ARRAY<(BIGINT|DECIMAL|DOUBLE)"),
        value.try_cast("array<double>"),
    )
