"""UTC time arithmetic. Durations are integer microseconds."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numbers import floor_div

MILLISECOND = 1_000
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_EPOCH_WEEKDAY = _EPOCH.weekday()

_HOUR_AND_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"


def to_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return (aware_dt - _EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def format_path_timestamp(dt: datetime) -> str:
    """Format a datetime as a filename-safe string that sorts chronologically."""
    return from_micros(to_micros(dt)).strftime("%Y%m%dT%H%M%S.%fZ")


def timestamp_literal(dt: datetime, offset_micros: int = 0) -> Column:
    """Build a timestamp literal with an optional offset."""
    return F.timestamp_micros(F.lit(to_micros(dt) + offset_micros))


def add_micros(timestamp: Column | str, duration: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def period_index(timestamp: Column | str, width: int) -> Column:
    """Return the index of the fixed-width period containing the timestamp, counted from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), width)


def ceil_period_index(timestamp: Column | str, width: int) -> Column:
    """Return the index of the first period that starts at or after the timestamp."""
    return floor_div(F.unix_micros(timestamp) + (width - 1), width)


def period_start(index: Column, width: int) -> Column:
    return F.timestamp_micros(index * width)


def hour_start(timestamp: Column | str) -> Column:
    return period_start(period_index(timestamp, HOUR), HOUR)


def sliding_window_ends(timestamp: Column | str, width: int, slide: int) -> Column:
    """Return an array of end times for all sliding windows [end - width, end) containing the timestamp."""
    index = period_index(timestamp, slide)
    return F.array(
        *[
            period_start(index + offset, slide)
            for offset in range(1, width // slide + 1)
        ]
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_index(timestamp, HOUR), F.lit(24))


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, where Monday is 0."""
    return F.pmod(period_index(timestamp, DAY) + _EPOCH_WEEKDAY, F.lit(7))


def format_utc_hour(timestamp: Column | str) -> Column:
    """Format a timestamp as its UTC date and hour, e.g. 2025-04-14T09."""
    hour = F.lpad(utc_hour(timestamp).cast("string"), 2, "0")
    return F.concat(utc_date(timestamp).cast("string"), F.lit("T"), hour)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 UTC string with six fractional digits."""

    def format_part(unit: int, parent_unit: int, width: int) -> Column:
        return F.lpad(
            F.pmod(period_index(timestamp, unit), F.lit(parent_unit // unit)).cast(
                "string"
            ),
            width,
            "0",
        )

    return F.concat(
        F.concat_ws(
            ":",
            format_utc_hour(timestamp),
            format_part(MINUTE, HOUR, 2),
            format_part(SECOND, MINUTE, 2),
        ),
        F.lit("."),
        format_part(1, SECOND, 6),
        F.lit("Z"),
    )


def parse_iso_local_time(iso_string: Column, any_precision: bool = False) -> Column:
    """Parse the local date and time of an ISO 8601 string as UTC, ignoring its offset. Returns null if invalid.

    The expected format is YYYY-MM-DDTHH:MM:SS with optional fractional seconds and an optional Z or offset.
    The fraction is limited to six digits unless `any_precision` is set.
    """
    fraction_pattern = r"\d+" if any_precision else r"\d{1,6}"
    pattern = (
        rf"\A((?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_AND_MINUTE}:[0-5]\d(?:\.{fraction_pattern})?)"
        rf"(?:Z|[+-]{_HOUR_AND_MINUTE})?\z"
    )
    return F.concat(F.regexp_extract(iso_string, pattern, 1), F.lit("Z")).try_cast(
        "timestamp"
    )


def parse_iso_offset(iso_string: Column) -> Column:
    """Return the UTC offset of a well-formed ISO 8601 string in microseconds, or 0 if it has none."""
    sign = F.substring(iso_string, -6, 1)
    offset = (
        F.substring(iso_string, -5, 2).try_cast("long") * HOUR
        + F.substring(iso_string, -2, 2).try_cast("long") * MINUTE
    )
    return F.when(sign == "+", offset).when(sign == "-", -offset).otherwise(0)
