"""Convert date strings and timestamps to dates, independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    regexp_extract,
    trunc,
    unix_seconds,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from broadsheet.options import DAY_PATTERN


def _parse_date_prefix(text: Column | str, suffix_pattern: str) -> Column:
    return regexp_extract(
        text, rf"\A(?!0000)({DAY_PATTERN})(?:{suffix_pattern})", 1
    ).try_cast("date")


def written_day(text: Column | str) -> Column:
    """Parse a leading ``yyyy-MM-dd`` followed by ``T``, a space or the end of the string.

    Invalid input returns null. Time zone offsets are ignored.
    """
    return _parse_date_prefix(text, r"[T ]|\z")


def exact_day(text: Column | str) -> Column:
    """Parse a string that is exactly a valid ``yyyy-MM-dd`` date, returning null otherwise."""
    return _parse_date_prefix(text, r"\z")


def to_utc_date(value: Column, data_type: DataType) -> Column:
    """Convert a publication time of the given data type to a UTC date."""
    if isinstance(data_type, TimestampType):
        return date_from_unix_date(floor(unix_seconds(value) / 86400).cast("int"))
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return value.cast("date")
    if isinstance(data_type, StringType):
        return written_day(value)
    raise ValueError(f"cannot read a publication day from {data_type.simpleString()}")


def month_start(date_col: Column | str = "published_date") -> Column:
    return trunc(date_col, "month")


def week_start(date_col: Column | str = "published_date") -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")
