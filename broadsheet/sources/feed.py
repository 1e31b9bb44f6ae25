"""Read the publisher's CSV feed from files or from a DataFrame of raw CSV records.

Columns are mapped by position regardless of the header. Quotes inside a field are escaped by doubling, backslashes
are literal, whitespace is not trimmed, and empty fields are read as null.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, from_csv, get, when

from broadsheet.functions.cleaning import empty_as_null
from broadsheet.functions.dates import written_day
from broadsheet.runtime import materialize
from broadsheet.schemas import FEED_COLUMNS, FEED_TEXT_SCHEMA, require_columns
from broadsheet.sources.records import (
    FIELD,
    is_well_formed,
    read_records,
    record_fields,
    stream_records,
)

logger = logging.getLogger(__name__)

CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A reserved Unicode noncharacter, which should never appear in the input.
NON_CHARACTER = "\ufdd0"


def _parse_integer(text: Column) -> Column:
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def _parse_boolean(text: Column) -> Column:
    return when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


# Parsers for the non-string columns. Each returns null for an invalid value.
COLUMN_PARSERS = {
    "row_no": _parse_integer,
    "is_hosted": _parse_boolean,
    "web_publication_date": written_day,
}


def cast_feed_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the feed columns to their types. An invalid value becomes null without affecting the rest of the row."""
    require_columns(raw_df, FEED_COLUMNS)
    return raw_df.withColumns(
        {
            name: COLUMN_PARSERS.get(name, empty_as_null)(col(name).cast("string"))
            for name in FEED_COLUMNS
        }
    )


def feed_rows(records: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Parse ``csv_text`` into typed feed columns, retaining ``passthrough_cols``.

    Missing fields are null and extra fields are ignored. A malformed record is returned in ``bad_line``, with all
    of its feed columns set to null.
    """
    text = col("csv_text")
    fields_df = records.withColumn(
        "fields", when(is_well_formed(text), record_fields(text))
    )
    feed_cols = [
        get("fields", index).alias(name) for index, name in enumerate(FEED_COLUMNS)
    ]
    return cast_feed_columns(
        fields_df.select(
            *passthrough_cols,
            *feed_cols,
            when(col("fields").isNull(), text).alias("bad_line"),
        )
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read feed files into typed rows, dropping malformed lines and logging their count."""
    parsed_df = materialize(feed_rows(read_records(spark, path)))
    if n_malformed := parsed_df.filter(col("bad_line").isNotNull()).count():
        logger.warning("Left out %d badly quoted line(s) of %s", n_malformed, path)
    return parsed_df.filter(col("bad_line").isNull()).drop("bad_line")


def read_feed_by_line(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read feed files as one record per physical line, without a shuffle.

    A quoted line break splits its record. ``is_fragment`` flags lines that do not have exactly 14 well-formed fields.
    """
    # Unlike the text reader, the CSV reader can skip each file's header. This separator makes it return whole lines.
    lines = spark.read.csv(
        path, "line string", header=header, sep=NON_CHARACTER, quote=""
    )
    is_complete = col("line").rlike(
        rf"\A{FIELD}(?:,{FIELD}){{{len(FEED_COLUMNS) - 1}}}\z"
    )
    fields = from_csv("line", FEED_TEXT_SCHEMA, CSV_DIALECT).alias("cells")
    return cast_feed_columns(
        lines.select(fields, (~is_complete).alias("is_fragment")).select(
            "cells.*", "is_fragment"
        )
    )


def stream_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream typed rows from a directory, as in ``read_feed``. Each micro-batch reports an ``n_bad_lines`` metric."""
    parsed_df = feed_rows(stream_records(spark, path, files_per_batch))
    observed_df = parsed_df.observe("feed", count("bad_line").alias("n_bad_lines"))
    return observed_df.filter(col("bad_line").isNull()).drop("bad_line")


def write_feed(feed_df: DataFrame, path: str) -> None:
    """Write a feed table to a new directory in the publisher's CSV dialect."""
    feed_df.select(*FEED_COLUMNS).write.options(**CSV_DIALECT).csv(path)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ``csv_text`` into typed feed rows, skipping headers and empty or malformed records."""
    text = col("csv_text")
    valid_df = records.filter(
        (col("record_no") > 1) & (text != "") & is_well_formed(text)
    )
    return feed_rows(valid_df, ["record_id"]).drop("bad_line")
