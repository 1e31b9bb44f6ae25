"""Helpers for merging spans and removing them from texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans_by_text(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return the distinct ``texts`` that have spans or duplicates.

    ``spans`` has columns ``text_id``, ``start`` and ``end``. Each text's merged span array is bounded by its length.
    """
    text_window = Window.partitionBy("text_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    )
    numbered = flagged.withColumn("run", F.sum("opens").over(text_window))
    merged = numbered.groupBy("text_id", "run").agg(
        struct(F.min("start"), F.max("end")).alias("span")
    )
    by_text = merged.groupBy("text_id").agg(
        sort_array(collect_list("span")).cast(SPANS_TYPE).alias("spans")
    )
    affected = texts.join(by_text, "text_id", "left").filter(
        col("spans").isNotNull() | (col("n_copies") > 1)
    )
    return affected.select(
        "digest", "n_copies", col("doc_id").alias("first_id"), "spans"
    )


def resolve_spans(is_full_match: Column, length: Column) -> Column:
    """Return one span from 0 to ``length`` if ``is_full_match``, otherwise the ``spans`` column (empty if null)."""
    full_span = array(struct(lit(0), length)).cast(SPANS_TYPE)
    return when(is_full_match, full_span).otherwise(
        coalesce("spans", array().cast(SPANS_TYPE))
    )


def sum_span_lengths(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def map_span_gaps(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``slice_fn(start, size)`` to each gap before, between and after the spans. ``start`` is 1-based."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length))
    return zip_with(starts, ends, lambda start, end: slice_fn(start + 1, end - start))
