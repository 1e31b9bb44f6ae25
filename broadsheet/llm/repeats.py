"""Assign distinct pseudorandom keys to duplicate rows to avoid skew.

A content hash is independent of input partitioning, but sends every copy of a row to the same partition. To
distribute them, duplicates are numbered and each number is hashed into the key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from broadsheet.llm.frames import stored
from broadsheet.operators.joins import fits_broadcast, lookup_join
from broadsheet.operators.ranking import number_rows

# A key with more rows than this is a hot key, and is never processed entirely by a single task.
DUPLICATES_PER_TASK = 100


def find_duplicate_keys(rows: DataFrame) -> DataFrame:
    """Return each duplicated ``key`` with its row count, ``n_copies``. Only the keys are shuffled."""
    counts = rows.groupBy("key").agg(count("*").alias("n_copies"))
    return stored(counts.filter(col("n_copies") > 1), "repeats")


def spread_crowds(rows: DataFrame, repeats: DataFrame) -> DataFrame:
    """Assign a new ``key`` to each row with a hot key in ``repeats``. Other rows are unchanged."""
    hot_rows, other_rows = _split_hot_keys(rows, repeats)
    return other_rows if hot_rows is None else other_rows.unionByName(hot_rows)


def spread_repeats(rows: DataFrame, repeats: DataFrame) -> DataFrame:
    """Assign a unique ``key`` to every row. The same input keys give the same output keys, whatever other columns."""
    if repeats.isEmpty():
        return rows
    hot_rows, other_rows = _split_hot_keys(rows, repeats)
    if fits_broadcast(repeats):
        duplicate_rows, unique_rows = (
            other_rows.join(broadcast(repeats), "key", how) for how in ("semi", "anti")
        )
        other_rows = unique_rows.unionByName(_rekey_duplicates(duplicate_rows))
    else:
        other_rows = _rekey_duplicates(other_rows)
    return other_rows if hot_rows is None else other_rows.unionByName(hot_rows)


def _split_hot_keys(
    rows: DataFrame, repeats: DataFrame
) -> tuple[DataFrame | None, DataFrame]:
    """Return the rekeyed hot-key rows (``None`` if there are none) and the remaining rows."""
    hot_keys = repeats.filter(col("n_copies") > DUPLICATES_PER_TASK)
    if hot_keys.isEmpty():
        return None, rows
    joined = lookup_join(rows, hot_keys, ["key"], "left", demand="n_copies")
    is_hot = col("n_copies").isNotNull()
    # Use the input partition id as the last sort key so range partitioning can split identical rows across tasks.
    salted = joined.filter(is_hot).withColumns(
        {"content": _build_tiebreaker(rows), "salt": spark_partition_id()}
    )
    hot_rows = number_rows(salted, ["key", "content", "salt"], "copy").withColumn(
        "key", xxhash64("key", "copy")
    )
    return hot_rows.select(*rows.columns), joined.filter(~is_hot).select(*rows.columns)


def _rekey_duplicates(rows: DataFrame) -> DataFrame:
    numbered = rows.withColumn(
        "copy",
        row_number().over(Window.partitionBy("key").orderBy(_build_tiebreaker(rows))),
    )
    key = when(col("copy") > 1, xxhash64("key", "copy")).otherwise(col("key"))
    return numbered.withColumn("key", key).drop("copy")


def _build_tiebreaker(rows: DataFrame) -> Column:
    """Hash all columns to order distinct rows that share a key, keeping numbering deterministic across task retries."""
    return xxhash64(to_json(struct(*sorted(rows.columns))))
