"""Rank and number rows without shuffling an entire group into one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from broadsheet.operators.joins import lookup_join
from broadsheet.runtime import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes a small limit down into each task before the shuffle. Large limits are not pushed down, so they
    use a range-partitioned sort instead, which spreads a large group across tasks.
    """
    if limit <= get_group_limit_threshold(df):
        ranked = df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        return ranked.filter(col(rank_col) <= limit)
    numbered = number_rows(df, [*keys, *order_by], "_place")
    rank = col("_place") + 1
    if keys:
        # Wrap the keys in a struct to make the join null-safe.
        numbered = numbered.withColumn("_group", struct(*keys))
        group_offsets = materialize(
            numbered.groupBy("_group").agg(F.min("_place").alias("_start"))
        )
        numbered = lookup_join(numbered, group_offsets, ["_group"])
        rank = rank - col("_start")
    return numbered.filter(rank <= limit).select(
        *df.columns, rank.cast("int").alias(rank_col)
    )


def get_group_limit_threshold(df: DataFrame) -> int:
    """Return the largest per-group limit that Spark applies before the shuffle."""
    return (
        int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))
        - 1
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive row numbers, starting at 0, in the given sort order."""
    return number_in_read_order(
        df.orderBy(*order_by), spark_partition_id(), output_col, first=0
    )


def number_in_read_order(
    df: DataFrame, chunk_id: Column, output_col: str, first: int
) -> DataFrame:
    """Number rows from ``first``, by ``chunk_id`` and then by read order. Each chunk must be read by a single task.

    The read order is checkpointed, so executor loss cannot change it. The cumulative sum runs over only one row
    per chunk.
    """
    indexed = materialize(
        df.withColumns({"_chunk": chunk_id, "_slot": monotonically_increasing_id()})
    )
    chunk_stats = indexed.groupBy("_chunk").agg(
        count("*").alias("_size"), F.min("_slot").alias("_first_slot")
    )
    rows_before = F.sum("_size").over(Window.orderBy("_chunk")) - col("_size")
    offsets = chunk_stats.select(
        "_chunk", (rows_before - col("_first_slot") + first).alias("_shift")
    )
    numbered = lookup_join(indexed, materialize(offsets), ["_chunk"])
    return numbered.select(
        *df.columns, (col("_slot") + col("_shift")).alias(output_col)
    )
