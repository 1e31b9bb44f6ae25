"""Shuffle a corpus into shards with a two-pass external shuffle, using only built-in Spark functions.

The first pass uses a seeded hash to assign rows to buckets that fit in memory. The second applies a Fisher-Yates
shuffle to each bucket. Concatenating the buckets gives a uniformly random permutation, which is split into shards.
Full rows are shuffled over the network once; disambiguating duplicate rows requires an additional shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lead,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from broadsheet.llm.frames import stored, text_or_empty, unnest_columns, nest_columns
from broadsheet.llm.repeats import find_duplicate_keys, spread_repeats

BUCKET_BYTES = 32 << 20
MIN_BUCKETS = 64
ROW_OVERHEAD_BYTES = 256


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    min_buckets: int = MIN_BUCKETS,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, 0-based ``slot`` in it. Shard sizes differ by at most one row.

    The order depends on the rows and the seed, not on input partitioning. Rows with null ids or texts are included.
    Identical texts and duplicate rows, such as the epochs of a mixed corpus, are distributed like any other rows.
    Existing ``shard`` and ``slot`` columns are overwritten. Empty input produces empty output.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    key = xxhash64(lit(seed), "doc_id", text_or_empty())
    row_bytes = octet_length(text_or_empty()).cast("bigint") + ROW_OVERHEAD_BYTES
    keys = stored(docs.select(key.alias("key"), row_bytes.alias("size")), "shard-keys")
    n_rows, n_bytes = keys.agg(count("*"), F.sum("size")).first()
    bucket = pmod(
        "key", lit(max(min_buckets, math.ceil((n_bytes or 0) / bucket_bytes)))
    )

    duplicate_keys = find_duplicate_keys(keys)
    buckets = (
        spread_repeats(keys, duplicate_keys)
        .groupBy(bucket.alias("bucket"))
        .agg(count("*").alias("n_rows"))
    )
    buckets = buckets.withColumn(
        "first", F.sum("n_rows").over(Window.orderBy("bucket")) - col("n_rows")
    )
    permutation = fisher_yates(buckets, seed).withColumnRenamed("step", "key")

    # Union to co-locate each bucket's rows and permutation in one shuffle; joining on step would reshuffle the texts.
    bucketed = spread_repeats(nest_columns(docs, key=key), duplicate_keys).withColumn(
        "bucket", bucket
    )
    combined = bucketed.unionByName(permutation, allowMissingColumns=True).repartition(
        "bucket"
    )
    rank_window = Window.partitionBy("bucket", col("row").isNull()).orderBy(
        "key", "row.doc_id"
    )
    ranked = combined.withColumn("arrival", row_number().over(rank_window))
    positioned = ranked.withColumn(
        "place", F.max("place").over(Window.partitionBy("bucket", "arrival"))
    )

    total_rows = lit(max(n_rows, 1)).cast("bigint")
    shard = _integer_divide(col("place") * n_shards, total_rows)
    slot = col("place") - _integer_divide(
        shard * total_rows + (n_shards - 1), lit(n_shards)
    )
    return unnest_columns(
        positioned.filter(col("row").isNotNull()), shard=shard.cast("int"), slot=slot
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Write the shuffled rows as Parquet, partitioned by shard, and return a DataFrame that reads them back.

    Each file is sorted by slot. Fails if ``path`` already exists.
    """
    shuffled = shuffle_into_shards(docs, n_shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    written = docs.sparkSession.read.schema(shuffled.schema).parquet(path)
    return unnest_columns(
        nest_columns(written), shard=col("row.shard"), slot=col("row.slot")
    )


def pick_swap_index(seed: int) -> Column:
    """Return the pseudorandom swap index, from 0 to ``step`` inclusive, for each ``bucket`` and ``step``."""
    return pmod(xxhash64(lit(seed), "bucket", "step"), col("step") + 1)


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Permute each ``bucket`` of ``n_rows``, mapping item ``step`` to its position ``place``, offset by ``first``.

    Step ``i`` swaps index ``i`` with a random index up to ``i``. Spark arrays are immutable, so each swap would copy
    the bucket; instead, each item is traced through the swaps. Item ``i`` first moves to its step's swap index.
    Whenever a later step ``j`` picks the item's current index, the item moves to index ``j``.
    """
    step = col("step")
    swap_index = col("partner")
    index = col("cell")
    steps = buckets.repartition("bucket").withColumn(
        "step", explode(sequence(lit(0), col("n_rows") - 1))
    )
    accesses = steps.withColumn("partner", pick_swap_index(seed))
    accesses = accesses.withColumn(
        "cell", explode(array_distinct(array(step, swap_index)))
    )
    accesses = accesses.withColumn(
        "next", lead(step).over(Window.partitionBy("bucket", index).orderBy(step))
    )
    swaps = accesses.groupBy("bucket", "first", step, swap_index).agg(
        F.max(when(index == swap_index, col("next"))).alias("evicted_to"),
        coalesce(F.max(when(index == step, col("next"))), step).alias("passed_to"),
    )
    swaps_by_bucket = swaps.groupBy("bucket", "first").agg(
        sort_array(
            collect_list(struct(step, swap_index, "evicted_to", "passed_to"))
        ).alias("swaps")
    )
    jump_rounds = sequence(lit(0), ceil(log2(size("swaps"))))
    roots = aggregate(
        jump_rounds,
        col("swaps.passed_to"),
        lambda acc, _: transform(acc, lambda i: acc[i]),
    )
    # Bind the roots to a lambda variable so that pointer jumping runs once per bucket rather than once per item.
    positions = transform(
        array(roots),
        lambda root: transform(
            "swaps", lambda swap: coalesce(root[swap.evicted_to], swap.partner)
        ),
    )[0]
    permutation = swaps_by_bucket.select(
        "bucket", "first", posexplode(positions).alias("step", "cell")
    )
    return permutation.select(
        "bucket",
        step.cast("bigint").alias("step"),
        (col("first") + index).alias("place"),
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
