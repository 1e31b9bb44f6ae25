"""Joins that handle key skew through broadcasting and salting."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log2,
    month,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    year,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from broadsheet.runtime import materialize

BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 1_000_000
MAX_HOT_KEYS = 100_000


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate the broadcast size of each row in bytes."""
    size = lit(16 + 8 * len(rows.columns)).cast("bigint")
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, ArrayType, StructType)):
            size = size + coalesce(octet_length(col(field.name).cast("string")), lit(0))
    return size


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether ``rows`` can be broadcast. This triggers a job, so pass a materialized or cheap DataFrame."""
    return within_broadcast_limit(
        rows.agg(F.sum(estimate_row_bytes(rows))).first()[0] or 0
    )


def within_broadcast_limit(n_bytes: int) -> bool:
    return n_bytes <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the broadcast limit; otherwise Spark shuffles it as usual."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    small: bool | None = None,
    demand: str | None = None,
) -> DataFrame:
    """Inner or left join ``facts``, whose join keys may be skewed, to a lookup table with few rows per key.

    A small lookup table is broadcast; pass ``small`` to skip the size check. Otherwise the hot keys are salted.
    ``demand`` names a column of ``lookup`` holding the fact row count per key, which avoids counting them here.
    """
    keys = list(keys)
    if fits_broadcast(lookup) if small is None else small:
        return facts.join(broadcast(lookup), keys, how)
    if demand is None:
        key_counts = facts.groupBy(*keys).agg(count("*").alias("_rows"))
    else:
        key_counts = lookup.groupBy(*keys).agg(F.max(demand).alias("_rows"))
    hot_keys = broadcast(_find_hot_keys(key_counts, keys))
    n_salts = coalesce("_salts", lit(1))
    # Derive the salt from the input partition id rather than a random value, so task retries are deterministic.
    salted = (
        facts.join(hot_keys, keys, "left")
        .withColumn("_salt", spark_partition_id() % n_salts)
        .drop("_salts")
    )
    replicated = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(
        replicated.drop("_salts").hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def partial_broadcast_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    demand: str,
    how: str = "inner",
) -> DataFrame:
    """Run a ``lookup_join`` against a table with unique keys, a few of which account for most of the ``facts``.

    The most frequent keys are broadcast up to the size limit, so only facts with the remaining rare keys are
    shuffled. Both inputs should be materialized.
    """
    keys = list(keys)
    # Hash each log2 frequency bucket into 16 tiers, so the broadcast can be filled even when frequencies are equal.
    tier = 16 * floor(log2(greatest(demand, lit(1)))) + pmod(xxhash64(*keys), lit(16))
    tier_sizes = sorted(
        lookup.groupBy(tier).agg(F.sum(estimate_row_bytes(lookup))).collect(),
        reverse=True,
    )
    n_broadcast_tiers = sum(
        map(within_broadcast_limit, accumulate(n_bytes for _, n_bytes in tier_sizes))
    )
    if n_broadcast_tiers == len(tier_sizes):
        return lookup_join(facts, lookup, keys, how, small=True)
    is_hot = tier > tier_sizes[n_broadcast_tiers][0]
    hot_lookup = broadcast(lookup.filter(is_hot))
    cold_joined = lookup_join(
        facts.join(hot_lookup, keys, "left_anti"),
        lookup.filter(~is_hot),
        keys,
        how,
        small=False,
        demand=demand,
    )
    return facts.join(hot_lookup, keys).unionByName(cold_joined)


def _find_hot_keys(key_counts: DataFrame, keys: list[str]) -> DataFrame:
    """Return the keys that need salting. The threshold scales with the data to yield at most ``MAX_HOT_KEYS``."""
    candidates = materialize(key_counts.filter(col("_rows") > ROWS_PER_SALT))
    total_rows = candidates.agg(F.sum("_rows")).first()[0] or 0
    hot_keys = candidates.filter(col("_rows") > total_rows // MAX_HOT_KEYS)
    return hot_keys.select(*keys, ceil(col("_rows") / ROWS_PER_SALT).alias("_salts"))


def join_day_ranges(
    facts: DataFrame, ranges: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Range join ``facts`` on ``published_date`` between ``first_day`` and ``last_day``, inclusive.

    Each range is exploded into one row per month, which turns the range condition into an equi-join.
    """
    months = sequence(_month_number("first_day"), _month_number("last_day"))
    monthly_ranges = ranges.filter(col("first_day") <= col("last_day")).withColumn(
        "_month", explode(months)
    )
    joined = lookup_join(
        facts.withColumn("_month", _month_number("published_date")),
        monthly_ranges,
        [*keys, "_month"],
    )
    return joined.filter(
        col("published_date").between(col("first_day"), col("last_day"))
    ).drop("_month")


def _month_number(day: str) -> Column:
    return year(day) * 12 + month(day)
