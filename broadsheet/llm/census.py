"""Compute the corpus-wide frequency of each text's fingerprints.

A corpus has about as many fingerprints as words, too many for one row each, so texts are hash-partitioned into blocks
of a few megabytes. Each block emits each distinct fingerprint once, packed into five bytes, to its hash bucket.
Buckets merge the partial counts and return totals only for shared fingerprints. A fingerprint found in every text
therefore costs one entry per block, and nothing is broadcast or collected.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from broadsheet.llm.frames import stored
from broadsheet.llm.kernels import census

BLOCK_BYTES = 4 << 20
MIN_BLOCK_BYTES = 256 << 10


def estimate_block_count(texts_df: DataFrame, block_bytes: int) -> int:
    """Estimate the block count from the total ``n_bytes``, using smaller blocks if cores would otherwise be idle."""
    n_bytes = texts_df.agg(F.sum("n_bytes")).first()[0] or 0
    min_blocks = min(
        2 * texts_df.sparkSession.sparkContext.defaultParallelism,
        n_bytes // MIN_BLOCK_BYTES,
    )
    return max(1, min_blocks, math.ceil(n_bytes / block_bytes))


def map_with_fingerprint_counts(
    texts_df: DataFrame,
    fingerprint: census.Fingerprinter,
    finalize: census.BlockFinalizer,
    schema: StructType | str,
) -> DataFrame:
    """Apply ``finalize`` to each block of texts, its fingerprints and their global counts, and materialise the result.

    ``texts_df`` must be materialised and have a unique ``text_id`` and an ``n_bytes`` column. Both passes reuse the
    same shuffle. About one fingerprint in a million collides with another, regardless of corpus size, so counts can
    be too high but never too low.
    """
    n_blocks = estimate_block_count(texts_df, BLOCK_BYTES)
    blocks_df = texts_df.withColumn(
        "block", pmod(xxhash64("text_id"), lit(n_blocks))
    ).repartition("block")
    partials_df = blocks_df.groupBy("block").applyInArrow(
        lambda block: census.report(block, fingerprint, n_blocks),
        census.PARTIAL_COUNTS_SCHEMA,
    )
    totals_df = partials_df.groupBy("bucket").applyInArrow(
        lambda bucket: census.merge_partial_counts(bucket), census.GLOBAL_COUNTS_SCHEMA
    )
    cogrouped = blocks_df.groupBy("block").cogroup(totals_df.groupBy("block"))
    return stored(
        cogrouped.applyInArrow(
            lambda block, totals: census.finalize_block(
                block, totals, fingerprint, finalize
            ),
            schema,
        ),
        "census",
    )
