"""Remove byte substrings that also occur in an earlier document, using suffix arrays (Lee et al., 2022).

A corpus-wide suffix array is too large for one machine or a shuffle, so the corpus is partitioned into many small
suffix arrays without losing any matches:

1. Every window has an anchor, and identical windows have the same anchor. A counting pass finds anchors shared by
   several texts and assigns each a partition key, ``home``: the location of its first occurrence. Windows with any
   other anchor occur in no other text.
2. Excerpts with shared anchors are shuffled by ``home``, which co-locates all occurrences of a window.
3. A suffix array is built over each group's excerpts using Lyndon grouping. Identical windows are adjacent in it and
   are compared byte by byte.

A very frequent anchor would cause partition skew. Its excerpts are deduplicated by content, keeping the earliest,
and then reprocessed with the whole window as the anchor, which splits the hot key as finely as possible.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    substring,
    when,
    xxhash64,
)

from broadsheet.llm.census import estimate_block_count, map_with_fingerprint_counts
from broadsheet.llm.frames import (
    MAX_ID,
    deduplicate_texts,
    join_by_text,
    let,
    stored,
    text_or_empty,
    unnest_columns,
)
from broadsheet.llm.kernels import excerpts as kernel
from broadsheet.llm.spans import map_span_gaps, merge_spans_by_text, resolve_spans
from broadsheet.operators.joins import lookup_join

MIN_BYTES = 50
ANCHOR_BYTES = 32
MAX_OWNERS = 16
SORT_BYTES = 1 << 20


def remove_earlier_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    anchor_bytes: int = ANCHOR_BYTES,
    max_owners: int = MAX_OWNERS,
) -> DataFrame:
    """Add the ``spans`` (``start``, ``end``) to remove from each text's UTF-8 bytes, and the ``kept`` bytes.

    A byte is removed if it is part of a ``min_bytes``-long substring that also occurs in a document with a smaller id.
    Substrings are matched against the original input and never cross documents. Spans are maximal and may end inside
    a multibyte character, so ``kept`` is binary. ``anchor_bytes`` and ``max_owners`` affect only performance.

    Null and empty texts have empty ``kept`` and ``spans``. Rows with the same id are not deduplicated against each
    other, and null ids sort last. Existing output columns are overwritten. Empty input produces empty output.
    """
    if min_bytes < 2 or min(anchor_bytes, max_owners) < 1:
        raise ValueError(
            "min_bytes must be at least 2, and anchor_bytes and max_owners at least 1"
        )
    texts = deduplicate_texts(docs)
    segments = texts.select(
        "text_id",
        col("text_id").alias("origin"),
        coalesce("doc_id", lit(MAX_ID)).alias("doc_id"),
        lit(0).cast("bigint").alias("start"),
        "n_bytes",
        col("text").cast("binary").alias("text"),
    )
    keyed_dfs, span_dfs = [], []
    for anchor_size in sorted({min(anchor_bytes, min_bytes), min_bytes}):
        excerpts = map_with_fingerprint_counts(
            segments,
            partial(
                kernel.anchors,
                window=min_bytes,
                anchor=anchor_size,
                max_owners=max_owners,
            ),
            partial(kernel.shared_excerpts, window=min_bytes, max_owners=max_owners),
            kernel.EXCERPT_SCHEMA,
        )
        keyed_dfs.append(excerpts.filter(col("home").isNotNull()))
        segments, duplicate_spans = _split_duplicate_excerpts(
            excerpts.filter(col("home").isNull())
        )
        span_dfs.append(duplicate_spans)
    span_dfs.append(
        _match_in_suffix_arrays(reduce(DataFrame.union, keyed_dfs), min_bytes)
    )

    joined = join_by_text(
        docs,
        merge_spans_by_text(texts, stored(reduce(DataFrame.union, span_dfs), "spans")),
    )
    text_bytes = text_or_empty("row.text").cast("binary")
    is_duplicate = coalesce(col("row.doc_id").cast("bigint"), lit(MAX_ID)) > col(
        "first_id"
    )
    spans = resolve_spans(
        is_duplicate & (length(text_bytes) >= min_bytes), length(text_bytes)
    )
    remaining = let(
        text_bytes,
        lambda data: map_span_gaps(spans, length(data), partial(substring, data)),
    )
    return unnest_columns(
        joined,
        spans=spans,
        kept=array_join(remaining.cast("array<string>"), "").cast("binary"),
    )


def _split_duplicate_excerpts(excerpts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the excerpts with no exact duplicate in an earlier document, and the spans of the duplicates."""
    earliest = excerpts.groupBy("text").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_copies")
    )
    masked = lookup_join(
        excerpts, stored(earliest, "earliest"), ["text"], small=False, demand="n_copies"
    ).select(
        monotonically_increasing_id().alias("text_id"),
        "origin",
        "doc_id",
        "start",
        "n_bytes",
        when(col("doc_id") == col("first_id"), col("text")).alias("text"),
    )
    masked = stored(masked, "crowded")
    spans = masked.filter(col("text").isNull()).selectExpr(
        "origin AS text_id", "start", "start + n_bytes AS end"
    )
    return masked.filter(col("text").isNotNull()), spans


def _match_in_suffix_arrays(excerpts: DataFrame, window: int) -> DataFrame:
    batch_id = pmod(xxhash64("home"), lit(estimate_block_count(excerpts, SORT_BYTES)))
    batches = excerpts.withColumn("batch", batch_id).groupBy("batch")
    return batches.applyInArrow(
        lambda table: kernel.find_earlier_matches(table, window), kernel.SPAN_SCHEMA
    )
