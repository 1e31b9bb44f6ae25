"""Remove long word sequences that occur more than once, using a compacted de Bruijn graph.

1. Each sequence of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``. Anchor counts first
   filter out text that cannot contain a repeated window, which is most of the corpus.
2. Repeated edges are compacted into unitigs. Each text is then represented by a few *traversals*: ranges of source
   coordinates over which it follows part of a unitig.
3. Consecutive repeated edges do not imply a longer repeat, since each may recur in a different place. Matches are
   verified by coordinates: two windows are equal if and only if they start at the same offset of a unitig and
   continue through the same unitigs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    flatten,
    greatest,
    inline,
    lead,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    trim,
    when,
)

from broadsheet.llm.census import map_with_fingerprint_counts
from broadsheet.llm.frames import (
    deduplicate_texts,
    join_by_text,
    let,
    stored,
    text_or_empty,
    unnest_columns,
)
from broadsheet.llm.kernels import walks as kernel
from broadsheet.llm.spans import map_span_gaps, merge_spans_by_text, resolve_spans
from broadsheet.llm.unitigs import compact
from broadsheet.operators.joins import lookup_join

WINDOW_WORDS = 35
EDGE_WORDS = 28


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, k: int = EDGE_WORDS
) -> DataFrame:
    """Add ``n_words``, the word ``spans`` (``start``, ``end``) to remove, and the space-joined ``kept`` words.

    Words are split on ASCII whitespace and compared by 64-bit hash without normalisation. A word is removed if it is
    part of a ``window``-word sequence that also starts at another position, in the same document or another. All
    occurrences are removed, and windows are matched against the original input. ``k`` affects only performance.

    Null and empty texts have no words, and nothing is removed from texts shorter than the window. Ids are ignored, so
    a duplicate row counts as a second occurrence. Existing output columns are overwritten. Empty input produces empty
    output.
    """
    if not 2 <= k <= window:
        raise ValueError("k must be from 2 through the window")
    texts = deduplicate_texts(docs)
    walks = map_with_fingerprint_counts(
        texts.select("text_id", "n_bytes", "text"),
        partial(kernel.anchors, window=window, k=k),
        partial(kernel.walks, window=window, k=k),
        kernel.WALK_SCHEMA,
    )
    steps = _extract_edge_occurrences(walks)
    edges = steps.groupBy("tail", "head").agg(
        count("*").alias("n_steps"), F.min("coordinate").alias("coordinate")
    )
    graph = compact(stored(edges.filter(col("n_steps") > 1), "edges"))
    paths = stored(
        _build_unitig_paths(_build_traversals(steps, graph), n_edges=window - k + 1),
        "routes",
    )
    matches = stored(_find_repeated_windows(paths, window), "spans")

    joined = join_by_text(docs, merge_spans_by_text(texts, matches)).withColumn(
        "words", _normalize_whitespace("row.text")
    )
    n_spaces = octet_length("words") - octet_length(replace("words", lit(" ")))
    with_counts = joined.withColumn(
        "n_words", n_spaces + (col("words") != "").cast("int")
    )
    spans = resolve_spans(
        (col("n_copies") > 1) & (col("n_words") >= window), col("n_words")
    )
    segments = let(
        split("words", " "),
        lambda words: map_span_gaps(spans, size(words), partial(F.slice, words)),
    )
    deduped_text = when(size(spans) == 0, col("words")).otherwise(
        array_join(flatten(segments), " ")
    )
    return unnest_columns(
        with_counts,
        n_words=col("n_words").cast("bigint"),
        spans=spans,
        kept=deduped_text,
    )


def _extract_edge_occurrences(walks: DataFrame) -> DataFrame:
    """Explode the graph walks into one row per edge occurrence."""
    n_edges = size("nodes") - 1
    pairs = arrays_zip(
        F.slice("nodes", 1, n_edges).alias("tail"),
        F.slice("nodes", 2, n_edges).alias("head"),
    )
    steps = walks.select(
        "text_id", "position", "coordinate", posexplode(pairs).alias("step", "edge")
    )
    return steps.selectExpr(
        "text_id",
        "position + step AS position",
        "coordinate + step AS coordinate",
        "edge.*",
    )


def _build_traversals(steps: DataFrame, graph: DataFrame) -> DataFrame:
    """Return the ranges [``start``, ``end``) where a text follows a ``unitig``, with ``offset = position - shift``."""
    joined = lookup_join(
        steps.drop("coordinate"),
        graph.drop("coordinate"),
        ["tail", "head"],
        small=False,
        demand="n_steps",
    )
    joined = joined.select(
        "text_id",
        "position",
        "unitig",
        (col("position") - col("offset")).alias("shift"),
    )
    run_id = col("position") - row_number().over(
        Window.partitionBy("text_id").orderBy("position")
    )
    traversals = joined.withColumn("unbroken", run_id).groupBy(
        "text_id", "unbroken", "unitig", "shift"
    )
    return traversals.agg(
        F.min("position").alias("start"), (F.max("position") + 1).alias("end")
    )


def _build_unitig_paths(traversals: DataFrame, n_edges: int) -> DataFrame:
    """Return the unitig path (``route``) and start offset range [``low``, ``high``) for windows of ``n_edges``."""
    lookahead = (
        Window.partitionBy("text_id", "unbroken")
        .orderBy("start")
        .rowsBetween(Window.currentRow, n_edges - 1)
    )
    with_lookahead = traversals.withColumn(
        "ahead", collect_list(struct("unitig", "start", "end")).over(lookahead)
    )
    candidates = with_lookahead.select(
        "*", posexplode("ahead").alias("n_passed", "last")
    )
    return candidates.select(
        "text_id",
        "shift",
        F.slice("ahead.unitig", 1, col("n_passed") + 1).alias("route"),
        (greatest("start", col("last.start") - (n_edges - 1)) - col("shift")).alias(
            "low"
        ),
        (least("end", col("last.end") - (n_edges - 1)) - col("shift")).alias("high"),
    ).filter(col("low") < col("high"))


def _find_repeated_windows(paths: DataFrame, window: int) -> DataFrame:
    """Return the word spans covered by windows that share a path and offset with another traversal.

    A sweep line over each path finds the offset ranges covered by exactly one traversal. There are few of these,
    however many texts share the path. Subtracting them from each traversal leaves its repeated ranges.
    """
    events = paths.selectExpr("route", "stack(2, low, 1, high, -1) AS (offset, change)")
    deltas = events.groupBy("route", "offset").agg(
        F.sum("change").alias("change"), count("*").alias("n_events")
    )
    by_offset = Window.partitionBy("route").orderBy("offset")
    coverage = deltas.withColumns(
        {
            "depth": F.sum("change").over(by_offset),
            "until": lead("offset").over(by_offset),
        }
    )
    unique_range = when(
        col("depth") == 1,
        struct(col("offset").alias("start"), col("until").alias("end")),
    )
    ranges_by_path = coverage.groupBy("route").agg(
        sort_array(collect_list(unique_range)).alias("lone"),
        F.sum("n_events").alias("n_events"),
    )
    joined = lookup_join(
        paths,
        stored(ranges_by_path, "sweeps"),
        ["route"],
        small=False,
        demand="n_events",
    )
    unique_ranges = F.filter(
        "lone",
        lambda span: (span["start"] >= col("low")) & (span["end"] <= col("high")),
    )
    starts = concat(array("low"), unique_ranges["end"])
    ends = concat(unique_ranges["start"], array("high"))
    repeated = joined.select(
        "text_id",
        "shift",
        inline(arrays_zip(starts.alias("first"), ends.alias("limit"))),
    )
    return repeated.filter(col("first") < col("limit")).select(
        "text_id",
        (col("first") + col("shift")).alias("start"),
        (col("limit") + col("shift") + (window - 1)).alias("end"),
    )


def _normalize_whitespace(column: str) -> Column:
    return trim(
        regexp_replace(
            text_or_empty(column),
            r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))",
            " ",
        )
    )
