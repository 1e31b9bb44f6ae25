"""Mix corpus sources according to target weights, with word-level precision.

Documents are sorted within each source by a pseudorandom hash key, and a cumulative sum of their sizes determines the
budget cutoff. If a budget exceeds its source's size, the source is first repeated for as many full epochs as fit.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from broadsheet.llm.frames import (
    WORD,
    stored,
    text_or_empty,
    unnest_columns,
    drop_nested_text,
    nest_columns,
)
from broadsheet.llm.repeats import find_duplicate_keys, spread_crowds
from broadsheet.operators.joins import fits_broadcast, lookup_join
from broadsheet.operators.ranking import number_rows
from broadsheet.runtime import materialize

MAX_EPOCHS = 3
MIN_RANGES = 1024
ROWS_PER_RANGE = 100_000

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The ``None`` key matches rows with a null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [col("source").asc_nulls_last()], "place")
        weight = lit([float(weight) for weight in weights])[col("place") % len(weights)]
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """Add each row's word count (``size``), its source's ``source_size`` and ``target``, and words sampled (``taken``).

    The total budget is ``share`` of all words, split across sources by weight. Each target is capped at ``max_epochs``
    times the source size, and the excess is redistributed by weight. Within a source, ``taken`` sums to the rounded
    target, so at most one row is truncated. The plan is deterministic for the same rows and seed, regardless of
    partitioning.

    Null is treated as a regular source, and sources without a positive weight are not sampled. Null or empty text has
    size 0. Rows with null ids and duplicate rows count as separate documents. Existing output columns are overwritten,
    and empty input returns no rows. Set ``keep_text=False`` to drop the text and avoid shuffling it.
    """
    nested = nest_columns(
        docs,
        # Wrap the join key in a struct to make the join null-safe.
        origin=struct(col("source").cast("string").alias("source")),
        size=regexp_count(text_or_empty(), lit(WORD)).cast("bigint"),
        key=xxhash64(lit(seed), "doc_id", text_or_empty()),
    )
    rows = stored(nested if keep_text else drop_nested_text(nested), "sized")
    sources = materialize(
        rows.groupBy("origin").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_rows")
        )
    )
    budgets = _compute_source_budgets(
        weighting(sources.withColumn("source", col("origin.source"))), share, max_epochs
    )

    # Keys are uniformly distributed, so equal-width key ranges are balanced. Larger sources get more ranges.
    keyed = spread_crowds(rows, find_duplicate_keys(rows)).withColumn(
        "key", shiftrightunsigned("key", 1)
    )
    ranged = lookup_join(keyed, budgets, ["origin"], demand="n_rows")
    ranged = ranged.withColumn("range", floor(col("key") / 2.0**63 * col("n_ranges")))
    offsets = _compute_range_offsets(ranged)
    joined = ranged.join(
        broadcast(offsets) if fits_broadcast(offsets) else offsets, ["origin", "range"]
    )
    offset = col("start") + _exclusive_cumsum(
        Window.partitionBy("origin", "range").orderBy("key", "row.doc_id", "size")
    )

    size = col("size")
    n_sampled = col("epochs") * size + greatest(
        lit(0), least(size, col("remainder") - offset)
    )
    return unnest_columns(
        joined,
        size=size,
        source_size=col("source_size"),
        target=col("target"),
        taken=n_sampled,
    )


def mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Apply ``plan_mix``, returning each row with its original columns once per epoch in which it is sampled.

    The document at a source's budget cutoff is truncated after the last word that fits. Rows with no words are dropped.
    """
    nested = nest_columns(
        docs, doc_id=col("doc_id"), source=col("source"), text=col("text")
    )
    nested = nested.withColumn("row", col("row").withField("text", lit("")))
    plan = plan_mix(nested, weighting, share, max_epochs, seed).filter(col("taken") > 0)
    last_epoch = call_function("div", col("taken") - 1, col("size")).cast("int")
    exploded = plan.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    n_remaining = col("taken") - col("epoch") * col("size")
    text = when(n_remaining >= col("size"), col("text")).otherwise(
        _truncate_to_words(col("text"), n_remaining)
    )
    return unnest_columns(
        exploded.withColumn("row", col("row").withField("text", text))
    )


def _compute_source_budgets(
    weighted_sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a ``remainder``, and ``n_ranges`` to sort in."""
    sources = materialize(
        weighted_sources.withColumn("weight", greatest("weight", lit(0.0)))
    )
    size = col("source_size")
    weight = col("weight")
    n_rows, n_words = (
        total or 0 for total in sources.agg(F.sum("n_rows"), F.sum(size)).first()
    )

    # Water-filling: the rate (words per unit of weight) only increases as sources reach their cap, so the loop
    # terminates once no additional source is capped.
    rate, max_words = 0.0, size * max_epochs
    while True:
        capped = weight * rate > max_words
        allocated, free_weight = sources.agg(
            F.sum(when(capped, max_words)), F.sum(when(~capped, weight))
        ).first()
        next_rate = (
            (share * n_words - (allocated or 0)) / free_weight if free_weight else rate
        )
        if next_rate <= rate:
            break
        rate = next_rate

    target = least(weight * rate, max_words.cast("double"))
    budget = F.round(target).cast("bigint")
    epoch_size = greatest(size, lit(1))
    rows_per_range = min(ROWS_PER_RANGE, n_rows // MIN_RANGES + 1)
    return sources.select(
        "origin",
        "n_rows",
        size,
        target.alias("target"),
        call_function("div", budget, epoch_size).alias("epochs"),
        (budget % epoch_size).alias("remainder"),
        ceil(col("n_rows") / rows_per_range).alias("n_ranges"),
    )


def _compute_range_offsets(ranged: DataFrame) -> DataFrame:
    """Compute each range's word offset in its source, using a two-level prefix sum so no task handles all ranges."""
    block = floor(col("range") / sqrt("n_ranges")).alias("stretch")
    range_totals = materialize(
        ranged.groupBy("origin", block, "range").agg(F.sum("size").alias("size"))
    )
    block_totals = range_totals.groupBy("origin", "stretch").agg(
        F.sum("size").alias("size")
    )
    block_offset = _exclusive_cumsum(
        Window.partitionBy("origin").orderBy("stretch")
    ).alias("before")
    joined = range_totals.join(
        block_totals.select("origin", "stretch", block_offset), ["origin", "stretch"]
    )
    range_offset = col("before") + _exclusive_cumsum(
        Window.partitionBy("origin", "stretch").orderBy("range")
    )
    return materialize(joined.select("origin", "range", range_offset.alias("start")))


def _exclusive_cumsum(window: WindowSpec) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")


def _truncate_to_words(text: Column, n_words: Column) -> Column:
    words_with_whitespace = regexp_extract_all(
        text, lit(rf"\G[\x20\x09-\x0D]*+{WORD}"), 0
    )
    return array_join(F.slice(words_with_whitespace, 1, n_words.cast("int")), "")
