"""Score document quality with gradient-boosted trees over text statistics.

The trees learn a threshold for each heuristic from labelled data. Monotonic constraints ensure that more symbols,
capitals, exclamation marks or repetition never increase the score, even with noisy labels.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, greatest, lit

from broadsheet.llm.frames import sample_labelled_docs, text_or_empty
from broadsheet.llm.kernels import statistics, trees
from broadsheet.llm.kernels.trees import BoostingConfig, Forest

MAX_TRAINING_ROWS = 50_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
DEFAULT_BOOSTING = BoostingConfig()

# Maps each feature to its (numerator, denominator) counts. A denominator of None means the raw count is used.
FEATURES = {
    "length": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "stops": ("n_stops", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
    "variety": ("n_distinct_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
MONOTONE_CONSTRAINTS = {
    "symbols": -1,
    "capitals": -1,
    "exclamations": -1,
    "variety": 1,
    "repeated_lines": -1,
    "repeated_words": -1,
}


def compute_text_statistics() -> Column:
    """Return a struct of ``statistics.COUNT_FIELDS`` for the ``text`` column. Words are split on ASCII whitespace."""

    @arrow_udf(", ".join(f"{name} bigint" for name in statistics.COUNT_FIELDS))
    def compute_counts(texts: pa.Array) -> pa.Array:
        return statistics.count(texts)

    return compute_counts.asNondeterministic()(text_or_empty())


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    directions: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    boosting: BoostingConfig = DEFAULT_BOOSTING,
) -> Forest:
    """Fit the quality model on a sample of up to ``max_rows`` documents with ``labels`` (``doc_id``, ``quality``).

    ``directions`` maps ``FEATURES`` names to monotonic constraints: 1 for increasing and -1 for decreasing. Null
    labels are ignored. If there are no labels, every text scores 0.5.
    """
    if unknown := directions.keys() - FEATURES.keys():
        raise ValueError(f"no such features: {sorted(unknown)}")
    sample = sample_labelled_docs(docs, labels, "quality", max_rows).withColumn(
        "statistics", compute_text_statistics()
    )
    table = (
        sample.select("doc_id", "label", _build_features().alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    constraints = np.array([directions.get(name, 0) for name in FEATURES])
    return trees.boost(feature_matrix, table["label"].to_numpy(), constraints, boosting)


def score_quality(
    docs: DataFrame,
    forest: Forest,
    threshold: float = 0.5,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add ``statistics``, ``quality`` (0 to 1), ``base_failed`` and ``kept`` columns without a shuffle.

    ``base_failed`` flags texts with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of their
    words in repeated trigrams. Other texts are marked ``kept`` if their quality is at least ``threshold``.

    Null or empty text has zero for all counts and fails. Ids and duplicate rows have no effect. Existing output
    columns are overwritten, and empty input returns no rows.
    """
    n_features = len(FEATURES)

    @arrow_udf("double")
    def predict_quality(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.probability(features.flatten().to_numpy().reshape(-1, n_features))
        )

    n_words = col("statistics.n_words")
    n_repeated = col("statistics.n_repeat_words")
    return (
        docs.withColumn("statistics", compute_text_statistics())
        .withColumn("quality", predict_quality.asNondeterministic()(_build_features()))
        .withColumn(
            "base_failed",
            (n_words < min_words) | (100 * n_repeated > max_repeat_percent * n_words),
        )
        .withColumn("kept", ~col("base_failed") & (col("quality") >= threshold))
    )


def _build_features() -> Column:
    counts = col("statistics")
    ratios = FEATURES.values()
    return array(
        *(
            counts[numer] / (greatest(counts[denom], lit(1)) if denom else 1)
            for numer, denom in ratios
        )
    )
