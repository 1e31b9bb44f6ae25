"""Score texts for toxicity with a factorization machine over hashed terms.

Each term has a weight and a latent vector, and every pair of terms in a text contributes the dot product of their
vectors. This captures interactions a linear model cannot, such as an insult that is toxic only when a group is named.

Features use the full 64-bit term hash, and every term that is informative alone or in a pair is selected. Hashing
into a fixed number of buckets would make every long text collide with some toxic term.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, greatest, lit, log, when

from broadsheet.llm.frames import sample_labelled_docs, stored, text_or_empty
from broadsheet.llm.kernels import factorization as kernel
from broadsheet.llm.kernels.arrays import from_binary
from broadsheet.llm.kernels.factorization import FactorizationMachine, TrainingConfig

MAX_TRAINING_ROWS = 50_000
# About 1 in 2,000 terms reaches this G statistic by chance.
MIN_G_STATISTIC = 12.0
DEFAULT_TRAINING = TrainingConfig()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    min_evidence: float = MIN_G_STATISTIC,
    training: TrainingConfig = DEFAULT_TRAINING,
) -> FactorizationMachine:
    """Fit a model on a sample of at most ``max_rows`` documents that have ``labels`` (``doc_id``, ``toxic``).

    Terms are counted in Spark and selected if their G statistic against the label is at least ``min_evidence``. Terms
    that are uninformative alone are added when a pairwise interaction explains the residuals, and the model is refit
    until no new features are added. Only sparse rows for the candidate terms are collected to the driver.

    Null labels are ignored. With no labels or only one class, every text gets the same score.
    """
    sample = stored(
        sample_labelled_docs(docs, labels, "toxic", max_rows), "toxicity-sample"
    )
    n_rows, n_toxic = sample.agg(F.count("*"), count_if(col("label") == 1)).first()
    g_statistic = _g_statistic(col("label_sum"), col("n_texts"), n_toxic, n_rows)
    features = np.sort(
        _get_feature_hashes(
            _count_features(sample).filter(g_statistic >= min_evidence).toArrow()
        )
    )
    # Balance the class weights, as in training.
    class_size = when(col("label") == 1, n_toxic).otherwise(n_rows - n_toxic)
    residual = (
        (col("label") - col("toxicity")) * min(n_toxic, n_rows - n_toxic) / class_size
    )
    while True:
        model = kernel.train(
            features, *_collect_sparse_rows(sample, features), training
        )
        if not (0 < n_toxic < n_rows and training.n_factors):
            return model
        residuals = score_toxicity(sample, model).select(
            "doc_id", residual.alias("label"), "text"
        )
        features = np.union1d(
            features,
            _select_interaction_features(
                stored(residuals, "toxicity-errors"), min_evidence
            ),
        )
        if len(features) == len(model.features):
            return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed from the full text alone. Does not shuffle.

    Null and empty texts get the bias-only score. Ids and duplicates do not affect scores. An existing ``toxicity``
    column is overwritten. Empty input produces empty output.
    """

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return model.scores(texts)

    # Mark the UDF nondeterministic so it is evaluated once even when both a filter and a projection use the score.
    return docs.withColumn("toxicity", toxicity.asNondeterministic()(text_or_empty()))


def _select_interaction_features(
    residuals: DataFrame, min_evidence: float
) -> np.ndarray:
    """Return the features in term pairs whose texts have systematically biased residuals (the ``label`` column).

    The threshold grows with the number of candidates to correct for multiple comparisons, keeping the false positive
    rate close to that of the single-term test. A pair's statistic is at most twice the sum of absolute residuals over
    either term's texts, which prunes most terms before the search.
    """
    counts = (
        _count_features(residuals.withColumn("label", F.abs("label")))
        .filter(2 * col("label_sum") >= min_evidence)
        .toArrow()
    )
    threshold = min_evidence + 2 * math.log(max(len(counts), 1))
    features = np.sort(
        _get_feature_hashes(counts)[2 * counts["label_sum"].to_numpy() >= threshold]
    )
    if not len(features):
        return features
    spark = residuals.sparkSession
    broadcast_rows = spark.sparkContext.broadcast(
        _collect_sparse_rows(residuals, features)
    )
    search_pairs = partial(
        kernel.paired_columns, shared=broadcast_rows, min_evidence=threshold
    )
    selected = (
        spark.range(len(features))
        .toDF("column")
        .mapInArrow(search_pairs, "column bigint")
        .toArrow()
    )
    broadcast_rows.unpersist()
    return features[selected["column"].to_numpy()]


def _count_features(sample: DataFrame) -> DataFrame:
    counts = sample.mapInArrow(kernel.count_features, kernel.COUNT_SCHEMA).groupBy(
        "feature"
    )
    return counts.agg(*(F.sum(name).alias(name) for name in ("label_sum", "n_texts")))


def _get_feature_hashes(counts: pa.Table) -> np.ndarray:
    return counts["feature"].to_numpy().view(np.uint64)


def _collect_sparse_rows(
    sample: DataFrame, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the sample, sorted by id, as column indices into ``features``, row offsets and labels."""
    schema = sample.drop("text").schema.add("columns", "binary")
    rows = (
        sample.mapInArrow(partial(kernel.encode, features=features), schema)
        .toArrow()
        .sort_by("doc_id")
    )
    return *from_binary(rows["columns"], np.int32), rows["label"].to_numpy()


def _g_statistic(
    n_positive: Column, n_texts: Column, total_positive: int, total_texts: int
) -> Column:
    """Compute the G statistic for the association between a term's presence and the label (Dunning, 1993)."""

    def sum_n_log_n(*counts: Column) -> Column:
        return sum(count * log(greatest(count, lit(1))) for count in counts)

    positive = lit(total_positive)
    total = lit(total_texts)
    observed = (
        n_positive,
        n_texts - n_positive,
        positive - n_positive,
        total - n_texts - positive + n_positive,
    )
    return F.abs(
        2
        * (
            sum_n_log_n(*observed, total)
            - sum_n_log_n(n_texts, total - n_texts, positive, total - positive)
        )
    )
