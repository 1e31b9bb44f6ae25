"""Fit and apply a topic model that is too large to broadcast, by keeping it as a table partitioned by term.

Initialisation and updates match the broadcast fit, so the topics are the same. Instead of broadcasting, each iteration
joins the article-term entries with the per-article and per-term totals, which costs shuffles but has no size limit.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType

from broadsheet.functions.tokens import term_counts, terms
from broadsheet.kernels import lda
from broadsheet.kernels.lda import TERM_SMOOTHING
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.ranking import number_rows, top_n_per_group
from broadsheet.runtime import materialize
from broadsheet.topics.corpus import Corpus
from broadsheet.topics.model import (
    INFERENCE_ITERATIONS,
    WEIGHT_DECIMALS,
    FittedTopics,
    Topic,
)

CELLS_PER_TASK = 4 << 20


@dataclass(frozen=True, eq=False)
class TableModel(FittedTopics):
    """A topic model backed by a ``table`` of ``term_totals`` rows. Only each topic's mass is kept in driver memory."""

    table: DataFrame
    masses: np.ndarray
    n_terms: int
    n_fitted: int
    training_seconds: float

    @classmethod
    def of(
        cls, table: DataFrame, n_fitted: int, training_seconds: float = 0.0
    ) -> TableModel:
        """Build a model from a stored ``table``, which must contain at least one term."""
        cells = table.select(posexplode("totals").alias("place", "total"))
        topics = sorted(
            cells.groupBy("place")
            .agg(F.sum("total").alias("mass"), count("*").alias("size"))
            .collect()
        )
        return cls(
            table,
            np.array([topic.mass for topic in topics]),
            topics[0].size,
            n_fitted,
            training_seconds,
        )

    def topics(self, n_words: int) -> list[Topic]:
        weights = self.term_weights(self.table.sparkSession)
        rounded = weights.withColumn(
            "weight", F.round("weight", WEIGHT_DECIMALS)
        ).filter(col("weight") > 0)
        top_terms = top_n_per_group(
            rounded, ["topic"], [desc("weight"), "term"], n_words, "rank"
        )
        rows = sorted(top_terms.select("topic", "rank", "term", "weight").collect())
        by_topic = [list(group) for _, group in groupby(rows, lambda row: row.topic)]
        return [
            Topic(
                group[0].topic,
                [row.term for row in group],
                [row.weight for row in group],
            )
            for group in by_topic
        ]

    def term_weights(self, spark: SparkSession) -> DataFrame:
        cells = self.table.select("term", posexplode("totals").alias("place", "total"))
        mass = get(lit(self.masses.tolist()), "place")
        return cells.select(
            (col("place") + 1).alias("topic"),
            "term",
            (col("total") / mass).alias("weight"),
            (mass / float(self.masses.sum())).alias("topic_share"),
        )

    def term_totals(self, spark: SparkSession) -> DataFrame:
        return self.table

    def weightless_terms(self) -> list[str]:
        return sorted(
            term
            for (term,) in self.table.filter(col("idf") == 0).select("term").collect()
        )

    def apply(self, articles: DataFrame) -> DataFrame:
        """Infer each article's topics. One salted join attaches its terms' rows, then all iterations run locally."""
        indexed = materialize(
            articles.withColumn("_row", monotonically_increasing_id())
        )
        keep_empty = not self.table.filter(col("term") == "").isEmpty()
        counts = indexed.select(
            "_row", inline(term_counts(terms((), keep_empty=keep_empty)))
        )
        joined = lookup_join(
            counts, self.table.filter(col("idf") > 0), ["term"], small=False
        )

        smoothed_masses = lit((self.masses + TERM_SMOOTHING * self.n_terms).tolist())
        term_probs = zip_with(
            "totals",
            smoothed_masses,
            lambda total, mass: (total + TERM_SMOOTHING) / mass,
        ).alias("side")
        entries = joined.groupBy("_row").agg(
            collect_list(struct("tf", "idf", term_probs)).alias("entries")
        )
        enriched = (
            indexed.drop("body_text")
            .join(entries.hint("merge"), "_row", "left")
            .drop("_row")
        )
        schema = StructType(
            [
                *articles.drop("body_text").schema,
                *StructType.fromDDL(lda.FOLD_IN_SCHEMA),
            ]
        )
        infer = partial(
            lda.fold_in_joined, n_topics=self.n_topics, iterations=INFERENCE_ITERATIONS
        )
        return enriched.mapInArrow(infer, schema)


def fit_as_table(
    corpus: Corpus, group: str, n_topics: int, seed: int, iterations: int
) -> TableModel:
    """Fit a model to one group of the corpus by expectation maximisation. The group must have positive TF-IDF."""
    start_time = time.perf_counter()
    in_group = col("group") == group
    vocabulary = corpus.terms.filter(in_group).select(
        "term", "idf", "doc_freq", "n_docs"
    )
    vocabulary = materialize(number_rows(vocabulary, ["term"], "slot"))
    n_terms, n_docs = vocabulary.agg(count("*"), F.max("n_docs")).first()

    n_slots = max(1, CELLS_PER_TASK // n_topics)
    sample_weights = partial(
        lda.leaning_rows, n_topics=n_topics, n_terms=n_terms, seed=seed, n_slots=n_slots
    )
    initial_weights = corpus.spark.range(0, n_terms, n_slots).mapInArrow(
        sample_weights, "slot bigint, side array<double>"
    )
    weighted_terms = materialize(
        vocabulary.filter(col("idf") > 0).join(initial_weights, "slot")
    )
    articles = corpus.articles.filter(in_group)
    counts = articles.select(
        "*", inline(term_counts(terms((), keep_empty=corpus.keep_empty)))
    ).drop("body_text")
    entries = lookup_join(
        counts, weighted_terms, ["term"], small=False, demand="doc_freq"
    )
    topic_weights = col("side")
    if "first_topic" in articles.columns:
        topic_weights = transform(
            topic_weights, lambda _, topic: (topic == col("first_topic")).cast("double")
        )
    allocations = _allocate_to_topics(
        entries.withColumn("value", col("tf") * col("idf")), topic_weights
    )

    for _ in range(iterations):
        article_vectors = _collect_topic_vectors(
            _sum_topic_allocations(allocations, "id"),
            ["id"],
            col("total") + lda.article_smoothing(n_topics),
        )
        smoothed = (col("total") + TERM_SMOOTHING) / (
            col("mass") + TERM_SMOOTHING * n_terms
        )
        term_vectors = materialize(
            _collect_topic_vectors(
                _with_topic_mass(allocations), ["term", "doc_freq"], smoothed
            )
        )
        entries = lookup_join(
            allocations.select("id", "term", "value"),
            term_vectors,
            ["term"],
            small=False,
            demand="doc_freq",
        )
        entries = entries.join(
            article_vectors.withColumnRenamed("side", "article_side"), "id"
        )
        allocations = _allocate_to_topics(
            entries,
            zip_with("side", "article_side", lambda term, article: term * article),
        )

    totals = _collect_topic_vectors(
        _sum_topic_allocations(allocations, "term"), ["term"], col("total")
    )
    totals_or_zeros = coalesce("side", array_repeat(lit(0.0), n_topics)).alias("totals")
    table = materialize(
        vocabulary.join(totals, "term", "left").select("term", "idf", totals_or_zeros)
    )
    return TableModel.of(table, n_docs, time.perf_counter() - start_time)


def _allocate_to_topics(entries: DataFrame, topic_weights: Column) -> DataFrame:
    """Allocate each entry's ``value`` across topics: a topic receives its weight times the entry's ``scale``."""
    weighted = entries.withColumn("claims", topic_weights)
    scaled = weighted.withColumn(
        "scale", col("value") / aggregate("claims", lit(0.0), lambda acc, x: acc + x)
    )
    return materialize(
        scaled.select("id", "term", "doc_freq", "value", "claims", "scale")
    )


def _sum_topic_allocations(parts: DataFrame, *keys: str) -> DataFrame:
    cells = parts.select(*keys, "scale", posexplode("claims").alias("topic", "claim"))
    return cells.groupBy(*keys, "topic").agg(
        F.sum(col("claim") * col("scale")).alias("total")
    )


def _with_topic_mass(parts: DataFrame) -> DataFrame:
    """Return the ``total`` per term and topic, joined with the topic's ``mass``. One row per topic is broadcast."""
    totals = materialize(_sum_topic_allocations(parts, "term", "doc_freq"))
    return totals.join(
        broadcast(totals.groupBy("topic").agg(F.sum("total").alias("mass"))), "topic"
    )


def _collect_topic_vectors(
    totals: DataFrame, keys: list[str], value: Column
) -> DataFrame:
    cells = collect_list(struct("topic", value.alias("value")))
    return totals.groupBy(*keys).agg(sort_array(cells)["value"].alias("side"))
