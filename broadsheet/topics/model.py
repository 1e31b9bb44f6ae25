"""Fitted topic models, with topic listing, inference and persistence."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, lower, posexplode
from pyspark.sql.types import StructType

from broadsheet.kernels import lda
from broadsheet.options import Period
from broadsheet.runtime import create_local_df
from broadsheet.schemas import TOPIC_SCHEMA
from broadsheet.sources.store import Store

INFERENCE_ITERATIONS = 20
# Round reported weights well above floating-point summation error so that results are reproducible across runs.
WEIGHT_DECIMALS = 12


class Topic(NamedTuple):
    """A topic's 1-based number and its top words, with weights normalised over the whole topic."""

    number: int
    words: list[str]
    weights: list[float]


class FittedTopics(ABC):
    """Common interface for in-memory and table-backed topic models.

    ``masses`` holds the TF-IDF assigned to each topic, summed over all ``n_terms`` terms.
    """

    masses: np.ndarray
    n_terms: int
    n_fitted: int
    training_seconds: float

    @property
    def is_empty(self) -> bool:
        return self.n_terms == 0

    @property
    def n_topics(self) -> int:
        return len(self.masses)

    @abstractmethod
    def topics(self, n_words: int) -> list[Topic]:
        """Return each topic's top terms with a positive weight, breaking ties by term."""

    @abstractmethod
    def term_weights(self, spark: SparkSession) -> DataFrame:
        """Return the ``weight`` per ``topic`` and ``term``, with the ``topic_share`` of total TF-IDF."""

    @abstractmethod
    def term_totals(self, spark: SparkSession) -> DataFrame:
        """Return each ``term`` with its ``idf`` and per-topic TF-IDF ``totals``."""

    @abstractmethod
    def weightless_terms(self) -> list[str]:
        """Return the terms that occur in every training article and therefore have zero TF-IDF."""

    @abstractmethod
    def apply(self, articles: DataFrame) -> DataFrame:
        """Infer each article's topic distribution from its body alone.

        Replaces ``body_text`` with ``shares`` (one per topic, uniform if no term is known), ``n_known`` (occurrences
        of terms with a positive weight), ``mass`` (their TF-IDF) and the TF-IDF-weighted ``log_likelihood``.
        """

    def save(self, store: Store) -> None:
        """Write the vocabulary, inverse document frequencies and topics. Call this within ``store.change``."""
        store.write("model", self.term_totals(store.spark))
        store.notes.update(n_topics=self.n_topics, n_fitted=self.n_fitted)

    def ranged_topics(
        self, spark: SparkSession, period: Period, n_words: int
    ) -> DataFrame:
        """Return the topics labelled with a period, in the schema that searches and topic reports expect."""
        rows = [
            (number, period.start, period.end, words, weights)
            for number, words, weights in self.topics(n_words)
        ]
        return create_local_df(spark, rows, TOPIC_SCHEMA)


@dataclass(frozen=True, eq=False)
class TopicModel(FittedTopics):
    """An in-memory model. ``totals`` holds the TF-IDF per topic (row) and term (column); ``terms`` is sorted.

    The vocabulary cap bounds the model's size, regardless of the number of articles.
    """

    terms: pa.Array
    idf: np.ndarray
    totals: np.ndarray
    n_fitted: int
    training_seconds: float = 0.0

    @classmethod
    def empty(cls, n_topics: int, n_fitted: int) -> TopicModel:
        """Create an empty model for articles with no positive TF-IDF."""
        return cls(
            pa.array([], pa.string()), np.zeros(0), np.zeros((n_topics, 0)), n_fitted
        )

    @property
    def masses(self) -> np.ndarray:
        return self.totals.sum(axis=1)

    @property
    def n_terms(self) -> int:
        return len(self.terms)

    @property
    def weights(self) -> np.ndarray:
        """Each topic's distribution over the terms."""
        return self.totals / self.totals.sum(axis=1, keepdims=True)

    @property
    def lexicon(self) -> lda.Lexicon:
        return self.terms, np.arange(len(self.terms)), self.idf

    def topics(self, n_words: int) -> list[Topic]:
        topics = []
        for number, weights in enumerate(
            [] if self.is_empty else self.weights.round(WEIGHT_DECIMALS), start=1
        ):
            top_indices = np.argsort(-weights, kind="stable")[
                : min(n_words, np.count_nonzero(weights))
            ]
            topics.append(
                Topic(
                    number,
                    self.terms.take(top_indices).to_pylist(),
                    weights[top_indices].tolist(),
                )
            )
        return topics

    def term_weights(self, spark: SparkSession) -> DataFrame:
        table = pa.table(
            {"term": self.terms, "weights": lda.matrix_to_list_array(self.weights.T)}
        )
        shares = lit((self.totals.sum(axis=1) / (self.totals.sum() or 1.0)).tolist())
        exploded = spark.createDataFrame(table).select(
            "term", posexplode("weights").alias("place", "weight")
        )
        return exploded.select(
            (col("place") + 1).alias("topic"),
            "term",
            "weight",
            get(shares, "place").alias("topic_share"),
        )

    def term_totals(self, spark: SparkSession) -> DataFrame:
        table = pa.table(
            {
                "term": self.terms,
                "idf": self.idf,
                "totals": lda.matrix_to_list_array(self.totals.T),
            }
        )
        return spark.createDataFrame(table)

    def weightless_terms(self) -> list[str]:
        return self.terms.filter(self.idf == 0).to_pylist()

    def apply(self, articles: DataFrame) -> DataFrame:
        """Infer topics in a single pass, broadcasting the model to avoid a shuffle."""
        model_bc = articles.sparkSession.sparkContext.broadcast(
            (self.lexicon, lda.smooth_topic_terms(self.totals))
        )
        passthrough_df = articles.drop("body_text")
        schema = StructType(
            [*passthrough_df.schema, *StructType.fromDDL(lda.FOLD_IN_SCHEMA)]
        )
        texts = articles.select(
            *passthrough_df.columns, lower("body_text").alias("text")
        )
        return texts.mapInArrow(
            partial(lda.fold_in, shared=model_bc, iterations=INFERENCE_ITERATIONS),
            schema,
        )

    @classmethod
    def load(cls, store: Store) -> TopicModel:
        """Load an entire saved model into driver memory. If its size is unknown, use ``em.load_topics``."""
        terms, idf, totals = (
            column.combine_chunks()
            for column in store.read("model").toArrow().sort_by("term")
        )
        matrix = (
            totals.flatten().to_numpy().reshape(-1, store.notes["n_topics"]).T.copy()
        )
        return cls(terms, idf.to_numpy(), matrix, store.notes["n_fitted"])
