"""Read and write inputs for later runs: training vectors, and term summaries for sizing a run."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, lit, struct
from pyspark.sql.types import StructType

from broadsheet.operators.sketches import build_monthly_summaries
from broadsheet.operators.vocabulary import Vocabulary, build_sparse_vectors
from broadsheet.sources.store import Store


def write_training_corpus(
    articles: DataFrame, stop_words: Collection[str], path: str
) -> DataFrame:
    """Write the numbered TF-IDF vectors and vocabulary, and return each vector's term ids, counts and weight sum."""
    store = Store(articles.sparkSession, path)
    vocabulary = Vocabulary.of_articles(articles, stop_words)
    with store.change():
        store.write("vocabulary", vocabulary.terms)
        # Match MLlib's storage schema for sparse vectors.
        features = struct(
            lit(0).cast("tinyint").alias("type"),
            lit(store.read("vocabulary").count()).alias("size"),
            col("term_ids").alias("indices"),
            col("weights").alias("values"),
        )
        vectors = build_sparse_vectors(articles, vocabulary, stop_words)
        store.write(
            "vectors",
            vectors.select("doc_no", "id", "term_counts", features.alias("features")),
        )
    weight_sum = aggregate(
        "features.values", lit(0.0), lambda total, weight: total + weight
    )
    return store.read("vectors").select(
        "doc_no",
        "id",
        col("features.indices").alias("term_ids"),
        "term_counts",
        weight_sum.alias("weight_sum"),
    )


def read_training_corpus(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the stored vectors, with an MLlib-compatible ``features`` column, and their vocabulary."""
    store = Store(spark, path)
    schema = StructType.fromDDL("doc_no bigint, id string").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(
        *store.folders("vectors").values()
    ), store.read("vocabulary")


def write_term_summaries(
    articles: DataFrame, stop_words: Collection[str], path: str
) -> None:
    """Write one mergeable summary per month, so any set of months can be sized without rescanning the articles."""
    store = Store(articles.sparkSession, path)
    with store.change():
        store.write("summaries", build_monthly_summaries(articles, stop_words))


def read_term_summaries(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read("summaries")
