"""Grouped articles with per-group vocabularies, prepared for topic model fitting."""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, expr, lit

from broadsheet.functions.dates import month_start
from broadsheet.functions.tokens import build_isin_sql
from broadsheet.operators.articles import filter_dated, filter_has_body
from broadsheet.operators.vocabulary import MAX_TERMS, Vocabulary
from broadsheet.runtime import create_scratch_dir, tuned

WHOLE_CORPUS_GROUP = "whole"
N_GROUP_BUCKETS = 4096


@dataclass(frozen=True, eq=False)
class GroupTerms:
    """One group's vocabulary, sorted by term, with each term's ``idf`` and total TF-IDF (``mass``)."""

    terms: pa.Array
    idf: np.ndarray
    mass: np.ndarray
    n_docs: int
    n_entries: int


@dataclass(frozen=True)
class Corpus:
    """The ``articles`` that have body text, and the vocabulary ``terms`` for each ``group``."""

    articles: DataFrame
    terms: DataFrame
    max_terms: int | None = MAX_TERMS
    keep_empty: bool = False

    @classmethod
    def of(
        cls,
        articles: DataFrame,
        stop_words: Collection[str],
        group: Column | None = None,
        max_terms: int | None = MAX_TERMS,
        keep_empty: bool = False,
    ) -> Corpus:
        """Build a corpus grouped by a non-null string column, defaulting to the single group ``WHOLE_CORPUS_GROUP``.

        ``max_terms`` and ``keep_empty`` are passed to ``Vocabulary.of_articles``.
        """
        group_col = lit(WHOLE_CORPUS_GROUP) if group is None else group
        grouped_df = filter_has_body(articles).select(
            "id", "body_text", group_col.alias("group")
        )
        vocabulary = Vocabulary.of_articles(
            grouped_df, stop_words, ["group"], max_terms, keep_empty
        )
        return cls(grouped_df, vocabulary.terms, max_terms, keep_empty)

    def shelved(self) -> Corpus:
        """Return a copy on shared storage, hash-partitioned by group so that ``narrowed`` can prune partitions."""
        scratch_dir = create_scratch_dir(self.spark, "corpus")

        def write_and_reload(df: DataFrame, name: str) -> DataFrame:
            bucketed_df = df.withColumn(
                "shelf", crc32(col("group").cast("binary")) % N_GROUP_BUCKETS
            )
            sorted_df = bucketed_df.hint("rebalance", "shelf").sortWithinPartitions(
                "shelf", "group"
            )
            sorted_df.write.partitionBy("shelf").parquet(f"{scratch_dir}/{name}")
            return self.spark.read.schema(bucketed_df.schema).parquet(
                f"{scratch_dir}/{name}"
            )

        return replace(
            self,
            articles=write_and_reload(self.articles, "articles"),
            terms=write_and_reload(self.terms, "terms"),
        )

    def narrowed(self, groups: Collection[str]) -> Corpus:
        """Filter to the given groups. Requires a partitioned corpus returned by ``shelved``."""
        bucket_ids = [zlib.crc32(group.encode()) % N_GROUP_BUCKETS for group in groups]
        group_filter = col("shelf").isin(bucket_ids) & expr(
            build_isin_sql("`group`", groups)
        )
        return replace(
            self,
            articles=self.articles.filter(group_filter),
            terms=self.terms.filter(group_filter),
        )

    @property
    def spark(self) -> SparkSession:
        return self.articles.sparkSession

    def vocabulary_sizes(self) -> DataFrame:
        """Return the vocabulary ``size`` of each ``group`` that has positive TF-IDF."""
        group_stats = self.terms.groupBy("group").agg(
            count("*").alias("size"), F.max("idf").alias("greatest_idf")
        )
        return (
            group_stats.filter(col("greatest_idf") > 0)
            .select("group", "size")
            .hint("rebalance")
        )

    def fetch(self, groups: Iterable[str]) -> dict[str, GroupTerms]:
        """Collect the capped vocabularies of a few groups to the driver, skipping those with no positive TF-IDF."""
        with tuned(self.spark, {"spark.sql.execution.arrow.compression.codec": "zstd"}):
            table = (
                self.terms.filter(build_isin_sql("`group`", set(groups)))
                .drop("term_id")
                .toArrow()
            )
        table = table.sort_by([("group", "ascending"), ("term", "ascending")])
        terms_by_group, offset = {}, 0
        for group_count in table["group"].value_counts().to_pylist():
            group_rows = table.slice(offset, group_count["counts"])
            offset += len(group_rows)
            idf = group_rows["idf"].to_numpy()
            if idf.any():
                tfidf_sums = group_rows["term_count"].to_numpy() * idf
                n_entries = int(group_rows["doc_freq"].to_numpy().sum())
                terms_by_group[group_count["values"]] = GroupTerms(
                    group_rows["term"].combine_chunks(),
                    idf,
                    tfidf_sums,
                    group_rows["n_docs"][0].as_py(),
                    n_entries,
                )
        return terms_by_group


def build_monthly_corpus(articles: DataFrame, stop_words: Collection[str]) -> Corpus:
    """Build a corpus of dated articles grouped by month, using the first day of the month as the group key."""
    return Corpus.of(filter_dated(articles), stop_words, month_start().cast("string"))
