"""Count terms, build the vocabulary and compute TF-IDF weights for articles."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    inline,
    lit,
    pmod,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from broadsheet.functions.scores import idf, round_score
from broadsheet.functions.tokens import term_counts, terms
from broadsheet.operators.articles import filter_has_body
from broadsheet.operators.joins import (
    lookup_join,
    estimate_row_bytes,
    within_broadcast_limit,
)
from broadsheet.operators.ranking import number_rows, top_n_per_group
from broadsheet.runtime import materialize

# A vocabulary keeps the most frequent terms among those that meet the minimum document frequency.
MIN_DOC_FREQ = 2
MAX_TERMS = 262_144

# Sorting this many weights takes under 100 MB.
WEIGHTS_PER_TASK = 500_000

# Sentinel term added to every article; no real term is a space. Its ``doc_freq`` is the number of
# articles, which avoids a second pass over the text.
EVERY_ARTICLE = " "


def is_article_total() -> Column:
    """Return a predicate for the sentinel row of term statistics, which holds the article count."""
    return col("term") == EVERY_ARTICLE


def _distinct_terms_with_sentinel(words: Column) -> Column:
    return array_append(coalesce(array_distinct(words), array()), EVERY_ARTICLE)


def document_frequencies(
    articles: DataFrame, words: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count the articles containing each term in ``words`` per group, including an ``EVERY_ARTICLE`` sentinel row."""
    article_terms = articles.select(
        *by, explode(_distinct_terms_with_sentinel(words)).alias("term")
    )
    return article_terms.groupBy(*by, "term").agg(count("*").alias("doc_freq"))


def term_statistics(
    articles: DataFrame, words: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``document_frequencies`` for articles with a body, plus each term's occurrences as ``term_count``.

    Each article's words are concatenated with its distinct words, so one map-side aggregation yields both counts.
    """
    tokenized = filter_has_body(articles).select(*by, words.alias("words"))
    entries = tokenized.select(
        *by,
        size("words").alias("n_words"),
        concat("words", _distinct_terms_with_sentinel(col("words"))).alias("entries"),
    ).select(*by, "n_words", posexplode_outer("entries").alias("place", "term"))
    is_occurrence = col("place") < col("n_words")
    return entries.groupBy(*by, "term").agg(
        count_if(is_occurrence).alias("term_count"),
        count_if(~is_occurrence).alias("doc_freq"),
    )


def with_article_totals(
    statistics: DataFrame, by: Sequence[str] = (), name: str = "n_docs"
) -> DataFrame:
    """Move each group's article count from its ``EVERY_ARTICLE`` row into a column on its term rows.

    ``statistics`` is read more than once, so it should be stored or materialized.
    """
    totals = statistics.filter(is_article_total()).select(
        *by, col("doc_freq").alias(name)
    )
    term_rows = statistics.filter(~is_article_total())
    return (
        lookup_join(term_rows, totals, by)
        if by
        else term_rows.withColumn(name, totals.scalar())
    )


@dataclass(frozen=True)
class Vocabulary:
    """Terms per ``by`` group, with ``term_id``, ``term``, ``term_count``, ``doc_freq``, ``idf`` and ``n_docs``."""

    terms: DataFrame
    by: tuple[str, ...]
    is_small: bool

    @classmethod
    def of_articles(
        cls,
        articles: DataFrame,
        stop_words: Collection[str],
        by: Sequence[str] = (),
        max_terms: int | None = MAX_TERMS,
        keep_empty: bool = False,
    ) -> Vocabulary:
        """Build a vocabulary from articles.

        ``max_terms=None`` disables the size limit. With ``keep_empty``, repeated whitespace yields an empty term.
        """
        statistics = term_statistics(
            articles, terms(stop_words, keep_empty=keep_empty), by
        )
        return cls.of_statistics(statistics, by, max_terms=max_terms)

    @classmethod
    def of_statistics(
        cls,
        statistics: DataFrame,
        by: Sequence[str] = (),
        min_doc_freq: int = MIN_DOC_FREQ,
        max_terms: int | None = MAX_TERMS,
    ) -> Vocabulary:
        """Select each group's terms and assign zero-based ids, ordered by descending count and then by term."""
        candidates = materialize(statistics.filter(col("doc_freq") >= min_doc_freq))
        group_stats = candidates.groupBy(*by).agg(
            count("*").alias("rows"),
            F.sum(estimate_row_bytes(candidates)).alias("bytes"),
            F.max("doc_freq").alias("docs"),
        )
        n_groups, max_rows, n_bytes, max_docs = group_stats.agg(
            count("*"), F.max("rows"), F.sum("bytes"), F.max("docs")
        ).first()
        sort_order = [is_article_total().desc(), desc("term_count"), "term"]
        if max_terms is not None and (max_rows or 0) > max_terms + 1:
            candidates = materialize(
                top_n_per_group(
                    candidates, by, sort_order, max_terms + 1, "_rank"
                ).drop("_rank")
            )
            n_bytes = candidates.agg(F.sum(estimate_row_bytes(candidates))).first()[0]

        # Each window partition now holds the sentinel row and at most max_terms others. A single group's article
        # count is already known, so Spark prunes the window entirely when the caller needs no term ids.
        group_window = (
            Window.partitionBy(*by)
            .orderBy(*sort_order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        n_docs = (
            first("doc_freq").over(group_window)
            if n_groups > 1
            else lit(max_docs).cast("bigint")
        )
        numbered = candidates.withColumns(
            {"term_id": row_number().over(group_window) - 2, "n_docs": n_docs}
        )
        idf_weight = idf(col("n_docs"), col("doc_freq")).alias("idf")
        selected_terms = numbered.select(
            *by, "term_id", "term", "term_count", "doc_freq", idf_weight, "n_docs"
        )
        return cls(
            selected_terms.filter(~is_article_total()),
            tuple(by),
            within_broadcast_limit(n_bytes or 0),
        )

    def weigh(
        self, articles: DataFrame, words: Column, keep: Sequence[str] = ("id",)
    ) -> DataFrame:
        """Return ``term_id``, ``term_count`` and ``tfidf`` for each article and vocabulary term in its ``words``."""
        counts = articles.select(*self.by, *keep, inline(term_counts(words)))
        term_lookup = self.terms.select(*self.by, "term", "term_id", "doc_freq", "idf")
        weighted = lookup_join(
            counts,
            term_lookup,
            [*self.by, "term"],
            small=self.is_small,
            demand="doc_freq",
        )
        tfidf = (col("tf") * col("idf")).alias("tfidf")
        return weighted.select(
            *self.by, *keep, "term", "term_id", col("tf").alias("term_count"), tfidf
        )


def tfidf(
    articles: DataFrame,
    stop_words: Collection[str],
    keep: Sequence[str] = ("id",),
    for_ranking: bool = False,
) -> DataFrame:
    """Compute TF-IDF weights using a vocabulary built from the same articles.

    Ranking sorts all of a task's weights, which are about ten times the size of their text. With ``for_ranking``
    the articles are first repartitioned by id to bound task size, and ``top_keywords`` needs no further shuffle.
    """
    vocabulary = Vocabulary.of_articles(articles, stop_words)
    # Without a broadcast vocabulary, the join would shuffle the weights again by term.
    if for_ranking and vocabulary.is_small:
        n_weights = vocabulary.terms.agg(F.sum("doc_freq")).first()[0] or 0
        articles = _repartition_if_needed(
            articles, math.ceil(n_weights / WEIGHTS_PER_TASK)
        )
    return vocabulary.weigh(articles, terms(stop_words), keep)


def _repartition_if_needed(articles: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition by id, unless the partitions are already that small or a skewed id would create a larger one."""

    def get_max_partition_rows(partition_id: Column) -> int:
        return articles.groupBy(partition_id).count().agg(F.max("count")).first()[0]

    if n_partitions > 1 and get_max_partition_rows(
        pmod(F.hash("id"), lit(n_partitions))
    ) < get_max_partition_rows(spark_partition_id()):
        return articles.repartition(n_partitions, "id")
    return articles


def compute_delivery_tfidf(
    deliveries: DataFrame, vocabulary: Vocabulary, stop_words: Collection[str]
) -> DataFrame:
    """Compute TF-IDF for distinct load rows using an existing vocabulary, and count their out-of-vocabulary tokens."""
    tokenized = deliveries.select(
        "row_id", terms(stop_words).alias("terms")
    ).withColumn("n_terms", size("terms"))
    weighted = vocabulary.weigh(tokenized, col("terms"), keep=["row_id", "n_terms"])
    n_unknown = col("n_terms") - F.sum("term_count").over(Window.partitionBy("row_id"))
    return weighted.select(
        "row_id",
        "term",
        "term_count",
        "tfidf",
        n_unknown.cast("int").alias("n_unknown"),
    )


def top_keywords(weights: DataFrame, n_words: int) -> DataFrame:
    """Return each article's terms with the highest positive TF-IDF, ranked in ``word_rank``."""
    sort_order = [round_score("tfidf").desc(), "term"]
    return top_n_per_group(
        weights.filter(col("tfidf") > 0), ["id"], sort_order, n_words, "word_rank"
    )


def assign_document_numbers(articles: DataFrame) -> DataFrame:
    """Assign a zero-based ``doc_no``, ordered by ``id``, to each article with a body."""
    return number_rows(filter_has_body(articles).select("id"), ["id"], "doc_no")


def build_sparse_vectors(
    articles: DataFrame, vocabulary: Vocabulary, stop_words: Collection[str]
) -> DataFrame:
    """Return each numbered article's ascending ``term_ids``, with their ``term_counts`` and TF-IDF ``weights``."""
    entry = struct("term_id", "term_count", "tfidf")
    weighted = vocabulary.weigh(articles, terms(stop_words))
    vectors = weighted.groupBy("id").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    array_fields = {
        "term_ids": "entries.term_id",
        "term_counts": "entries.term_count",
        "weights": "entries.tfidf",
    }
    return (
        assign_document_numbers(articles)
        .join(vectors.hint("merge"), "id", "left")
        .select(
            "doc_no",
            "id",
            *(
                coalesce(field, array()).alias(name)
                for name, field in array_fields.items()
            ),
        )
    )


def diff_vocabularies(old_stats: DataFrame, new_stats: DataFrame) -> DataFrame:
    """Return the vocabulary terms that were added, removed or changed between two sets of term statistics."""
    combined_stats = materialize(
        old_stats.withColumn("is_new", lit(False)).unionByName(
            new_stats.withColumn("is_new", lit(True))
        )
    )
    selected_terms = Vocabulary.of_statistics(combined_stats, ["is_new"]).terms.select(
        "is_new", "term", lit(True).alias("chosen")
    )
    is_new = col("is_new")
    comparison = (
        combined_stats.unionByName(selected_terms, allowMissingColumns=True)
        .groupBy("term")
        .agg(
            coalesce(F.max(when(~is_new, col("doc_freq"))), lit(0)).alias(
                "old_doc_freq"
            ),
            coalesce(F.max(when(is_new, col("doc_freq"))), lit(0)).alias(
                "new_doc_freq"
            ),
            (count_if(~is_new & col("chosen")) > 0).alias("was_in"),
            (count_if(is_new & col("chosen")) > 0).alias("is_in"),
        )
    )
    in_old_vocab = col("was_in")
    in_new_vocab = col("is_in")
    status = (
        when(in_new_vocab & ~in_old_vocab, "entered")
        .when(in_old_vocab & ~in_new_vocab, "left")
        .when(in_new_vocab & (col("old_doc_freq") != col("new_doc_freq")), "changed")
    )
    return comparison.select(
        "term", status.alias("status"), "old_doc_freq", "new_doc_freq"
    ).dropna(subset="status")
