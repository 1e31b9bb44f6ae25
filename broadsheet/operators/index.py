"""Inverted index for full-text search over article bodies."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    posexplode_outer,
    size,
    when,
)

from broadsheet.functions.tokens import filter_words, term_counts, tokens
from broadsheet.operators.joins import broadcast_if_small
from broadsheet.runtime import materialize


@dataclass(frozen=True)
class SearchIndex:
    """``postings`` (term, id, published_date, tf, dl) and the corpus statistics used for ranking.

    ``term_stats`` holds each term's document frequency (``df``). ``n_docs`` and ``avgdl`` cover all articles with
    tokens, dated or not, because date ranges filter hits without affecting their scores. An index built for a
    single search batch also has ``counted``: the same postings grouped into one row per article.
    """

    postings: DataFrame
    term_stats: DataFrame
    n_docs: int
    avgdl: float
    counted: DataFrame | None = None


# Loads a persisted index filtered to the given words, or the full index for ``None``.
IndexOpener = Callable[[Collection[str] | None], SearchIndex]


def count_body_terms(
    articles: DataFrame, words: Collection[str] | None = None
) -> DataFrame:
    """Return each article's length in tokens (``dl``) and term ``counts``, optionally restricted to ``words``."""
    tokenised = articles.select("id", "published_date", tokens().alias("tokens"))
    counts = term_counts(filter_words(col("tokens"), words))
    return tokenised.select(
        "id", "published_date", array_size("tokens").alias("dl"), counts.alias("counts")
    )


def build_postings(doc_terms: DataFrame) -> DataFrame:
    """Return one row per article and term. ``is_first`` flags one posting per article, for counting articles."""
    entries = doc_terms.select(
        "id", "published_date", "dl", posexplode_outer("counts").alias("place", "entry")
    )
    return entries.filter(col("place").isNotNull()).select(
        "entry.term",
        "id",
        "published_date",
        "entry.tf",
        "dl",
        (col("place") == 0).alias("is_first"),
    )


def index_articles(
    articles: DataFrame, words: Collection[str] | None = None
) -> SearchIndex:
    """Build an index for one search batch in a single pass over the bodies, without a shuffle."""
    doc_terms = count_body_terms(articles, words)
    # Keep only the document length for articles that contain none of the words.
    masked_cols = {
        name: when(size("counts") > 0, col(name))
        for name in ("id", "published_date", "counts")
    }
    doc_terms = materialize(doc_terms.withColumns(masked_cols))
    n_docs, avgdl = doc_terms.filter(col("dl") > 0).agg(count("*"), avg("dl")).first()
    postings = build_postings(doc_terms)
    term_stats = postings.groupBy("term").agg(count("*").alias("df"))
    return SearchIndex(postings, term_stats, n_docs, avgdl or 0.0, doc_terms)


def narrowed_to(index: SearchIndex, articles: DataFrame) -> SearchIndex:
    """Restrict the postings to the ids in materialized ``articles``, rebuilding from ``counted`` if available."""
    ids = broadcast_if_small(articles.select("id"))
    if index.counted is None:
        return replace(index, postings=index.postings.join(ids, "id", "left_semi"))
    doc_terms = index.counted.join(ids, "id", "left_semi")
    return replace(index, postings=build_postings(doc_terms), counted=doc_terms)
