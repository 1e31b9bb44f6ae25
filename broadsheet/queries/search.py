"""Queries for tracked-topic search, free-text search and tracked-topic reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.operators import retrieval, topic_reports
from broadsheet.operators.index import index_articles
from broadsheet.operators.searches import SearchBatch
from broadsheet.options import DEFAULT_SIZES
from broadsheet.plans.views import StoredIndex
from broadsheet.runtime import create_scratch_dir
from broadsheet.sources.tables import Tables
from broadsheet.sources.topics import read_topics, write_topics

_HIT_COLUMNS = ("topic_id", "hit_rank", "id", "score")


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored index and return its postings with each term's document frequency."""
    index = StoredIndex(spark, create_scratch_dir(spark, "index"))
    index.rebuild(Tables(spark, data_dir).articles)
    return index.postings_with_frequencies()


def refresh_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a stored index after upserting the load batches and return its term and corpus statistics."""
    tables = Tables(spark, data_dir)
    collection = tables.articles_as_collection()
    index = StoredIndex(spark, create_scratch_dir(spark, "index"))
    index.refresh(collection)
    collection.upsert(tables.loads)
    index.refresh(collection)
    return index.term_summary()


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most relevant articles for each tracked topic."""
    tables = Tables(spark, data_dir)
    return retrieval.related_articles(tables.texts, tables.topics)


def topic_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches for each tracked topic, with their matched words and scores."""
    tables = Tables(spark, data_dir)
    searches = SearchBatch.of_topics(tables.topics)
    return retrieval.explain_scores(
        index_articles(tables.texts, searches.vocabulary), searches
    )


def weighted_related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five articles per tracked topic, boosting each topic word by its weight."""
    tables = Tables(spark, data_dir)
    searches = SearchBatch.of_weighted_topics(tables.topics)
    scored = retrieval.scores(
        index_articles(tables.texts, searches.vocabulary), searches
    )
    return retrieval.get_top_hits(
        scored, ["topic_id"], DEFAULT_SIZES.n_articles
    ).select(*_HIT_COLUMNS)


def approx_related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each tracked topic's top five articles within 10%, without ranking all matches of very common words."""
    tables = Tables(spark, data_dir)
    searches = SearchBatch.of_topics(tables.topics)
    index = index_articles(tables.texts, searches.vocabulary)
    return retrieval.get_approximate_top_hits(
        index, searches, DEFAULT_SIZES.n_articles
    ).select(*_HIT_COLUMNS)


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top articles for each free-text search request, applying its date range and row limit."""
    tables = Tables(spark, data_dir)
    return retrieval.search_keywords(tables.texts, tables.read("search_requests"))


def search_stored_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the free-text search requests against a stored index, so the search itself reads no article bodies."""
    tables = Tables(spark, data_dir)
    index = StoredIndex(spark, create_scratch_dir(spark, "index"))
    index.rebuild(tables.articles)
    return retrieval.search_keywords(
        tables.articles, tables.read("search_requests"), index.open
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact phrase matches for each search request, with a context snippet."""
    tables = Tables(spark, data_dir)
    return retrieval.search_phrases(tables.dated_texts, tables.read("search_requests"))


def save_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the distinct tracked topics and read them back with their generated keys."""
    path = create_scratch_dir(spark, "topics")
    write_topics(Tables(spark, data_dir).topics, path)
    return read_topics(spark, path)


def format_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each tracked topic's words by descending weight, formatting the weights as in the trend report."""
    return topic_reports.rank_topic_words(Tables(spark, data_dir).topics)


def expand_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest seven expansion terms for each tracked topic from its matching articles."""
    tables = Tables(spark, data_dir)
    return topic_reports.suggest_topic_words(
        tables.texts, tables.topics, tables.stop_words, DEFAULT_SIZES.n_words
    )


def assign_articles_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dated article its highest-scoring tracked topic, or null if none matches."""
    tables = Tables(spark, data_dir)
    return topic_reports.assign_best_topics(tables.texts, tables.topics)


def tracked_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each article's distribution over the tracked topics active on its publication date."""
    tables = Tables(spark, data_dir)
    return topic_reports.estimate_topic_shares(tables.dated_texts, tables.topics)


def topic_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly share of articles that mention each tracked topic."""
    tables = Tables(spark, data_dir)
    return topic_reports.compute_weekly_shares(tables.texts, tables.topics)


def topic_section_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked topic's distribution over sections, with lift relative to section size."""
    tables = Tables(spark, data_dir)
    return topic_reports.compute_section_mix(tables.dated_texts, tables.topics)


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tracked topic's coherence from word co-occurrence in the articles of its period."""
    tables = Tables(spark, data_dir)
    return topic_reports.coherence(tables.dated_texts, tables.topics)


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of tracked topics that share matching articles."""
    tables = Tables(spark, data_dir)
    return topic_reports.overlaps(tables.dated_texts, tables.topics)


def topic_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each tracked topic with the most similar topic in the next period."""
    tables = Tables(spark, data_dir)
    return topic_reports.find_topic_successors(
        tables.texts, tables.topics, tables.stop_words
    )
