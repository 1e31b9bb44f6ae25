"""Individual steps of the extract and trend jobs, for debugging where an article or a word was dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, length

from broadsheet.functions import cleaning
from broadsheet.functions.dates import to_utc_date, written_day
from broadsheet.functions.tokens import pieces, terms, tokens
from broadsheet.operators import retrieval
from broadsheet.operators.articles import filter_dated, feed_articles, project_feed
from broadsheet.operators.index import index_articles
from broadsheet.operators.joins import join_day_ranges
from broadsheet.operators.ranking import number_rows
from broadsheet.operators.searches import SearchBatch, build_topic_ranges
from broadsheet.operators.term_reports import tokenize_bodies
from broadsheet.operators.vocabulary import Vocabulary, assign_document_numbers, tfidf
from broadsheet.options import DEFAULT_SIZES, EXTRACT_PERIOD, TREND_PERIOD
from broadsheet.plans.trends import discover_topics
from broadsheet.runtime import create_scratch_dir
from broadsheet.schemas import ARTICLE_COLUMNS, DISPLAY_COLUMNS
from broadsheet.sources.article_csv import newest_first
from broadsheet.sources.collection import read_collection
from broadsheet.sources.feed import read_feed
from broadsheet.sources.tables import Tables
from broadsheet.sources.topics import read_topics


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed's 14 typed columns from CSV files, as the extract job does."""
    return read_feed(spark, Tables(spark, data_dir).feed_as_csv())


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's raw and parsed publication date."""
    parsed_date = written_day("web_publication_date").alias("published_date")
    return (
        Tables(spark, data_dir)
        .read("news_feed")
        .select("id", "web_publication_date", parsed_date)
    )


def clean_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's title before and after cleaning."""
    return Tables(spark, data_dir).feed.select(
        "id", "web_title", cleaning.clean_title("web_title").alias("title")
    )


def clean_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's cleaned body before truncation."""
    return Tables(spark, data_dir).feed.select(
        "id", cleaning.clean_body("body_text").alias("body_text")
    )


def truncate_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each cleaned body to the extract format's limit and report its length before truncation."""
    return clean_body(spark, data_dir).select(
        "id",
        cleaning.cut_body("body_text").alias("body_text"),
        length("body_text").alias("chars_before"),
    )


def article_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every feed row to the article schema, without filtering."""
    return project_feed(Tables(spark, data_dir).feed)


def drop_empty_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed articles whose body is non-empty after cleaning."""
    return feed_articles(Tables(spark, data_dir).feed)


def date_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the feed articles to the default extract period."""
    return feed_articles(Tables(spark, data_dir).feed, EXTRACT_PERIOD)


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated article's zero-based position when sorted by date, newest first."""
    return number_rows(
        filter_dated(Tables(spark, data_dir).articles).select("id", "published_date"),
        newest_first(),
        "place",
    )


def timestamp_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored article's UTC publication date, or null if it is undated."""
    articles = Tables(spark, data_dir).read("articles")
    utc_date = to_utc_date(
        col("published_date"), articles.schema["published_date"].dataType
    )
    return articles.select("id", utc_date.alias("published_date"))


def decode_article(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored rows as articles, dropping those with a null publication date."""
    return filter_dated(Tables(spark, data_dir).articles).select(*ARTICLE_COLUMNS)


def collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trend job's input articles for its default period."""
    return read_collection(
        spark, Tables(spark, data_dir).path("articles"), TREND_PERIOD
    )


def result_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the report display columns for each dated article."""
    return decode_article(spark, data_dir).select(*DISPLAY_COLUMNS)


def article_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dated articles, in total and within the default trend period."""
    n_in_range = count_if(TREND_PERIOD.holds())
    return decode_article(spark, data_dir).agg(
        count("*").alias("n_articles"), n_in_range.alias("n_in_range")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated article's tokens, alongside the result of splitting on every whitespace character."""
    return Tables(spark, data_dir).dated_texts.select(
        "id", tokens().alias("words"), pieces().alias("pieces")
    )


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated article's tokens with English stop words removed."""
    tables = Tables(spark, data_dir)
    return tables.dated_texts.select(
        "id", terms(tables.stop_words).alias("filtered_words")
    )


def null_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dated articles with a null token array, before and after stop-word removal."""
    tables = Tables(spark, data_dir)
    null_counts = [
        count_if(col(name).isNull()).alias(f"n_null_{name}")
        for name in ("words", "filtered_words")
    ]
    return tokenize_bodies(tables.dated_texts, tables.stop_words).agg(*null_counts)


def count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vocabulary term per article in the default trend period."""
    tables = Tables(spark, data_dir)
    return tfidf(tables.texts.filter(TREND_PERIOD.holds()), tables.stop_words).select(
        "id", "term_id", "term_count"
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inverse document frequency of each vocabulary term in the default trend period."""
    tables = Tables(spark, data_dir)
    vocabulary = Vocabulary.of_articles(
        tables.texts.filter(TREND_PERIOD.holds()), tables.stop_words
    )
    return vocabulary.terms.select("term_id", "term", "idf")


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each dated article with a body a consecutive, zero-based document number for training."""
    return assign_document_numbers(filter_dated(Tables(spark, data_dir).articles))


def ranged_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the topics for the default trend period, then read them back as word and weight arrays."""
    tables = Tables(spark, data_dir)
    path = create_scratch_dir(spark, "topics")
    discover_topics(
        spark, tables.path("articles"), stop_words=tables.stop_words, save_to=path
    )
    return read_topics(spark, path).drop("topic_key")


def search_date_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked topic's search candidates: the articles in its date range, end date inclusive."""
    tables = Tables(spark, data_dir)
    return join_day_ranges(tables.articles, build_topic_ranges(tables.topics)).select(
        "topic_id", "id", "published_date"
    )


def keyword_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that match each tracked topic, with the matched words."""
    tables = Tables(spark, data_dir)
    return SearchBatch.of_topics(tables.topics).matches(tables.dated_texts, ["id"])


def top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids and scores of the top five matches for each tracked topic."""
    tables = Tables(spark, data_dir)
    searches = SearchBatch.of_topics(tables.topics)
    scored = retrieval.scores(
        index_articles(tables.texts, searches.vocabulary), searches
    )
    hits = retrieval.get_top_hits(scored, ["topic_id"], DEFAULT_SIZES.n_articles)
    return hits.select("topic_id", "hit_rank", "id", "score")
