"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from broadsheet.plans.views import RelatedArticlesView, TermCounts
from broadsheet.runtime import create_scratch_dir
from broadsheet.schemas import ARTICLE_SCHEMA
from broadsheet.sources.collection import Collection
from broadsheet.sources.feed import stream_feed
from broadsheet.sources.tables import Tables
from broadsheet.streaming.articles import (
    ALERT_SCHEMA,
    alert_on_topics,
    extract_stream,
    upsert_load_stream,
)
from broadsheet.streaming.counts import DeliveryCounts, TrendingTerms
from broadsheet.streaming.topics import LiveTopicModel


def stream_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct versions of dated articles in the streamed feed files."""
    output_path = create_scratch_dir(spark, "extract")
    extract_stream(
        stream_feed(spark, Tables(spark, data_dir).feed_as_csv()), output_path
    ).awaitTermination()
    return spark.read.schema(ARTICLE_SCHEMA).parquet(output_path)


def stream_load_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the load stream and return the collection, with the ``row_id`` of each article's latest delivery."""
    tables = Tables(spark, data_dir)
    collection = tables.articles_as_collection()
    upsert_load_stream(tables.load_stream, collection).awaitTermination()
    return collection.rows().drop("batch_id")


def stream_related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five articles per tracked topic after upserting new and corrected articles."""
    tables = Tables(spark, data_dir)
    collection = tables.articles_as_collection()
    related_view = RelatedArticlesView(
        create_scratch_dir(spark, "related"), tables.topics
    )
    related_view.refresh(collection)
    upsert_load_stream(
        tables.load_stream, collection, [related_view]
    ).awaitTermination()
    return related_view.lists()


def stream_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly term counts over the latest version of each streamed article."""
    tables = Tables(spark, data_dir)
    collection = Collection(spark, create_scratch_dir(spark, "collection"))
    term_counts = TermCounts(
        spark, create_scratch_dir(spark, "term-counts"), tables.stop_words
    )
    upsert_load_stream(tables.load_stream, collection, [term_counts]).awaitTermination()
    return term_counts.monthly_vocabularies()


def stream_section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late deliveries by publication date and section."""
    delivery_counts = DeliveryCounts(spark, create_scratch_dir(spark, "deliveries"))
    delivery_counts.follow(Tables(spark, data_dir).load_stream).awaitTermination()
    return delivery_counts.read()


def stream_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven terms for each seven-day sliding window of on-time deliveries."""
    tables = Tables(spark, data_dir)
    trending_terms = TrendingTerms(
        spark, create_scratch_dir(spark, "trending"), tables.stop_words
    )
    trending_terms.follow(tables.load_stream, tables.texts).awaitTermination()
    return trending_terms.read()


def stream_topic_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per match between a streamed article and a tracked topic."""
    tables = Tables(spark, data_dir)
    output_path = create_scratch_dir(spark, "alerts")
    alert_on_topics(tables.load_stream, tables.topics, output_path).awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(output_path)


def stream_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection's five topics after incrementally training the saved model on the load stream."""
    tables = Tables(spark, data_dir)
    model = LiveTopicModel(spark, create_scratch_dir(spark, "model"))
    model.follow(
        tables.load_stream, tables.dated_texts, tables.stop_words
    ).awaitTermination()
    return model.topics()
