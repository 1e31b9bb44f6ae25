"""Streaming article jobs: extract incoming feed files, upsert into a collection, and emit topic alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, unhex
from pyspark.sql.streaming import StreamingQuery

from broadsheet.functions.keys import digest
from broadsheet.operators.articles import filter_dated, feed_articles
from broadsheet.operators.searches import SearchBatch
from broadsheet.plans.views import CollectionView
from broadsheet.schemas import ARTICLE_COLUMNS
from broadsheet.sources.collection import Collection
from broadsheet.sources.records import is_well_formed
from broadsheet.streaming.runner import (
    append_to_parquet,
    deduplicate_stream,
    for_each_batch,
)

ALERT_SCHEMA = "topic_id bigint, row_id bigint, id string, published_date date, matched_words string"


def extract_stream(
    feed: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append deduplicated, dated article versions from a typed feed stream. State holds digests, not body text."""
    articles = filter_dated(feed_articles(feed)).withColumn(
        "digest", unhex(digest(*ARTICLE_COLUMNS))
    )
    return append_to_parquet(
        deduplicate_stream(articles, "digest").drop("digest"),
        output_path,
        trigger_interval,
    )


def quarantine_stream(
    records: DataFrame, output_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the ``file`` and ``csv_text`` of every malformed line in a record stream."""
    return append_to_parquet(
        records.filter(~is_well_formed(col("csv_text"))), output_path, trigger_interval
    )


def upsert_load_stream(
    loads: DataFrame,
    collection: Collection,
    views: Sequence[CollectionView] = (),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming loads and refresh the views after each micro-batch. Every step is idempotent."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        collection.upsert(batch_df)
        for view in views:
            view.refresh(collection)
        collection.compact(only_if_due=True)

    return for_each_batch(loads, collection.store.path, process_batch, trigger_interval)


def alert_on_topics(
    loads: DataFrame,
    topics: DataFrame,
    output_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per matching (delivery, topic) pair. Only the alert keys are kept in state."""
    matches = SearchBatch.of_topics(topics).matches(
        loads, ["row_id", "id", "published_date"]
    )
    alerts = matches.withColumn("matched_words", array_join("matched_words", " "))
    return append_to_parquet(
        deduplicate_stream(alerts, "topic_id", "row_id"), output_path, trigger_interval
    )
