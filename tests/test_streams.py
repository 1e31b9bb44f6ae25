"""Streaming tests with out-of-order input across several micro-batches, including a restart and a batch replay."""

import csv
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from broadsheet.plans.views import RelatedArticlesView, TermCounts
from broadsheet.schemas import FEED_COLUMNS
from broadsheet.sources.collection import Collection
from broadsheet.sources.feed import stream_feed
from broadsheet.sources.tables import Tables, stream_loads
from broadsheet.streaming.articles import (
    alert_on_topics,
    extract_stream,
    upsert_load_stream,
)
from broadsheet.streaming.counts import DeliveryCounts, TrendingTerms
from broadsheet.streaming.topics import LiveTopicModel
from tests import brute_force, odd_tables
from tests.helpers import SQL_STATEMENTS, assert_same_rows, records, sql

ROWS = odd_tables.make_edge_case_rows()


def write_loads(path: Path, rows: list[tuple]) -> None:
    odd_tables.write_table(path, "article_loads", rows)


def write_feed(path: Path, rows: list[tuple]) -> None:
    with path.open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file, lineterminator="\n", quoting=csv.QUOTE_ALL).writerows(
            [FEED_COLUMNS, *rows]
        )


def deliver_batches_with_restarts(
    inbox: Path,
    output: Path,
    start_query: Callable[[], StreamingQuery],
    table="article_loads",
    write_batch=write_loads,
) -> None:
    """Stream a table in overlapping batches, deleting the first commit marker to force a replay on restart."""
    rows = ROWS[table]
    write_batch(inbox / "first", rows[: len(rows) // 2])
    start_query().awaitTermination()
    for commit_marker in (output / "_checkpoint" / "commits").iterdir():
        commit_marker.unlink()
    write_batch(inbox / "second", rows[len(rows) // 3 : -10])
    write_batch(inbox / "third", rows[-20:])
    query = start_query()
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [0, 1, 2]


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def tables(spark, odd_dir) -> Tables:
    return Tables(spark, odd_dir)


@pytest.fixture
def loads(spark, inbox):
    return stream_loads(spark, str(inbox), files_per_batch=1)


def test_extract(spark, odd_dir, inbox, output):
    feed_df = stream_feed(spark, str(inbox), files_per_batch=1)
    deliver_batches_with_restarts(
        inbox,
        output,
        lambda: extract_stream(feed_df, str(output)),
        "news_feed",
        write_feed,
    )
    assert_same_rows(
        spark.read.parquet(str(output)), sql(odd_dir, SQL_STATEMENTS["stream_extract"])
    )


def test_alerts(spark, tables, loads, inbox, output):
    deliver_batches_with_restarts(
        inbox, output, lambda: alert_on_topics(loads, tables.topics, str(output))
    )
    assert_same_rows(
        spark.read.parquet(str(output)),
        sql(tables.folder, SQL_STATEMENTS["stream_topic_alerts"]),
    )


def test_collection_and_related_articles(spark, tables, loads, inbox, output, tmp_path):
    def make_related_view() -> RelatedArticlesView:
        return RelatedArticlesView(tmp_path / "related", tables.topics)

    Collection(spark, output).replace(tables.articles)
    make_related_view().refresh(Collection(spark, output))
    deliver_batches_with_restarts(
        inbox,
        output,
        lambda: upsert_load_stream(
            loads, Collection(spark, output), [make_related_view()]
        ),
    )
    collection = Collection(spark, output)
    assert_same_rows(
        collection.rows().drop("batch_id"),
        sql(tables.folder, SQL_STATEMENTS["stream_load_collection"]),
    )
    assert_same_rows(
        collection.set_aside().select("row_id"),
        tables.deliveries.filter("id IS NULL").select("row_id"),
    )
    assert_same_rows(
        make_related_view().lists(),
        sql(tables.folder, SQL_STATEMENTS["stream_related_articles"]),
    )


def test_vocabulary(spark, tables, loads, inbox, output, tmp_path):
    def make_counts_view() -> TermCounts:
        return TermCounts(spark, tmp_path / "counts", tables.stop_words)

    deliver_batches_with_restarts(
        inbox,
        output,
        lambda: upsert_load_stream(
            loads, Collection(spark, output), [make_counts_view()]
        ),
    )
    assert_same_rows(
        make_counts_view().monthly_vocabularies(),
        sql(tables.folder, SQL_STATEMENTS["stream_vocabulary"]),
    )


def test_delivery_counts(spark, odd_dir, loads, inbox, output):
    deliver_batches_with_restarts(
        inbox, output, lambda: DeliveryCounts(spark, output).follow(loads)
    )
    assert_same_rows(
        DeliveryCounts(spark, output).read(),
        sql(odd_dir, SQL_STATEMENTS["stream_section_counts"]),
    )


def test_trending_terms(spark, tables, loads, inbox, output):
    deliver_batches_with_restarts(
        inbox,
        output,
        lambda: TrendingTerms(spark, output, tables.stop_words).follow(
            loads, tables.texts
        ),
    )
    stored_df = TrendingTerms(spark, output, tables.stop_words).read()
    assert_same_rows(
        stored_df, sql(tables.folder, SQL_STATEMENTS["stream_trending_terms"])
    )


def test_topic_model_trains_on_each_delivery_exactly_once(
    spark, tables, loads, inbox, output
):
    deliver_batches_with_restarts(
        inbox,
        output,
        lambda: LiveTopicModel(spark, output).follow(
            loads, tables.dated_texts, tables.stop_words
        ),
    )
    matrix = brute_force.TfidfMatrix(
        brute_force.read_dated_articles(tables.folder), tables.stop_words
    )
    delivered_bodies = [
        row["body_text"]
        for row in records(tables.deliveries)
        if row["body_text"] is not None
    ]
    expected = matrix.tfidf.sum(axis=0)
    for word in brute_force.tokens(" ".join(delivered_bodies)):
        if word in matrix.column:
            expected[matrix.column[word]] += matrix.idf[matrix.column[word]]

    live_model = LiveTopicModel(spark, output)
    assert live_model.model().totals.sum(axis=0) == pytest.approx(expected)
    topic_rows = records(live_model.topics().orderBy("topic", "word_rank"))
    assert [row["word"] for row in topic_rows] == [
        word for topic in live_model.model().topics(7) for word in topic.words
    ]
    assert {row["n_fitted"] for row in topic_rows} == {
        len(matrix.rows) + len(delivered_bodies)
    }
