from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array, broadcast, col, lit, sha2

from broadsheet.files import HadoopDirectory
from broadsheet.options import Period
from broadsheet.plans import ingest
from broadsheet.schemas import CONTENT_COLUMNS, TOPIC_CONTENT_COLUMNS
from broadsheet.sources import store
from broadsheet.sources.collection import Collection, read_collection
from broadsheet.sources.tables import Tables
from broadsheet.sources.topics import read_topics, write_topics
from tests import brute_force
from tests.helpers import (
    QUERIES,
    SQL_STATEMENTS,
    assert_same_rows,
    make_articles,
    records,
    sql,
    traffic,
    values,
)

BATCH = [
    ("b", "2018-05-02", "new"),
    ("c", "2018-05-04", "second"),
    ("c", "2018-05-03", "first"),
    (None, None, "keyless"),
]
EXPECTED_MERGED = {
    "a": (date(2018, 3, 10), "old"),
    "b": (date(2018, 5, 2), "new"),
    "c": (date(2018, 5, 4), "second"),
    "u": (None, "old"),
}


@pytest.fixture
def news(spark, tmp_path) -> Collection:
    collection = Collection(spark, str(tmp_path / "news"))
    rows = [("a", "2018-03-10", "old"), ("b", "2018-04-10", "old"), ("u", None, "old")]
    collection.replace(make_articles(spark, rows))
    return collection


def read_published_articles(collection: Collection) -> dict:
    """Return the committed articles visible to other jobs, as {id: (published_date, body_text)}."""
    rows = records(read_collection(collection.spark, collection.store.path))
    assert len({row["id"] for row in rows}) == len(rows)
    return {row["id"]: (row["published_date"], row["body_text"]) for row in rows}


def stop(*_):
    raise InterruptedError


def read_parquet_rows(folder: Path) -> list[dict]:
    return [
        row
        for path in folder.rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]


def test_upsert_rewrites_no_partitions_and_compaction_rewrites_only_changed_ones(
    spark, news
):
    before = news.store.folders("articles")
    news.upsert(make_articles(spark, [*BATCH, ("a", "2018-03-10", "old")]))
    assert (read_published_articles(news), news.store.folders("articles")) == (
        EXPECTED_MERGED,
        before,
    )
    assert (
        values(news.articles(Period.month(2018, 4))),
        sorted(values(news.rows(["2018-05"]))),
    ) == ([], ["b", "c"])
    news.compact()
    after = news.store.folders("articles")
    assert read_published_articles(news) == EXPECTED_MERGED
    assert sorted(after) == ["2018-03", "2018-05", "undated"]
    assert (after["2018-03"], after["undated"]) == (
        before["2018-03"],
        before["undated"],
    )


def test_small_upserts_have_bounded_write_and_space_amplification(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("broadsheet.sources.collection.MAX_UPDATE_FOLDERS", 3)
    expected = {f"id{n}": (date(2018, n % 4 + 1, 1), "first") for n in range(120)}
    collection = Collection(spark, str(tmp_path))
    rows_written = {}
    collection.replace(
        make_articles(
            spark, [(id_, str(day), body) for id_, (day, body) in expected.items()]
        )
    )
    for batch_no in range(10):
        batch = {
            f"id{batch_no * 3 + n}": (date(2018, n + 1, 2), f"load {batch_no}")
            for n in range(4)
        }
        collection.upsert(
            make_articles(
                spark, [(id_, str(day), body) for id_, (day, body) in batch.items()]
            )
        )
        collection.compact(only_if_due=True)
        expected |= batch
        rows_written |= {
            path: pq.read_metadata(path).num_rows
            for path in tmp_path.rglob("*.parquet")
        }
    assert read_published_articles(collection) == expected
    # Every batch touches every month partition, so rewriting them on each upsert would write the table 11 times.
    assert sum(rows_written.values()) < 3 * len(expected)
    assert len(read_parquet_rows(tmp_path)) < 1.2 * len(expected)


def test_upsert_is_idempotent(spark, news):
    news.upsert(make_articles(spark, BATCH))
    version = news.store.version
    news.upsert(make_articles(spark, BATCH[::-1] + BATCH))
    assert news.store.version == version
    assert values(news.set_aside().select("body_text")) == ["keyless"]


def test_interrupted_upsert_commits_nothing_and_can_be_retried(
    spark, news, monkeypatch
):
    before = read_published_articles(news)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopDirectory, "publish_text", stop)
        news.upsert(make_articles(spark, BATCH))
    assert read_published_articles(news) == before
    news.upsert(make_articles(spark, BATCH))
    assert read_published_articles(news) == EXPECTED_MERGED
    assert news.set_aside().count() == 1


def test_older_batch_does_not_overwrite_newer_batch(spark, news):
    for batch_id, day, body in [
        (2, "2018-01-05", "later"),
        (1, "2018-09-01", "earlier"),
    ]:
        news.upsert(
            make_articles(spark, [("a", day, body)]).withColumn(
                "batch_id", lit(batch_id)
            )
        )
    assert read_published_articles(news)["a"] == (date(2018, 1, 5), "later")


def test_concurrent_writer_fails_without_overwriting_first_commit(spark, news):
    concurrent_writer = Collection(spark, news.store.path)
    news.upsert(make_articles(spark, BATCH))
    with pytest.raises(FileExistsError):
        concurrent_writer.upsert(make_articles(spark, [("z", "2018-04-11", "late")]))
    assert read_published_articles(news) == EXPECTED_MERGED


def test_replace_removes_all_previous_data(spark, news, tmp_path):
    news.upsert(make_articles(spark, BATCH))
    news.replace(make_articles(spark, [("z", "2019-01-01", "only")]))
    assert read_published_articles(news) == {"z": (date(2019, 1, 1), "only")}
    assert news.set_aside().isEmpty()
    assert (
        [row["id"] for row in read_parquet_rows(tmp_path)],
        news.store.unused_folders(),
    ) == (["z"], [])


def test_saved_articles_are_deduplicated_by_source_or_generated_key(spark, data_dir):
    keys = {
        key["row_id"]: key["article_key"]
        for key in records(QUERIES["generate_article_keys"](spark, data_dir))
    }
    loads = brute_force.table(data_dir, "article_loads")
    loads.sort(
        key=lambda row: (
            row["batch_id"],
            row["published_date"] or date.min,
            row["row_id"],
        )
    )
    expected = [
        {"row_id": row["row_id"], "id": key, "is_generated": row["id"] is None}
        | {c: row[c] for c in CONTENT_COLUMNS}
        for key, row in {keys[row["row_id"]]: row for row in loads}.items()
    ]
    assert_same_rows(QUERIES["save_keyed_articles"](spark, data_dir), expected)


def test_period_read_prunes_month_partitions(news):
    april = news.articles(Period.month(2018, 4))
    assert values(april) == ["b"]
    assert all("month=2018-04" in path for path in april.inputFiles())


def test_read_fails_on_missing_collection_or_column(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_collection(spark, str(tmp_path / "absent"))
    make_articles(spark, BATCH).drop("title").write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="missing columns: title"):
        read_collection(spark, str(tmp_path / "plain"))


def test_restarted_backfill_skips_completed_periods(
    spark, odd_dir, tmp_path, monkeypatch
):
    feed = Tables(spark, odd_dir).feed
    periods = [Period.year(year) for year in (2016, 2017, 2018)]
    ingest.backfill(feed, str(tmp_path), periods[:2])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopDirectory, "publish_text", stop)
        ingest.backfill(feed, str(tmp_path), periods)
    assert_same_rows(
        ingest.backfill(feed, str(tmp_path), periods),
        sql(odd_dir, SQL_STATEMENTS["backfill_collection"]),
    )
    assert Collection(spark, str(tmp_path)).store.version == len(periods)


def test_generated_keys_map_one_to_one_to_content(spark, data_dir):
    loads = {row["row_id"]: row for row in brute_force.table(data_dir, "article_loads")}
    keys = records(QUERIES["generate_article_keys"](spark, data_dir))
    assert sorted(key["row_id"] for key in keys) == sorted(loads)
    generated = set()
    for key in keys:
        row = loads[key["row_id"]]
        assert key["is_generated"] == (row["id"] is None)
        if key["is_generated"]:
            generated.add(
                (key["article_key"], tuple(row[name] for name in CONTENT_COLUMNS))
            )
        else:
            assert key["article_key"] == row["id"]
    assert (
        len(generated)
        == len({key for key, _ in generated})
        == len({content for _, content in generated})
        > 0
    )
    assert not {key for key, _ in generated} & {row["id"] for row in loads.values()}


def test_saved_topics_are_deduplicated_with_stable_keys(spark, data_dir, tmp_path):
    def serialize_content(topic: dict) -> str:
        return repr([topic[name] for name in TOPIC_CONTENT_COLUMNS])

    source_topics = sorted(
        brute_force.table(data_dir, "tracked_topics"),
        key=lambda topic: -topic["topic_id"],
    )
    saved = records(QUERIES["save_topics"](spark, data_dir))
    min_id_by_content = {
        serialize_content(topic): topic["topic_id"] for topic in source_topics
    }
    assert {
        serialize_content(topic): topic["topic_id"] for topic in saved
    } == min_id_by_content
    assert len({topic["topic_key"] for topic in saved}) == len(saved)

    topics = Tables(spark, data_dir).topics
    write_topics(topics.withColumn("words", array(lit("earlier"))), str(tmp_path))
    write_topics(topics.union(topics).repartition(3), str(tmp_path))
    keys = [
        {"topic_id": topic["topic_id"], "topic_key": topic["topic_key"]}
        for topic in saved
    ]
    assert_same_rows(
        read_topics(spark, str(tmp_path)).select("topic_id", "topic_key"), keys
    )
    assert len(read_parquet_rows(tmp_path)) == len(keys)


@pytest.mark.parametrize("write", [Collection.upsert, Collection.replace])
def test_write_rejects_path_containing_plain_parquet_table(spark, tmp_path, write):
    make_articles(spark, BATCH).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="holds other data"):
        write(Collection(spark, tmp_path / "plain"), make_articles(spark, BATCH))


def test_folders_from_previous_run_are_listed_as_unused_but_not_deleted(
    spark, news, tmp_path
):
    previous_folders = sorted(news.store.folders("articles").values())
    store._written_in_this_run.pop(news.store.path)
    news.replace(make_articles(spark, [("z", "2019-01-01", "only")]))
    assert (
        list(read_published_articles(news)),
        news.store.unused_folders(),
        len(read_parquet_rows(tmp_path)),
    ) == (["z"], previous_folders, 4)


def test_initial_load_does_not_collect_ids_to_driver(spark, tmp_path):
    n_articles, id_bytes = 50_000, 64
    ids = spark.range(n_articles).select(
        sha2(col("id").cast("string"), 256).alias("id")
    )
    null_id_df = make_articles(spark, [(None, "2018-05-02", "new")])
    collection = Collection(spark, str(tmp_path))
    with traffic(spark) as metrics:
        collection.upsert(
            ids.crossJoin(broadcast(null_id_df.drop("id"))).unionByName(null_id_df)
        )
    assert read_published_articles(collection) == dict.fromkeys(
        values(ids), (date(2018, 5, 2), "new")
    )
    assert values(collection.set_aside()) == [None]
    assert metrics["fetched"] < n_articles * id_bytes / 4
