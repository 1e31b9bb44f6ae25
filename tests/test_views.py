import pyarrow.parquet as pq
import pytest

from broadsheet.operators import joins
from broadsheet.operators.retrieval import related_articles
from broadsheet.operators.vocabulary import Vocabulary
from broadsheet.options import TREND_PERIOD
from broadsheet.plans import views
from broadsheet.plans.views import RelatedArticlesView, StoredIndex, TermCounts
from broadsheet.runtime import tuned
from broadsheet.sources.collection import Collection
from broadsheet.sources.tables import Tables
from tests.helpers import (
    assert_same_rows,
    make_articles,
    make_topics,
    get_physical_plan,
    records,
    room_to_sort,
    traffic,
    values,
)


@pytest.fixture
def news(spark, tmp_path) -> Collection:
    collection = Collection(spark, str(tmp_path / "news"))
    rows = [
        ("a", "2018-05-01", "trade trade"),
        ("b", "2018-05-02", "trade more"),
        ("c", "2018-06-01", "trade x y z"),
    ]
    collection.replace(make_articles(spark, rows))
    return collection


def test_incremental_view_refresh_matches_rebuild(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    collection = tables.articles_as_collection()
    for batch_filter in ("false", "batch_id = 4", "batch_id <= 2", "true"):
        collection.upsert(tables.loads.filter(batch_filter))
        index = StoredIndex(spark, tmp_path / "index")
        counts = TermCounts(spark, tmp_path / "counts", tables.stop_words)
        index.refresh(collection)
        counts.refresh(collection)

    rebuilt = StoredIndex(spark, tmp_path / "rebuilt")
    rebuilt.rebuild(collection.rows())
    assert_same_rows(
        index.postings_with_frequencies(), rebuilt.postings_with_frequencies()
    )
    assert_same_rows(index.term_summary(), rebuilt.term_summary())
    assert_same_rows(
        related_articles(collection.rows(), tables.topics, open_index=index.open),
        related_articles(collection.rows(), tables.topics),
    )
    assert_same_rows(
        Vocabulary.of_statistics(counts.statistics(TREND_PERIOD)).terms,
        Vocabulary.of_articles(
            collection.articles(TREND_PERIOD), tables.stop_words
        ).terms,
    )


def test_refresh_removes_stale_postings_and_skips_unchanged_months(
    spark, news, tmp_path
):
    index = StoredIndex(spark, tmp_path / "index")
    index.refresh(news)
    june_partition = index.store.folders("postings")["2018-06"]
    news.upsert(make_articles(spark, [("b", "2018-05-02", "corrected")]))
    index.refresh(news)
    index.refresh(news)
    assert values(index.open(["more", "corrected"]).postings) == ["corrected"]
    assert (index.store.version, index.store.folders("postings")["2018-06"]) == (
        2,
        june_partition,
    )


def test_postings_are_sorted_by_term_and_read_with_predicate_pushdown(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    index = StoredIndex(spark, tmp_path / "index")
    collection = tables.articles_as_collection()
    index.refresh(collection)
    collection.upsert(tables.loads)
    index.refresh(collection)
    terms_per_file = [
        pq.ParquetFile(path).read()["term"].to_pylist()
        for path in tmp_path.glob("**/postings/*/*/*.parquet")
    ]
    assert terms_per_file and all(terms == sorted(terms) for terms in terms_per_file)
    with tuned(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "EqualTo(term,trade)" in get_physical_plan(
            index.open(["trade"]).postings
        )


def test_rebuild_overwrites_existing_index(spark, news, tmp_path):
    index = StoredIndex(spark, tmp_path / "index")
    index.refresh(news)
    index.rebuild(make_articles(spark, [("z", None, "only only")]))
    reopened = StoredIndex(spark, tmp_path / "index").open()
    assert values(reopened.postings) == values(reopened.term_stats) == ["only"]
    assert (reopened.n_docs, reopened.avgdl) == (1, 2)


def test_changing_stop_words_rebuilds_term_counts(spark, news, tmp_path):
    TermCounts(spark, tmp_path / "counts", ["trade"]).refresh(news)
    counts = TermCounts(spark, tmp_path / "counts", ["and"])
    counts.refresh(news)
    assert values(counts.monthly_vocabularies().select("term")) == ["trade"]


def test_refresh_replaces_dropped_hit_with_next_ranked_article(spark, news, tmp_path):
    related = RelatedArticlesView(
        tmp_path / "related", make_topics(spark, ["trade"]), n_articles=2
    )
    related.refresh(news)
    assert values(related.lists().orderBy("hit_rank").select("id")) == ["a", "b"]
    news.upsert(make_articles(spark, [("a", "2018-05-01", "withdrawn")]))
    related.refresh(news)
    assert values(related.lists().orderBy("hit_rank").select("id")) == ["b", "c"]


def test_rejects_stale_index(spark, news, tmp_path):
    StoredIndex(spark, tmp_path / "index").refresh(news)
    news.upsert(make_articles(spark, [("d", "2018-05-03", "later")]))
    with pytest.raises(ValueError, match="refresh it first"):
        StoredIndex.current_for(spark, tmp_path / "index", news.store.path)


def test_rejects_index_for_different_or_overwritten_collection(spark, news, tmp_path):
    other = Collection(spark, tmp_path / "other")
    articles = make_articles(spark, [("z", "2018-05-01", "else")])
    other.replace(articles)
    StoredIndex(spark, tmp_path / "index").refresh(news)
    StoredIndex.current_for(spark, tmp_path / "index", news.store.path)
    news.replace(articles)
    for collection in (other, news):
        with pytest.raises(ValueError, match="refresh it first"):
            StoredIndex.current_for(spark, tmp_path / "index", collection.store.path)


def test_rejects_index_after_source_parquet_table_changes(spark, news, tmp_path):
    parquet_path = str(tmp_path / "plain")
    news.rows().write.parquet(parquet_path)
    StoredIndex(spark, tmp_path / "index").refresh_from(parquet_path)
    StoredIndex.current_for(spark, tmp_path / "index", parquet_path)
    news.rows().write.parquet(parquet_path, mode="append")
    with pytest.raises(ValueError, match="refresh it first"):
        StoredIndex.current_for(spark, tmp_path / "index", parquet_path)


def test_stale_view_is_rebuilt_after_compaction(spark, news, tmp_path):
    index = StoredIndex(spark, tmp_path / "index")
    index.refresh(news)
    news.upsert(
        make_articles(spark, [("b", "2018-05-02", "corrected")]), fold_if_due=True
    )
    assert news.changes_since(0) is None
    index.refresh(news)
    assert values(index.open(["more", "corrected"]).postings) == ["corrected"]


def test_only_rare_postings_are_shuffled_when_terms_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch
):
    common_text = " ".join(f"common{n}" for n in range(50))
    index = StoredIndex(spark, str(tmp_path))
    index.rebuild(
        make_articles(
            spark,
            [
                (str(n), "2018-05-01", f"{common_text} rare{n} pair{n // 2}")
                for n in range(200)
            ],
        )
    )
    expected = records(index.postings_with_frequencies())
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), traffic(
        spark
    ) as metrics:
        assert_same_rows(index.postings_with_frequencies(), expected)
    assert len(expected) == 200 * 52 and metrics["shuffled_rows"] < len(expected) / 10


def test_postings_of_single_document_terms_are_not_shuffled(
    spark, tmp_path, monkeypatch
):
    bodies = [
        " ".join(["common", *(f"own{n}x{position}" for position in range(10))])
        for n in range(200)
    ]
    index = StoredIndex(spark, str(tmp_path))
    index.rebuild(
        make_articles(
            spark, [(str(n), "2018-05-01", body) for n, body in enumerate(bodies)]
        )
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    with tuned(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), traffic(
        spark
    ) as metrics:
        postings = records(index.postings_with_frequencies())
    expected = [
        (term, 200 if term == "common" else 1)
        for body in bodies
        for term in body.split()
    ]
    assert sorted((row["term"], row["df"]) for row in postings) == sorted(expected)
    assert metrics["shuffled_rows"] < 10


def test_indexing_task_count_scales_with_text_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(views, "TEXT_BYTES_PER_TASK", 100)
    index = StoredIndex(spark, str(tmp_path))
    index.rebuild(
        make_articles(spark, [(str(n), "2018-05-01", "trade news") for n in range(100)])
    )
    assert len(index.open().postings.inputFiles()) == 10


def assert_index_matches_rebuild(
    index: StoredIndex, collection: Collection, path
) -> None:
    rebuilt = StoredIndex(collection.spark, path)
    rebuilt.rebuild(collection.rows())
    assert_same_rows(index.open().postings, rebuilt.open().postings)
    assert_same_rows(index.term_summary(), rebuilt.term_summary())
    terms_per_file = [
        pq.read_table(file)["term"].to_pylist()
        for file in index.open().postings.inputFiles()
    ]
    assert all(terms == sorted(terms) for terms in terms_per_file)


@pytest.mark.parametrize("kept", ["copied", "merged", "shuffled"])
def test_refresh_does_not_spill_with_build_memory_budget(
    spark, tmp_path, monkeypatch, kept
):
    monkeypatch.setattr(views, "TEXT_BYTES_PER_TASK", 4000)
    monkeypatch.setattr(views, "POSTINGS_PER_TASK", 1000)
    if kept == "merged":
        monkeypatch.setattr(views, "MAX_FILE_SURPLUS", 0)
    if kept == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    body = " ".join(f"w{n:02}" for n in range(50))
    collection = Collection(spark, tmp_path / "news")
    index = StoredIndex(spark, tmp_path / "index")
    collection.replace(
        make_articles(spark, [(str(n), "2018-05-01", body) for n in range(200)])
    )
    index.refresh(collection)
    collection.upsert(make_articles(spark, [("7", "2018-05-01", "corrected w01")]))
    with tuned(spark, {"spark.sql.files.minPartitionNum": "1"}), room_to_sort(
        spark, 2000
    ), traffic(spark) as metrics:
        index.refresh(collection)
    assert metrics["spilled"] == 0
    assert_index_matches_rebuild(index, collection, tmp_path / "rebuilt")


def test_small_files_from_repeated_refreshes_are_compacted(
    spark, news, tmp_path, monkeypatch
):
    monkeypatch.setattr(views, "MAX_FILE_SURPLUS", 1)
    index = StoredIndex(spark, tmp_path / "index")
    index.refresh(news)
    for n in range(2):
        news.upsert(make_articles(spark, [(f"new{n}", "2018-05-03", "a trade zone")]))
        index.refresh(news)
    assert len(index.store.read("postings", ["2018-05"]).inputFiles()) == 2
    assert_index_matches_rebuild(index, news, tmp_path / "rebuilt")


def test_refresh_handles_nulls_duplicate_ids_and_moves_between_partitions(
    spark, tmp_path
):
    collection = Collection(spark, tmp_path / "news")
    index = StoredIndex(spark, tmp_path / "index")
    initial_rows = [
        ("a", "2018-05-01", "old"),
        ("b", None, "undated"),
        ("c", "2018-06-01", None),
        (None, None, "keyless"),
    ]
    collection.replace(make_articles(spark, initial_rows * 2))
    index.refresh(collection)
    updates = [
        ("a", None, "moved"),
        ("b", "2018-07-01", None),
        ("c", "2018-06-01", "filled"),
        ("d", None, ""),
    ]
    collection.upsert(
        make_articles(spark, [*updates, *updates, (None, "2018-05-01", "ignored")])
    )
    index.refresh(collection)
    assert sorted(values(index.term_summary())) == ["filled", "keyless", "moved"]
    assert_index_matches_rebuild(index, collection, tmp_path / "rebuilt")
