import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from broadsheet.llm import queries
from broadsheet.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    pick_swap_index,
    write_shards,
)
from tests.llm import corpus


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_fisher_yates_matches_sequential_swaps_and_is_uniform(spark):
    sizes = [1, 2, 5, 64, 1000, *[3] * 3000]
    buckets = corpus.make_df(
        spark, enumerate(sizes), "bucket long, n_rows long"
    ).selectExpr("*", "0 AS first")
    steps = buckets.selectExpr("bucket", "explode(sequence(0, n_rows - 1)) AS step")
    shuffled = [list(range(size)) for size in sizes]
    for bucket, step, swap_index in sorted(
        steps.withColumn("partner", pick_swap_index(7)).collect()
    ):
        items = shuffled[bucket]
        items[step], items[swap_index] = items[swap_index], items[step]
    actual = defaultdict(dict)
    for bucket, step, position in fisher_yates(buckets, 7).collect():
        actual[bucket][position] = step
    assert actual == {
        bucket: dict(enumerate(items)) for bucket, items in enumerate(shuffled)
    }
    assert sorted(Counter(map(tuple, shuffled[5:])).values()) == pytest.approx(
        [500] * 6, abs=70
    )


def test_edge_case_rows_get_same_shard_and_slot_regardless_of_partitioning(spark):
    rows = [*corpus.make_edge_case_rows(), *((doc_id, "copy") for doc_id in range(200))]
    docs = corpus.with_clashing_columns(corpus.make_df(spark, rows)).selectExpr(
        "*", "'mine' AS shard"
    )
    baseline, repartitioned, reseeded = (
        shuffle_into_shards(df, 5, seed, bucket_bytes=50_000, min_buckets=1)
        for df, seed in [(docs, 0), (docs.repartition(7), 0), (docs, 1)]
    )
    actual = baseline.collect()
    assert_shards_balanced_and_contiguous(actual, 5)
    assert Counter(row[:2] for row in actual) == Counter(
        rows
    ) and corpus.preserves_clashing_columns(actual)
    assert set(actual) == set(repartitioned.collect()) != set(
        reseeded.collect()
    ) and not corpus.uses_python_udf(baseline)


def test_document_epochs_and_duplicate_rows_are_distributed_across_shards(spark):
    rows = [(doc_id, str(doc_id)) for doc_id in range(1000)] * 2 + [(None, None)] * 1000
    docs = corpus.make_df(spark, rows)
    shuffled = shuffle_into_shards(docs, 8)
    actual = shuffled.collect()
    assert_shards_balanced_and_contiguous(actual, 8)
    assert Counter(row[:2] for row in actual) == Counter(
        rows
    ) and not corpus.uses_python_udf(shuffled)
    doc_shard_counts = Counter((row.doc_id, row.shard) for row in actual)
    assert [doc_shard_counts.pop((None, shard)) for shard in range(8)] == pytest.approx(
        [1000 / 8] * 8, abs=40
    )
    assert sum(n_rows == 2 for n_rows in doc_shard_counts.values()) == pytest.approx(
        1000 / 8, abs=40
    )
    assert set(actual) == set(shuffle_into_shards(docs.repartition(7), 8).collect())


@pytest.mark.parametrize("n_rows", [0, 3, 100])
def test_write_shards_sorts_by_slot_and_does_not_overwrite(spark, tmp_path, n_rows):
    docs = corpus.make_df(spark, [(doc_id, str(doc_id)) for doc_id in range(n_rows)])
    written = write_shards(docs, str(tmp_path / "shards"), 8).collect()
    assert sorted(row.doc_id for row in written) == list(range(n_rows))
    assert_shards_balanced_and_contiguous(written, 8)
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(docs, str(tmp_path / "shards"), 8)


def test_query_returns_metadata_for_written_shards(spark, site_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in corpus.read_table_rows(site_dir, "documents")
    }
    rows = queries.shuffled_shards(spark, site_dir).collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert sorted((*row[:4], row.grown_shard) for row in rows) == sorted(expected)
