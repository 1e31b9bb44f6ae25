"""Tests for the utilities that handle key skew, large groups and executor loss."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from broadsheet.operators import joins
from broadsheet.operators.components import connected_components
from broadsheet.operators.ranking import number_rows, top_n_per_group
from broadsheet.runtime import (
    create_local_df,
    create_scratch_dir,
    get_shared_dir,
    tuned,
)
from tests.helpers import (
    QUERIES,
    assert_same_rows,
    group_rows,
    get_physical_plan,
    records,
    values,
)

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which half of the rows have key 0 and some have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 7 > 0, col("id") % 50)
    return spark.range(0, 3000, 1, 12).withColumn("key", key)


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_and_splits_hot_key(spark, facts, how):
    lookup_df = spark.range(30).select(
        (col("id") % 25).alias("key"), col("id").alias("label")
    )
    with tuned(spark, NO_COALESCE_CONF):
        joined_df = joins.lookup_join(facts, lookup_df, ["key"], how)
        assert_same_rows(joined_df, facts.join(lookup_df, "key", how))
        rows_with_partition = records(
            joined_df.withColumn("task", spark_partition_id())
        )
    hot_key_counts = Counter(
        row["task"] for row in rows_with_partition if row["key"] == 0
    )
    assert max(hot_key_counts.values()) <= hot_key_counts.total() / 3


def test_broadcast_threshold_uses_bytes_rather_than_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert joins.fits_broadcast(create_local_df(spark, [("x",)] * 10, "text string"))
    assert not joins.fits_broadcast(
        create_local_df(spark, [(["x" * 1000],)], "texts array<string>")
    )


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group_handles_small_and_large_limits(spark, facts, limit):
    expected = [
        {**row, "rank": rank}
        for rows in group_rows(records(facts.orderBy(desc("id"))), "key").values()
        for rank, row in enumerate(rows[:limit], start=1)
    ]
    with tuned(spark, NO_COALESCE_CONF):
        assert_same_rows(
            top_n_per_group(facts, ["key"], [desc("id")], limit, "rank"), expected
        )


def test_rows_are_numbered_across_partitions(spark, facts):
    with tuned(spark, NO_COALESCE_CONF):
        numbered_df = number_rows(facts, [desc("id")], "place")
    assert values(numbered_df.select(col("id") + col("place"))) == [2999] * 3000


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_chain_star_and_pairs(spark, edges_per_task):
    nodes = random.Random(3).sample(range(-(2**62), 2**62, 2**20), 440)
    chain = nodes[:200]
    star = nodes[200:400]
    pairs = list(zip(nodes[400:420], nodes[420:], strict=True))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], leaf) for leaf in star),
        *pairs,
        *pairs,
    ]
    labels = records(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint"), edges_per_task
        )
    )
    components = [
        sorted(row["node"] for row in rows)
        for rows in group_rows(labels, "component").values()
    ]
    assert sorted(components) == sorted(map(sorted, [chain, star, *pairs]))


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in create_scratch_dir(spark, "any")


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "name", ["section_counts", "collection_calendar", "article_count", "result_project"]
)
def test_statistics_queries_prune_body_text_column(spark, site_dir, name):
    assert "body_text" not in get_physical_plan(QUERIES[name](spark, site_dir))
