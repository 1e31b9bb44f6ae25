"""Compare each query with its reference SQL on typical, edge-case and empty tables."""

import pytest

from broadsheet.runtime import tuned
from tests.helpers import (
    QUERIES,
    SQL_STATEMENTS,
    assert_same_rows,
    get_physical_plan,
    sql,
)

SHUFFLED_JOIN_QUERIES = [
    "quarantine_feed_records",
    "export_collection",
    "resolve_run_requests",
    "training_corpus",
    "monthly_key_phrases",
    "story_chains",
    "build_search_index",
    "refresh_search_index",
    "keyword_search",
    "phrase_search",
    "expand_topic_words",
    "tracked_topic_mixtures",
    "stream_topic_alerts",
]


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    assert_same_rows(result_df, sql(data_dir, SQL_STATEMENTS[name]))
    assert not any(
        join in get_physical_plan(result_df)
        for join in ("CartesianProduct", "BroadcastNestedLoopJoin")
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, name):
    assert_same_rows(
        QUERIES[name](spark, empty_dir),
        sql(empty_dir, SQL_STATEMENTS[name]) if name in SQL_STATEMENTS else [],
    )


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("name", SHUFFLED_JOIN_QUERIES)
def test_result_is_unchanged_without_broadcast_joins(spark, odd_dir, name):
    assert_same_rows(QUERIES[name](spark, odd_dir), sql(odd_dir, SQL_STATEMENTS[name]))


@pytest.mark.parametrize(
    "name",
    [
        "extract_articles",
        "overwrite_collection",
        "topic_timeline",
        "stream_section_counts",
    ],
)
def test_result_is_independent_of_session_time_zone(spark, odd_dir, name):
    with tuned(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_same_rows(
            QUERIES[name](spark, odd_dir), sql(odd_dir, SQL_STATEMENTS[name])
        )
