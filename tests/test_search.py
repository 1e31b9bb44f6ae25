import random

import pytest

from broadsheet.operators.index import index_articles, narrowed_to
from broadsheet.operators.retrieval import (
    get_top_hits,
    get_approximate_top_hits,
    related_articles,
    scores,
)
from broadsheet.operators.searches import SearchBatch
from tests.helpers import (
    QUERIES,
    SQL_STATEMENTS,
    assert_same_rows,
    group_rows,
    make_articles,
    make_topics,
    get_physical_plan,
    records,
    sql,
    values,
)


@pytest.fixture
def articles(spark):
    return make_articles(
        spark,
        [
            ("a", "2018-05-01", "trade trade union"),
            ("b", "2018-05-15", "union vote vote vote"),
            ("c", "2018-06-01", "trade"),
            ("d", "2018-06-02", "trade union"),
            ("e", "2018-05-20", "rugby cup"),
        ],
    )


def test_scoring_statistics_include_articles_outside_date_range(spark, articles):
    hits_df = related_articles(
        articles, make_topics(spark, ["trade union", "trade", "absent"])
    )
    ranked_hits = records(hits_df.orderBy("topic_id", "hit_rank"))
    assert [
        (hit["topic_id"], hit["id"], round(hit["score"], 6)) for hit in ranked_hits
    ] == [
        (1, "a", 0.537009),
        (1, "c", 0.321789),
        (1, "b", 0.192499),
        (2, "c", 0.321789),
        (2, "a", 0.314742),
    ]


def test_end_date_inclusion_and_article_limit_are_configurable(spark, articles):
    topics = make_topics(spark, ["trade"])
    assert values(related_articles(articles, topics, n_articles=1).select("id")) == [
        "c"
    ]
    assert values(
        related_articles(
            articles, topics, n_articles=2**31 - 1, end_inclusive=False
        ).select("id")
    ) == ["a"]


def test_related_articles_limits_hits_before_shuffle_and_prunes_body_text(
    spark, site_dir
):
    plan = get_physical_plan(QUERIES["related_articles"](spark, site_dir))
    assert "WindowGroupLimit" in plan
    assert "body_text" not in plan


def test_approximate_hits_have_exact_scores_within_tolerance_of_top_scores(
    spark, data_dir
):
    matches_by_topic = group_rows(
        sql(data_dir, SQL_STATEMENTS["topic_match_scores"]), "topic_id"
    )
    hits_by_topic = group_rows(
        records(
            QUERIES["approx_related_articles"](spark, data_dir).orderBy("hit_rank")
        ),
        "topic_id",
    )
    assert hits_by_topic.keys() == matches_by_topic.keys()
    for topic_id, hits in hits_by_topic.items():
        exact_scores = {
            match["id"]: match["score"] for match in matches_by_topic[topic_id]
        }
        for hit, top_score in zip(
            hits, sorted(exact_scores.values(), reverse=True)[:5], strict=True
        ):
            assert hit["score"] == pytest.approx(exact_scores[hit["id"]])
            assert hit["score"] >= 0.9 * top_score


def test_approximate_search_is_exact_without_slack(spark):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(60)]
    frequencies = [1 / rank for rank in range(1, 61)]
    bodies = [
        " ".join(rng.choices(words, frequencies, k=rng.randrange(1, 15)))
        for _ in range(300)
    ]
    articles_df = make_articles(
        spark, [(f"a{n}", "2018-05-01", body) for n, body in enumerate(bodies)]
    )
    topics = [
        " ".join(rng.sample(words[:10], rng.randrange(5)) + rng.sample(words, 2))
        for _ in range(40)
    ]
    searches = SearchBatch.of_topics(make_topics(spark, topics))
    index = index_articles(articles_df)
    exact_hits_df = get_top_hits(scores(index, searches), ["topic_id"], 5)
    assert_same_rows(
        get_approximate_top_hits(index, searches, 5, slack=1.0), exact_hits_df
    )


def test_common_term_postings_are_expanded_only_for_candidates(spark, monkeypatch):
    filtered_indexes = []

    def narrowed_to_spy(*args):
        filtered_indexes.append(narrowed_to(*args))
        return filtered_indexes[-1]

    monkeypatch.setattr("broadsheet.operators.retrieval.narrowed_to", narrowed_to_spy)
    articles_df = make_articles(
        spark,
        [(f"a{n}", "2018-05-01", "common" + " rare" * (n < 6)) for n in range(200)],
    )
    searches = SearchBatch.of_topics(make_topics(spark, ["rare common"]))
    index = index_articles(articles_df)
    assert_same_rows(
        get_approximate_top_hits(index, searches, 5),
        get_top_hits(scores(index, searches), ["topic_id"], 5),
    )
    assert [
        filtered_index.postings.filter("term = 'common'").count()
        for filtered_index in filtered_indexes
    ] == [6]
