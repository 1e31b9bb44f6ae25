"""Tests for topic modeling queries: topics must pass quality checks, and results derived from keywords must be exact."""

from collections import Counter
from datetime import date
from statistics import mean

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, explode, lit

from broadsheet.options import EXTRACT_PERIOD, TREND_PERIOD, Period, TrendSizes
from broadsheet.plans import trends
from broadsheet.plans.run import run
from broadsheet.plans.saved_trends import SavedTrends
from broadsheet.queries.models import WALKTHROUGH_PERIOD, WALKTHROUGH_SIZES
from broadsheet.runtime import create_local_df
from broadsheet.sources.collection import Collection
from broadsheet.sources.tables import Tables
from broadsheet.topics import em
from broadsheet.topics.evaluation import drift
from broadsheet.topics.evolution import link_monthly_topics
from tests import brute_force
from tests.brute_force import TfidfMatrix, BM25Ranker
from tests.helpers import (
    QUERIES,
    SQL_STATEMENTS,
    assert_same_rows,
    group_rows,
    make_articles,
    records,
    sql,
)

HIT_COLUMNS = ("id", "score", "title", "published_date", "url", "section")


def build_matrix(data_dir: str, period: Period | None = None) -> TfidfMatrix:
    rows = (
        brute_force.articles(data_dir, period)
        if period
        else brute_force.read_dated_articles(data_dir)
    )
    return TfidfMatrix(rows, brute_force.stop_words(data_dir))


def assert_valid_topics(
    rows: list[dict], matrix: TfidfMatrix, min_separation: float = 1.5
) -> None:
    """Validate topics given as rows of ``topic``, ``word_rank``, ``word``, ``weight`` and ``n_fitted``."""
    topics = group_rows(sorted(rows, key=lambda row: row["word_rank"]), "topic")
    assert sorted(topics) == ([1, 2, 3, 4, 5] if matrix.tfidf.any() else [])
    for words in topics.values():
        weights = [row["weight"] for row in words]
        assert [row["word_rank"] for row in words] == list(
            range(1, min(7, np.count_nonzero(matrix.idf)) + 1)
        )
        assert (
            weights == sorted(weights, reverse=True)
            and weights[-1] > 0
            and sum(weights) <= 1 + 1e-9
        )
        assert all(
            matrix.idf[matrix.column[row["word"]]] > 0
            and row["n_fitted"] == len(matrix.rows)
            for row in words
        )
    if len(matrix.rows) >= 100:
        assert (
            matrix.separation(
                [[row["word"] for row in words] for words in topics.values()]
            )
            > min_separation
        )


def assert_trends(
    rows: list[dict],
    articles: list[dict],
    stop_words: set[str],
    period: Period,
    sizes: TrendSizes,
) -> None:
    matrix = TfidfMatrix(brute_force.filter_by_period(articles, period), stop_words)
    ranker = BM25Ranker(articles)
    topics = group_rows(rows, "topic")
    assert sorted(topics) == (
        list(range(1, sizes.n_topics + 1)) if matrix.tfidf.any() else []
    )
    for hits in topics.values():
        [(keywords, weights, n_fitted)] = {
            (hit["keywords"], hit["weights"], hit["n_fitted"]) for hit in hits
        }
        words = keywords.split(" ")
        assert (
            len(words)
            == len(weights.split(" "))
            == min(sizes.n_words, np.count_nonzero(matrix.idf))
        )
        assert set(words) <= set(matrix.terms) and n_fitted == len(matrix.rows)
        top_hits = enumerate(ranker.best(words, period, sizes.n_articles), start=1)
        assert_same_rows(
            [make_hit_row(hit["hit_rank"], hit) for hit in hits],
            [make_hit_row(rank, hit) for rank, hit in top_hits],
        )


def make_hit_row(rank: int, hit: dict) -> dict:
    return {"hit_rank": rank, **{name: hit[name] for name in HIT_COLUMNS}}


def build_topic_distributions(rows: list[dict], matrix: TfidfMatrix) -> np.ndarray:
    weights = np.full((5, len(matrix.terms)), np.nan)
    assert len(rows) == weights.size
    for row in rows:
        weights[row["topic"] - 1, matrix.column[row["term"]]] = row["weight"]
    np.testing.assert_allclose(weights.sum(axis=1), 1)
    assert weights.min() >= 0 and matrix.gain(weights) > 0.1
    return weights


def test_find_trends(spark, data_dir):
    rows = records(QUERIES["find_trends"](spark, data_dir))
    assert_trends(
        rows,
        brute_force.articles(data_dir),
        brute_force.stop_words(data_dir),
        TREND_PERIOD,
        TrendSizes(),
    )
    assert_same_rows(QUERIES["find_trends"](spark, data_dir), rows)


@pytest.mark.parametrize(
    "options",
    [
        {"mode": "index"},
        {"start": "2018-5-1"},
        {"n_topics": 0},
        {"n_articles": -1},
        {"method": "gibbs"},
    ],
)
def test_invalid_options_fail_fast(options):
    with pytest.raises(ValueError, match="must be|is not"):
        run(spark=None, **{"mode": "trend", "collection": "unread", **options})


def test_feed_to_trends(spark, data_dir):
    loaded = [
        row
        for row in sql(data_dir, SQL_STATEMENTS["extract_and_load"])
        if row["action"] != "kept"
    ]
    rows = records(QUERIES["feed_to_trends"](spark, data_dir))
    assert {row["n_loaded"] for row in rows} == {len(loaded)}
    assert_trends(
        rows,
        loaded,
        brute_force.stop_words(data_dir),
        WALKTHROUGH_PERIOD,
        WALKTHROUGH_SIZES,
    )


def test_requested_trends(spark, data_dir):
    modes = {
        row["request_id"]: row["run_mode"]
        for row in brute_force.table(data_dir, "run_requests")
    }
    rows_by_request = group_rows(
        records(QUERIES["requested_trends"](spark, data_dir)), "request_id"
    )
    rows_by_options = {}
    for request in sql(data_dir, SQL_STATEMENTS["resolve_run_requests"]):
        if request["status"] == "ok" and modes[request["request_id"]] == "trend":
            period = Period(request["start_date"], request["end_date"])
            sizes = TrendSizes(
                request["n_topics"], request["n_words"], request["n_articles"]
            )
            rows = [
                {**row, "request_id": None}
                for row in rows_by_request.pop(request["request_id"], [])
            ]
            assert_trends(
                rows,
                brute_force.articles(data_dir),
                brute_force.stop_words(data_dir),
                period,
                sizes,
            )
            assert_same_rows(rows, rows_by_options.setdefault((period, sizes), rows))
    assert not rows_by_request


def test_serves_requests_exceeding_model_size_limit(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(em, "ITERATIONS", 2)
    tables = Tables(spark, odd_dir)
    requests = tables.read("run_requests").filter("n_topics IN (3, 5)")
    expected = records(trends.serve_requests(requests, tables.texts, tables.stop_words))
    monkeypatch.setattr(em, "MAX_MODEL_CELLS", 1)
    assert len(group_rows(expected, "request_id")) == 2
    assert_same_rows(
        trends.serve_requests(requests, tables.texts, tables.stop_words), expected
    )


def test_refresh_saved_trends(spark, data_dir):
    def get_texts(rows: list[dict], period: Period) -> set:
        period_rows = brute_force.filter_by_period(rows, period)
        return {
            (row["id"], row["body_text"])
            for row in period_rows
            if row["body_text"] is not None
        }

    original = brute_force.articles(data_dir)
    merged = sql(data_dir, SQL_STATEMENTS["load_collection"])
    saved = group_rows(
        records(QUERIES["refresh_saved_trends"](spark, data_dir)), "month_start"
    )
    for period in {
        Period.month(day.year, day.month)
        for row in merged
        if (day := row["published_date"])
    }:
        rows = saved.pop(period.start, [])
        assert_trends(
            rows, merged, brute_force.stop_words(data_dir), period, TrendSizes()
        )
        assert {row["is_refitted"] for row in rows} <= {
            get_texts(original, period) != get_texts(merged, period)
        }
    assert not saved


def test_saved_trends_refit_only_changed_months_and_resume_after_interruption(
    spark, tmp_path, monkeypatch
):
    def open_trends() -> SavedTrends:
        return SavedTrends(spark, tmp_path / "trends", [], TrendSizes(1, 1, 1))

    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(em, "ITERATIONS", 1)
    collection = Collection(spark, tmp_path / "news")
    bodies = list(enumerate(["old", "old", "new"]))
    collection.replace(
        make_articles(
            spark,
            [
                (f"{m}-{n}", f"2018-0{m}-02", body)
                for m in (1, 2, 3)
                for n, body in bodies
            ],
        )
    )
    assert open_trends().refresh(collection) == ["2018-01", "2018-02", "2018-03"]
    updates = make_articles(
        spark,
        [
            ("1-0", "2018-01-09", "old"),
            ("2-0", "2018-02-02", "new"),
            ("3-0", None, "old"),
        ],
    )
    collection.upsert(updates)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("broadsheet.plans.saved_trends.with_best_articles", interrupt)
        open_trends().refresh(collection)
    collection.upsert(updates)
    assert open_trends().refresh(collection) == []
    assert sorted(
        map(
            tuple,
            open_trends()
            .read()
            .select("published_date", "keywords", "fitted_revision")
            .collect(),
        )
    ) == [
        (date(2018, 1, 9), "old", 0),
        (date(2018, 2, 2), "new", 1),
    ]


def test_empty_token_weight_matches_its_tfidf_share(spark, data_dir):
    rows = records(QUERIES["empty_token_effect"](spark, data_dir))
    matrix = TfidfMatrix(
        brute_force.articles(data_dir, TREND_PERIOD),
        brute_force.stop_words(data_dir),
        brute_force.pieces,
    )
    share = matrix.tfidf[:, matrix.column[""]].sum() / matrix.tfidf.sum()
    assert sorted(row["topic"] for row in rows) == [1, 2, 3, 4, 5]
    assert {(row["n_empty"], row["n_fitted"]) for row in rows} == {
        (matrix.counts[:, 0].sum(), len(matrix.rows))
    }
    assert [row["empty_share"] for row in rows] == pytest.approx([share] * 5)
    assert sum(
        row["topic_share"] * row["empty_weight"] for row in rows
    ) == pytest.approx(share)
    assert sum(row["topic_share"] for row in rows) == pytest.approx(1)


def test_discover_topics(spark, data_dir):
    rows = records(QUERIES["discover_topics"](spark, data_dir))
    assert_valid_topics(rows, build_matrix(data_dir, EXTRACT_PERIOD))
    assert {Period(row["start_date"], row["end_date"]) for row in rows} == {
        EXTRACT_PERIOD
    }


def test_fit_topic_model_accounts_for_all_tfidf(spark, data_dir):
    rows = records(QUERIES["fit_topic_model"](spark, data_dir))
    matrix = build_matrix(data_dir, TREND_PERIOD)
    shares = np.array(
        [
            share
            for _, share in sorted({(row["topic"], row["topic_share"]) for row in rows})
        ]
    )
    np.testing.assert_allclose(
        shares @ build_topic_distributions(rows, matrix),
        matrix.tfidf.sum(axis=0) / matrix.tfidf.sum(),
    )


def test_saved_ranged_topics_match_top_terms_of_full_distributions(spark, site_dir):
    distributions = group_rows(
        records(
            QUERIES["fit_topic_model"](spark, site_dir).orderBy(desc("weight"), "term")
        ),
        "topic",
    )
    saved = {
        topic["topic_id"]: topic["words"]
        for topic in records(QUERIES["ranged_topics"](spark, site_dir))
    }
    assert saved == {
        topic: [row["term"] for row in rows[:7]]
        for topic, rows in distributions.items()
    }


def test_fit_topic_model_online(spark, data_dir):
    rows = records(QUERIES["fit_topic_model_online"](spark, data_dir))
    matrix = build_matrix(data_dir)
    build_topic_distributions(rows, matrix)
    assert {row["n_fitted"] for row in rows} == {len(matrix.rows)}


def test_articles_with_same_dominant_topic_have_higher_cosine_similarity(
    spark, data_dir
):
    matrix = build_matrix(data_dir, EXTRACT_PERIOD)
    mixtures = group_rows(
        records(QUERIES["article_topic_mixtures"](spark, data_dir).orderBy("topic")),
        "id",
    )
    shares = np.array(
        [
            [row["share"] for row in mixtures.pop(article["id"])]
            for article in matrix.rows
        ]
    )
    assert not mixtures and shares.shape[1] == 5 and shares.min() >= 0
    np.testing.assert_allclose(shares.sum(axis=1), 1)
    np.testing.assert_allclose(shares[~matrix.tfidf.any(axis=1)], 0.2)
    dominant_topics = shares.argmax(axis=1)
    similarities = matrix.cosines()
    same_topic = dominant_topics[:, None] == dominant_topics
    assert (
        similarities[same_topic & ~np.eye(len(same_topic), dtype=bool)].mean()
        > 1.5 * similarities[~same_topic].mean()
    )


def test_loaded_articles_are_assigned_topics_with_matching_keywords(spark, data_dir):
    matrix = build_matrix(data_dir)
    known_terms = {term for term in matrix.terms if matrix.idf[matrix.column[term]] > 0}
    loads = brute_force.table(data_dir, "article_loads")
    bodies = {
        row["row_id"]: tuple(brute_force.tokens(row["body_text"])) for row in loads
    }
    rows = records(QUERIES["infer_loaded_topics"](spark, data_dir))
    assert sorted(row["row_id"] for row in rows) == sorted(bodies)
    keywords = {
        row["topic"]: set(row["keywords"].split(" ")) for row in rows if row["topic"]
    }
    overlap_counts = {True: [], False: []}
    topic_by_body = {}
    for row in rows:
        body = bodies[row["row_id"]]
        assert row["n_known"] == sum(word in known_terms for word in body)
        assert {row[name] is None for name in ("topic", "share", "keywords")} == {
            row["n_known"] == 0
        }
        assert topic_by_body.setdefault(body, row["topic"]) == row["topic"]
        if row["topic"]:
            assert 0.2 <= row["share"] <= 1
            for topic, words in keywords.items():
                overlap_counts[topic == row["topic"]].append(len(words & set(body)))
    assert mean(overlap_counts[True]) > mean(overlap_counts[False])


@pytest.mark.parametrize(
    ("name", "key", "min_separation"),
    [("monthly_topics", "month_start", 1.5), ("section_topics", "section", 1)],
)
def test_topics_are_fitted_per_group(spark, data_dir, name, key, min_separation):
    topics_by_group = group_rows(records(QUERIES[name](spark, data_dir)), key)
    for group, articles in group_rows(
        brute_force.read_dated_articles(data_dir), key
    ).items():
        assert_valid_topics(
            topics_by_group.pop(group, []),
            TfidfMatrix(articles, brute_force.stop_words(data_dir)),
            min_separation,
        )
    assert not topics_by_group


def test_restart_skips_saved_months(spark, odd_dir, tmp_path):
    articles = Tables(spark, odd_dir).texts
    first_run = records(
        trends.discover_monthly_topics(
            articles.filter(TREND_PERIOD.holds()), [], str(tmp_path)
        )
    )
    filtered_articles = articles.filter(~col("id").startswith("copy"))
    resumed = group_rows(
        records(trends.discover_monthly_topics(filtered_articles, [], str(tmp_path))),
        "start_date",
    )
    assert len(resumed) > 1
    assert_same_rows(resumed[TREND_PERIOD.start], first_run)


def test_topic_prevalence(spark, data_dir):
    months = group_rows(
        records(QUERIES["topic_prevalence"](spark, data_dir)), "month_start"
    )
    assert (
        len(
            {
                (row["topic"], row["keywords"])
                for rows in months.values()
                for row in rows
            }
        )
        == 5
    )
    for month, articles in group_rows(
        build_matrix(data_dir).rows, "month_start"
    ).items():
        rows, bodies = months.pop(month), [
            set(brute_force.tokens(article["body_text"])) for article in articles
        ]
        assert [row["n_articles"] for row in rows] == [len(articles)] * 5
        assert sum(row["n_leading"] for row in rows) == len(articles)
        assert sum(row["prevalence"] for row in rows) == pytest.approx(1)
        for row in rows:
            assert row["n_mentioning"] == sum(
                not body.isdisjoint(row["keywords"].split(" ")) for body in bodies
            )
    assert not months


def test_choose_topic_count_maximizes_coherence(spark, data_dir):
    fits = group_rows(
        records(QUERIES["choose_topic_count"](spark, data_dir)), "n_topics"
    )
    matrix = build_matrix(data_dir, TREND_PERIOD)
    assert {count: len(rows) for count, rows in fits.items()} == {
        3: 3,
        5: 5,
        8: 8,
        12: 12,
    }
    means = {
        count: mean(row["coherence"] for row in rows) for count, rows in fits.items()
    }
    for count, rows in fits.items():
        for row in rows:
            assert row["coherence"] == pytest.approx(
                matrix.coherence(row["keywords"].split(" "))
            )
            assert row["model_coherence"] == pytest.approx(means[count])
            assert (row["is_best"], row["n_fitted"]) == (
                count == max(sorted(means), key=means.get),
                len(matrix.rows),
            )


def test_stability_is_mean_of_best_jaccard_scores_across_other_runs(spark, data_dir):
    rows = records(QUERIES["topic_stability"](spark, data_dir))
    by_run = group_rows(rows, "run_no")
    runs = {
        run_no: [set(row["keywords"].split(" ")) for row in topics]
        for run_no, topics in by_run.items()
    }
    assert Counter(row["run_no"] for row in rows) == {1: 5, 2: 5, 3: 5}
    for row in rows:
        keywords = set(row["keywords"].split(" "))
        other_runs = [
            topics for run_no, topics in runs.items() if run_no != row["run_no"]
        ]
        best_scores = [
            max(len(keywords & words) / len(keywords | words) for words in topics)
            for topics in other_runs
        ]
        assert row["stability"] == pytest.approx(mean(best_scores))


def test_drift_flags_months_with_changed_term_cooccurrence(spark):
    baseline = ["a b c", "x y z"]
    mixed = ["a x b", "y c z"]
    months = {
        "05": baseline,
        "06": baseline,
        "07": baseline,
        "08": mixed,
        "09": ["unheard of"],
    }
    rows = [
        (f"{month}-{n}", f"2018-{month}-01", bodies[n % len(bodies)])
        for month, bodies in months.items()
        for n in range(20)
    ]
    articles = make_articles(
        spark, [(id_, day, f"{body} " * 30) for id_, day, body in rows]
    )
    report = records(
        drift(articles, [], Period.month(2018, 5), n_topics=2).orderBy("month_start")
    )
    assert [row["needs_refit"] for row in report] == [False, False, True, True]
    assert [row["unknown_share"] for row in report] == [0, 0, 0, 1]
    assert report[0]["perplexity"] == pytest.approx(3, rel=0.01)


def test_drift_is_flagged_in_first_month_and_when_most_tokens_are_out_of_vocabulary(
    spark,
):
    baseline = ["a b c " * 30, "x y z " * 30]
    unknown = ["a b c " + "unheard of " * 150]
    months = {
        "05": baseline,
        "06": ["a x b " * 30, "y c z " * 30],
        "07": unknown,
        "08": baseline,
    }
    rows = [
        (f"{m}-{n}", f"2018-{m}-01", bodies[n % len(bodies)])
        for m, bodies in months.items()
        for n in range(20)
    ]
    report = drift(
        make_articles(spark, rows), [], Period.month(2018, 5), n_topics=2
    ).orderBy("month_start")
    assert [row["needs_refit"] for row in records(report)] == [True, True, False]


def test_drift_covers_all_months_after_training_period(spark, site_dir):
    months = [row["month_start"] for row in build_matrix(site_dir).rows]
    expected_counts = Counter(
        month for month in months if month >= WALKTHROUGH_PERIOD.end
    )
    report = records(QUERIES["topic_model_drift"](spark, site_dir))
    assert {row["month_start"]: row["n_articles"] for row in report} == expected_counts
    n_terms = len(build_matrix(site_dir, WALKTHROUGH_PERIOD).terms)
    assert all(
        1 < row["known_perplexity"] < min(n_terms, row["perplexity"]) for row in report
    )


def test_link_monthly_topics_classifies_births_splits_merges_and_ends(spark):
    months = [
        ["a b c d", "e f", "g h", "i j", "k l"],
        ["a b", "c d", "e f g h", "i j", "x y"],
    ]
    rows = [
        (date(2018, month, 1), topic_id, topic.split())
        for month, topics in enumerate(months, start=1)
        for topic_id, topic in enumerate(topics, start=1)
    ]
    topics = create_local_df(
        spark, rows, "month_start date, topic int, words array<string>"
    )
    weights = topics.select(
        "month_start", "topic", explode("words").alias("term"), lit(1.0).alias("weight")
    )
    linked_topics = records(
        link_monthly_topics(topics, weights, 0.5).orderBy("month_start", "topic")
    )
    assert [(row["fate"], row["children"]) for row in linked_topics[:6]] == [
        ("split", "1 2"),
        ("merge", "3"),
        ("merge", "3"),
        ("continuation", "4"),
        ("end", ""),
        ("open", ""),
    ]
    assert [(row["origin"], row["parents"]) for row in linked_topics[5:]] == [
        ("split", "1"),
        ("split", "1"),
        ("merge", "2 3"),
        ("continuation", "4"),
        ("birth", ""),
    ]


def test_topic_links_are_bidirectional_and_use_cosine_similarity_of_full_distributions(
    spark, site_dir
):
    rows = records(QUERIES["evolving_topics"](spark, site_dir))
    parent_links = {
        (row["month_start"], int(parent), row["topic"])
        for row in rows
        for parent in row["parents"].split()
    }
    child_links = {
        (
            Period.month(row["month_start"].year, row["month_start"].month).end,
            row["topic"],
            int(child),
        )
        for row in rows
        for child in row["children"].split()
    }
    assert parent_links == child_links != set()

    tables = Tables(spark, site_dir)
    months = (Period.month(2018, 10), TREND_PERIOD)
    october, november = (
        em.fit_topics(tables.texts.filter(month.holds()), tables.stop_words)
        for month in months
    )
    _, october_idx, november_idx = np.intersect1d(
        october.terms.tolist(), november.terms.tolist(), return_indices=True
    )
    parents, children = (
        m.weights / np.linalg.norm(m.weights, axis=1, keepdims=True)
        for m in (october, november)
    )
    similarities = children[:, november_idx] @ parents[:, october_idx].T
    for row in group_rows(rows, "month_start")[TREND_PERIOD.start]:
        parent_similarities = similarities[row["topic"] - 1]
        assert row["parents"].split() == [
            str(i + 1) for i in np.flatnonzero(parent_similarities >= 0.3)
        ]
        assert row["similarity"] == (
            pytest.approx(parent_similarities.max()) if row["parents"] else None
        )
