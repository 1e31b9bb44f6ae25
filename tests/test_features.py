"""Tests for vocabulary, TF-IDF, sketches, article similarity and the section classifier."""

from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import IDF, CountVectorizer
from pyspark.sql.functions import col, lit, lower, when

from broadsheet.functions.tokens import terms
from broadsheet.operators.articles import add_month_start, filter_has_body
from broadsheet.operators.sections import SectionClassifier
from broadsheet.operators.sketches import find_frequent_terms, estimate_period_size
from broadsheet.operators.vocabulary import Vocabulary, term_statistics, tfidf
from broadsheet.options import Period
from broadsheet.plans.features import (
    read_term_summaries,
    read_training_corpus,
    write_term_summaries,
    write_training_corpus,
)
from broadsheet.queries.shared_sql import FEED
from broadsheet.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    QUERIES,
    assert_same_rows,
    group_rows,
    make_articles,
    records,
    sql,
    values,
)


def count_terms(rows: list[dict], stop_words: set[str]) -> Counter:
    return Counter(
        word
        for row in rows
        for word in brute_force.tokens(row["body_text"])
        if word not in stop_words
    )


def test_tfidf_applies_min_doc_frequency_and_gives_zero_weight_to_terms_in_all_articles(
    spark,
):
    bodies = {"a": "x y y z z", "b": "x y", "c": "x q", "d": None}
    articles = make_articles(spark, [(id_, None, body) for id_, body in bodies.items()])
    weights = records(tfidf(articles, []).filter("id = 'a'").orderBy("term_id"))
    assert [(row["term"], round(row["tfidf"], 6)) for row in weights] == [
        ("x", 0.0),
        ("y", 0.575364),
    ]


@pytest.mark.parametrize(
    ("by", "max_terms"), [((), 20), ((), 1500), (("month_start",), 1100)]
)
def test_max_terms_keeps_most_frequent_terms(spark, site_dir, by, max_terms):
    statistics = term_statistics(
        add_month_start(Tables(spark, site_dir).texts), terms([]), by
    )
    uncapped = Vocabulary.of_statistics(statistics, by).terms
    assert not uncapped.filter(col("term_id") >= max_terms).isEmpty()
    capped = Vocabulary.of_statistics(statistics, by, max_terms=max_terms).terms
    assert_same_rows(capped, uncapped.filter(col("term_id") < max_terms))


def test_stored_corpus_vectors_match_mllib(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    write_training_corpus(tables.dated_texts, tables.stop_words, str(tmp_path))
    vectors, vocabulary = read_training_corpus(spark, str(tmp_path))
    tokenized = filter_has_body(tables.dated_texts).select(
        "id", terms(tables.stop_words).alias("terms")
    )
    vectorizer = CountVectorizer(inputCol="terms", outputCol="counts", minDF=2).fit(
        tokenized
    )
    counts = vectorizer.transform(tokenized)

    def collect_term_weights(df, feature_names):
        return [
            {"id": row.id, "term": feature_names[index], "tfidf": float(value)}
            for row in df.collect()
            for index, value in zip(
                row.features.indices, row.features.values, strict=True
            )
        ]

    expected = collect_term_weights(
        IDF(inputCol="counts", outputCol="features").fit(counts).transform(counts),
        vectorizer.vocabulary,
    )
    assert_same_rows(
        collect_term_weights(
            vectors, values(vocabulary.orderBy("term_id").select("term"))
        ),
        expected,
    )


def test_approx_distinct_terms_are_within_tolerance(spark, data_dir):
    articles = brute_force.read_dated_articles(data_dir)
    stop_words = brute_force.stop_words(data_dir)
    articles_by_period = {("all", None): articles}
    for article in articles:
        articles_by_period.setdefault(("month", article["month_start"]), []).append(
            article
        )
        articles_by_period.setdefault(
            ("year", article["month_start"].replace(month=1)), []
        ).append(article)
    estimates = records(QUERIES["approx_distinct_terms"](spark, data_dir))
    assert len(estimates) == len(articles_by_period)
    for row in estimates:
        period_articles = articles_by_period[row["period_kind"], row["period_start"]]
        term_counts = count_terms(period_articles, stop_words)
        assert (row["n_articles"], row["n_terms"]) == (
            len(period_articles),
            term_counts.total(),
        )
        assert row["n_distinct"] == pytest.approx(len(term_counts), rel=0.03)


def test_estimates_multi_month_period_size_from_stored_summaries(
    spark, site_dir, tmp_path
):
    tables = Tables(spark, site_dir)
    period = Period.parse("2017-11-01", "2018-03-01")
    write_term_summaries(tables.texts, tables.stop_words, str(tmp_path))
    [size] = records(
        estimate_period_size(read_term_summaries(spark, str(tmp_path)), period)
    )
    term_counts = count_terms(brute_force.articles(site_dir, period), tables.stop_words)
    assert (size["n_terms"], size["n_distinct"]) == (
        term_counts.total(),
        pytest.approx(len(term_counts), rel=0.03),
    )


def assert_frequent_terms_within_tolerance(
    estimates: list[dict], term_counts: Counter
) -> None:
    total = term_counts.total()
    assert {term for term, count in term_counts.items() if count > 0.002 * total} <= {
        row["term"] for row in estimates
    }
    for row in estimates:
        assert row["n_terms"] == total
        assert (
            term_counts[row["term"]]
            >= 0.001 * total
            >= abs(row["est_count"] - term_counts[row["term"]])
        )


def test_approx_frequent_terms_are_within_tolerance(spark, data_dir):
    estimates = group_rows(
        records(QUERIES["approx_frequent_terms"](spark, data_dir)), "month_start"
    )
    for month, articles in group_rows(
        brute_force.read_dated_articles(data_dir), "month_start"
    ).items():
        assert_frequent_terms_within_tolerance(
            estimates.get(month, []),
            count_terms(articles, brute_force.stop_words(data_dir)),
        )


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(spark):
    samples = np.random.default_rng(5).zipf(1.15, (300, 1000))
    rows = [
        (str(n), "2018-05-01", " ".join(f"w{word_id}" for word_id in word_ids))
        for n, word_ids in enumerate(samples)
    ]
    term_counts = Counter(word for *_, body in rows for word in body.split())
    assert len(term_counts) > 50_000
    assert_frequent_terms_within_tolerance(
        records(find_frequent_terms(make_articles(spark, rows), [])), term_counts
    )


def test_length_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    bodies = sql(
        data_dir,
        f"WITH {FEED} SELECT section, length(whole_body) AS chars FROM feed_rows WHERE chars > 0",
    )
    sections = group_rows(bodies, "section")
    estimates = records(QUERIES["approx_length_quantiles"](spark, data_dir))
    assert len(estimates) == len(sections)
    for row in estimates:
        lengths = np.array([body["chars"] for body in sections[row["section"]]])
        assert (row["n_rows"], row["max_chars"]) == (len(lengths), lengths.max())
        assert row["n_over_cap"] == sum(lengths > 32766)
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in lengths
            assert (
                (lengths < row[name]).mean() - 0.005
                <= quantile
                <= (lengths <= row[name]).mean() + 0.005
            )


def test_similar_articles_have_no_false_positives_and_high_recall(spark, data_dir):
    matrix = brute_force.TfidfMatrix(
        brute_force.read_dated_articles(data_dir), brute_force.stop_words(data_dir)
    )
    index_by_id = {row["id"]: index for index, row in enumerate(matrix.rows)}
    months = np.array([row["month_start"] for row in matrix.rows])
    cosines = matrix.cosines()
    is_neighbour = (
        (cosines >= 0.3)
        & (months[:, None] == months)
        & ~np.eye(len(months), dtype=bool)
    )
    actual = records(QUERIES["approx_similar_articles"](spark, data_dir))
    for row in actual:
        pair = index_by_id[row["id"]], index_by_id[row["similar_id"]]
        assert is_neighbour[pair] and row["similarity"] == pytest.approx(cosines[pair])
    assert max(Counter(row["id"] for row in actual).values()) <= 5
    assert len({(row["id"], row["similar_id"]) for row in actual}) == len(actual)
    assert len(actual) >= 0.9 * is_neighbour.sum(axis=1).clip(max=5).sum()


def test_classifier_beats_majority_baseline_on_unseen_articles(spark, site_dir):
    articles = brute_force.articles(site_dir)
    training_ids = {row["id"] for row in articles}
    [(majority_section, _)] = Counter(row["section"] for row in articles).most_common(1)
    unseen_row_ids = {
        row["row_id"]
        for row in brute_force.table(site_dir, "article_loads")
        if row["id"] not in training_ids
    }
    predictions = records(QUERIES["predict_sections"](spark, site_dir))
    eval_rows = [
        row
        for row in predictions
        if row["row_id"] in unseen_row_ids and row["given_section"]
    ]
    n_correct = sum(
        row["predicted_section"] == row["given_section"] for row in eval_rows
    )
    assert (
        n_correct
        >= 3 * sum(row["given_section"] == majority_section for row in eval_rows)
        > 0
    )


def test_classifier_is_accurate_with_imbalanced_classes(spark, site_dir):
    merged_section = when(lower("section") < "n", "Large").otherwise(col("section"))
    articles = (
        Tables(spark, site_dir)
        .texts.filter("section <> ''")
        .withColumn("section", merged_section)
    )
    is_held_out = col("published_date") >= "2018-11-01"
    classifier = SectionClassifier.learn(
        articles.filter(~is_held_out), brute_force.stop_words(site_dir)
    )
    rows = records(classifier.predict(articles.filter(is_held_out), "id"))
    assert np.mean([row["section"] == "Large" for row in rows]) > 0.5
    assert np.mean([row["section"] == row["predicted_section"] for row in rows]) > 0.9


def test_prediction_depends_only_on_term_counts(spark, odd_dir):
    loads = {row["row_id"]: row for row in brute_force.table(odd_dir, "article_loads")}
    stop_words = brute_force.stop_words(odd_dir)
    training_labels = {
        row["section"]
        for row in brute_force.articles(odd_dir)
        if row["section"] and count_terms([row], stop_words)
    }
    predictions = records(QUERIES["predict_sections"](spark, odd_dir))
    prediction_by_terms = {}
    assert sorted(row["row_id"] for row in predictions) == sorted(loads)
    for row in predictions:
        term_counts = count_terms([loads[row["row_id"]]], stop_words)
        assert row["given_section"] == loads[row["row_id"]]["section"]
        assert row["predicted_section"] in (training_labels if term_counts else {None})
        assert (
            prediction_by_terms.setdefault(
                frozenset(term_counts.items()), row["predicted_section"]
            )
            == row["predicted_section"]
        )


def test_prediction_is_null_without_training_labels(spark):
    articles = make_articles(spark, [("a", None, "trade")])
    classifier = SectionClassifier.learn(articles.withColumn("section", lit("")), [])
    assert values(classifier.predict(articles, "id").select("predicted_section")) == [
        None
    ]
