"""Tests for EM and online topic model fitting."""

from functools import partial
from operator import attrgetter

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    pmod,
    regexp_replace,
    replace,
    sequence,
    substring,
    when,
)

from broadsheet.kernels.lda import exp_digamma, init_topic_term_weights
from broadsheet.options import TREND_PERIOD, Period
from broadsheet.plans.features import read_training_corpus, write_training_corpus
from broadsheet.sources.store import Store
from broadsheet.sources.tables import Tables
from broadsheet.topics import em, evaluation, online, reports, table_model, tasks
from broadsheet.topics.corpus import build_monthly_corpus
from broadsheet.topics.em import fit_topics, load_topics
from broadsheet.topics.model import TopicModel
from broadsheet.topics.online import fit_online, update_online
from broadsheet.topics.reports import fit_each_group
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    group_rows,
    make_articles,
    get_physical_plan,
    records,
    traffic,
    values,
)


@pytest.fixture
def planted(spark):
    """Return 90 synthetic articles on three known topics, with terms prefixed by a, b or c."""
    bodies = [
        " ".join(
            f"{'abc'[n % 3]}{(n // 3 + j) % 10}" for j in range(6) for _ in range(5)
        )
        for n in range(90)
    ]
    return make_articles(
        spark, [(f"id{n}", "2018-05-01", body) for n, body in enumerate(bodies)]
    )


@pytest.fixture
def wordy(spark):
    """Return 40 synthetic articles for each of two months, sampled from a 20,000-term vocabulary."""
    documents = np.random.default_rng(0).integers(0, 20_000, (80, 3000))
    bodies = [" ".join(f"w{term_id}" for term_id in document) for document in documents]
    return make_articles(
        spark,
        [(str(n), f"2018-0{5 + n % 2}-01", body) for n, body in enumerate(bodies)],
    )


def fit_dense_em(
    tfidf: np.ndarray, n_topics: int, seed: int = em.DEFAULT_SEED
) -> np.ndarray:
    topic_scores = init_topic_term_weights(n_topics, tfidf.shape[1], seed)[:, None, :]
    for _ in range(21):
        expected_counts = tfidf * topic_scores / topic_scores.sum(axis=0)
        doc_totals, term_totals, topic_totals = (
            expected_counts.sum(axis=axes, keepdims=True) for axes in (2, 1, (1, 2))
        )
        topic_scores = (
            (doc_totals + 50 / n_topics)
            * (term_totals + 0.1)
            / (topic_totals + 0.1 * tfidf.shape[1])
        )
    return term_totals[:, 0]


@pytest.mark.parametrize("fit", [fit_topics, fit_online])
def test_fit_recovers_known_topics(planted, fit):
    model = fit(planted, [], n_topics=3)
    subjects = ["".join({word[0] for word in topic.words}) for topic in model.topics(7)]
    assert sorted(subjects) == ["a", "b", "c"]
    for row in records(
        model.apply(planted.withColumn("subject", left("body_text", lit(1))))
    ):
        assert (subjects[np.argmax(row["shares"])], row["n_known"]) == (
            row["subject"],
            30,
        )


def test_multi_task_fit_matches_dense_em_with_merged_sums_and_cache_eviction(
    spark, site_dir, monkeypatch
):
    def sum_and_evict_caches(*args):
        sums = tasks.total(*args)
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        return sums

    monkeypatch.setattr(tasks, "MAX_TASK_CELLS", 9000)
    monkeypatch.setattr(tasks, "COLLECT_BYTES", 1)
    monkeypatch.setattr(em, "CHECKPOINT_INTERVAL", 3)
    monkeypatch.setattr(em, "total", sum_and_evict_caches)
    tables = Tables(spark, site_dir)
    matrix = brute_force.TfidfMatrix(
        brute_force.articles(site_dir, TREND_PERIOD), tables.stop_words
    )
    model = fit_topics(
        tables.articles.filter(TREND_PERIOD.holds()).repartition(3), tables.stop_words
    )
    assert (model.terms.to_pylist(), model.n_fitted) == (matrix.terms, len(matrix.rows))
    np.testing.assert_allclose(model.totals, fit_dense_em(matrix.tfidf, 5), rtol=1e-8)


@pytest.mark.parametrize("wave_cells", [em.WAVE_CELLS, 150])
def test_batched_group_fits_match_individual_fits(
    spark, odd_dir, monkeypatch, wave_cells
):
    monkeypatch.setattr(tasks, "MIN_TASK_CELLS", 500)
    monkeypatch.setattr(em, "WAVE_CELLS", wave_cells)
    tables = Tables(spark, odd_dir)
    batches = list(
        fit_each_group(
            build_monthly_corpus(tables.texts, tables.stop_words), n_topics=3
        )
    )
    assert (len(batches) > 1) == (wave_cells == 150)
    models = {fit.group: model for batch in batches for fit, model in batch.items()}
    for month, rows in group_rows(
        brute_force.read_dated_articles(odd_dir), "month_start"
    ).items():
        matrix = brute_force.TfidfMatrix(rows, tables.stop_words)
        if matrix.tfidf.any():
            np.testing.assert_allclose(
                models.pop(str(month)).totals, fit_dense_em(matrix.tfidf, 3), rtol=1e-8
            )
    assert not models


def test_iteration_collects_one_matrix_regardless_of_task_count(
    spark, wordy, monkeypatch
):
    monkeypatch.setattr(tasks, "MAX_TASK_CELLS", 150_000)
    monkeypatch.setattr(em, "ITERATIONS", 3)
    with traffic(spark) as metrics:
        model = fit_topics(wordy, [])
    assert metrics["fetched"] < 2 * (em.ITERATIONS + 1) * model.totals.nbytes


def test_large_model_is_collected_once_and_preserves_empty_term(
    spark, wordy, monkeypatch
):
    monkeypatch.setattr(tasks, "MAX_TASK_CELLS", 500_000)
    double_spaced = wordy.withColumn(
        "body_text", replace("body_text", lit(" w7 "), lit(" w7  "))
    )
    with traffic(spark) as metrics:
        model = fit_topics(double_spaced, [], n_topics=6, keep_empty=True)
    assert metrics["fetched"] < 4 * model.totals.nbytes
    with_placeholder = double_spaced.withColumn(
        "body_text", replace("body_text", lit("  "), lit(" empty "))
    )
    matrix = brute_force.TfidfMatrix(records(with_placeholder), set())
    assert model.terms.to_pylist() == ["", *matrix.terms[1:]]
    np.testing.assert_allclose(model.totals, fit_dense_em(matrix.tfidf, 6), rtol=1e-8)


def test_distributed_model_matches_in_memory_model(
    spark, planted, tmp_path, monkeypatch
):
    in_memory = fit_topics(planted, [], n_topics=3)
    monkeypatch.setattr(em, "MAX_FETCHED_BYTES", 0)
    distributed = fit_topics(planted, [], n_topics=3)
    store = Store(spark, str(tmp_path))
    assert_same_rows(distributed.term_weights(spark), in_memory.term_weights(spark))
    assert [topic.words for topic in distributed.topics(7)] == [
        topic.words for topic in in_memory.topics(7)
    ]
    with store.change():
        distributed.save(store)
    np.testing.assert_allclose(load_topics(store).totals, in_memory.totals, rtol=1e-8)
    np.testing.assert_allclose(
        update_online(distributed, planted).totals,
        update_online(in_memory, planted).totals,
        rtol=1e-8,
    )


def test_listing_group_topics_does_not_collect_full_models(spark, wordy):
    with traffic(spark) as metrics:
        [batch] = fit_each_group(build_monthly_corpus(wordy, []), n_topics=5)
        assert [len(model.topics(7)) for model in batch.values()] == [5, 5]
    assert metrics["fetched"] < sum(
        8 * model.n_topics * model.n_terms for model in batch.values()
    )


def test_sharded_group_fit_matches_dense_em(spark, planted, monkeypatch):
    monkeypatch.setattr(tasks, "MAX_TASK_CELLS", 700)
    articles = planted.withColumn(
        "published_date", add_months("published_date", length("id") - 3)
    )
    [batch] = fit_each_group(build_monthly_corpus(articles, []), n_topics=3)
    assert sorted(
        tasks.shard_count(3 * model.vocabulary.n_entries) for model in batch.values()
    ) == [1, 3]
    for fit, model in batch.items():
        matrix = brute_force.TfidfMatrix(
            records(articles.filter(col("published_date") == fit.group)), set()
        )
        dense = TopicModel(
            model.vocabulary.terms,
            model.vocabulary.idf,
            fit_dense_em(matrix.tfidf, 3),
            len(matrix.rows),
        )
        np.testing.assert_allclose(model.totals, dense.totals, rtol=1e-8)
        assert [topic.words for topic in model.topics(7)] == [
            topic.words for topic in dense.topics(7)
        ]
        assert_same_rows(model.term_weights(spark), dense.term_weights(spark))


@pytest.mark.parametrize("task_cells", [tasks.MAX_TASK_CELLS, 700])
def test_round_robin_init_is_independent_of_shard_count(
    planted, monkeypatch, task_cells
):
    monkeypatch.setattr(em, "ITERATIONS", 6)
    articles = planted.withColumn(
        "body_text", when(col("id") == "id11", "unique").otherwise(col("body_text"))
    )
    broadcast = em.fit_with_round_robin_init(articles, [], n_topics=3)
    monkeypatch.setattr(em, "MAX_FETCHED_BYTES", 0)
    monkeypatch.setattr(tasks, "MAX_TASK_CELLS", task_cells)
    np.testing.assert_allclose(
        em.fit_with_round_robin_init(articles, [], n_topics=3).totals,
        broadcast.totals,
        rtol=1e-8,
    )


def test_fit_quality_is_comparable_to_mllib(spark, site_dir, tmp_path):
    tables = Tables(spark, site_dir)
    articles = tables.texts.filter(TREND_PERIOD.holds())
    matrix = brute_force.TfidfMatrix(
        brute_force.articles(site_dir, TREND_PERIOD), tables.stop_words
    )
    write_training_corpus(articles, tables.stop_words, str(tmp_path))
    vectors, vocabulary = read_training_corpus(spark, str(tmp_path))
    totals = (
        LDA(k=5, optimizer="em", maxIter=20, seed=1)
        .fit(vectors)
        .topicsMatrix()
        .toArray()
    )
    mllib_weights = (totals / totals.sum(axis=0))[
        values(vocabulary.orderBy("term").select("term_id"))
    ].T
    assert matrix.gain(
        fit_topics(articles, tables.stop_words).weights
    ) >= 0.95 * matrix.gain(mllib_weights)


def test_single_pass_mini_batch_fit_approximates_full_fit(spark, site_dir):
    tables = Tables(spark, site_dir)
    matrix = brute_force.TfidfMatrix(
        brute_force.read_dated_articles(site_dir), tables.stop_words
    )
    online_model = fit_online(tables.dated_texts, tables.stop_words, batch_size=64)
    em_model = fit_topics(tables.dated_texts, tables.stop_words)
    assert matrix.gain(online_model.weights) > 0.7 * matrix.gain(em_model.weights)


@pytest.mark.parametrize("n_articles", [30, 90])
def test_online_fit_respects_batch_size_and_uses_all_articles(
    planted, monkeypatch, n_articles
):
    batch_totals = []
    original_expected_totals = online._expected_totals

    def spy_expected_totals(*args):
        batch_totals.append(original_expected_totals(*args))
        return batch_totals[-1]

    monkeypatch.setattr(online, "_expected_totals", spy_expected_totals)
    fit_online(planted.limit(n_articles), [], batch_size=15, min_updates=1)
    assert len(batch_totals) == n_articles / 15
    tfidf = brute_force.TfidfMatrix(records(planted.limit(n_articles)), set()).tfidf
    np.testing.assert_allclose(sum(batch_totals).sum(axis=0), tfidf.sum(axis=0))


def test_online_fit_on_large_corpus_caps_updates_and_uses_all_articles(
    planted, monkeypatch
):
    batch_totals = []
    original_expected_totals = online._expected_totals

    def spy_expected_totals(*args):
        batch_totals.append(original_expected_totals(*args))
        return batch_totals[-1]

    monkeypatch.setattr(online, "_expected_totals", spy_expected_totals)
    copies = planted.withColumn("copy", explode(sequence(lit(1), lit(450))))
    model = fit_online(
        copies.withColumn("id", concat_ws("/", "id", "copy")), [], n_topics=3
    )
    assert (len(batch_totals), model.n_fitted) == (32, 40_500)
    np.testing.assert_allclose(sum(batch_totals).sum(axis=0), 450 * 90 * model.idf)
    assert sorted(
        "".join({word[0] for word in topic.words}) for topic in model.topics(7)
    ) == ["a", "b", "c"]


def test_articles_are_not_rescanned_for_each_model_batch(spark, planted, monkeypatch):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    monkeypatch.setattr(em, "WAVE_CELLS", 1)
    monkeypatch.setattr(em, "ITERATIONS", 1)
    articles = planted.withColumn(
        "published_date", add_months("published_date", pmod(F.hash("id"), lit(4)))
    )
    model_batches = list(
        fit_each_group(
            build_monthly_corpus(articles.mapInArrow(count_rows, articles.schema), []),
            n_topics=2,
        )
    )
    assert (len(model_batches), n_read.value) == (4, 2 * planted.count())


def test_table_model_matches_broadcast_model(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(em, "ITERATIONS", 3)
    monkeypatch.setattr(table_model, "CELLS_PER_TASK", 50)
    articles = Tables(spark, odd_dir).dated_texts
    broadcast = fit_topics(articles, [], n_topics=3, keep_empty=True)
    monkeypatch.setattr(em, "MAX_MODEL_CELLS", 10)
    table = fit_topics(articles, [], n_topics=3, keep_empty=True, max_terms=None)
    assert (
        isinstance(table, table_model.TableModel)
        and table.n_fitted == broadcast.n_fitted
    )
    assert_same_rows(table.term_weights(spark), broadcast.term_weights(spark))
    assert [topic.words for topic in table.topics(7)] == [
        topic.words for topic in broadcast.topics(7)
    ]


@pytest.mark.parametrize("keep_empty", [False, True])
def test_table_model_persistence_and_inference_match_broadcast_model(
    spark, planted, tmp_path, monkeypatch, nothing_is_small, keep_empty
):
    bodies = concat(lit("all "), regexp_replace("body_text", "a1 ", "a1  "))
    broadcast = table = fit_topics(
        planted.withColumn("body_text", bodies), [], n_topics=3, keep_empty=keep_empty
    )
    monkeypatch.setattr(em, "MAX_MODEL_CELLS", 10)
    for store in (Store(spark, tmp_path / "first"), Store(spark, tmp_path / "second")):
        with store.change():
            table.save(store)
        table = load_topics(store)
    assert isinstance(table, table_model.TableModel)
    assert table.weightless_terms() == broadcast.weightless_terms() == ["all"]
    np.testing.assert_equal(TopicModel.load(store).totals, broadcast.totals)

    edge_cases = [None, "", " ", "all unknown", "A1  b2\tb2 all", "c3 " * 300]
    articles = make_articles(
        spark, [(str(n), "2018-06-01", body) for n, body in enumerate(edge_cases)] * 2
    )
    for report in (reports.article_mixtures, reports.monthly_prevalence):
        assert_same_rows(report(table, articles), report(broadcast, articles))
    assert_same_rows(
        *(model.apply(articles).drop("shares") for model in (table, broadcast))
    )
    assert table.apply(articles.limit(0)).collect() == []


def test_drift_is_identical_for_table_and_broadcast_models(planted, monkeypatch):
    monkeypatch.setattr(em, "ITERATIONS", 1)
    later_articles = planted.withColumns(
        {
            "published_date": add_months("published_date", 1),
            "body_text": lit("a1 b2 new"),
        }
    )
    compute_drift = partial(
        evaluation.drift,
        planted.union(later_articles),
        [],
        Period.month(2018, 5),
        n_topics=3,
        n_folds=2,
    )
    expected = records(compute_drift())
    monkeypatch.setattr(em, "MAX_MODEL_CELLS", 10)
    assert len(expected) == 1
    assert_same_rows(compute_drift(), expected)


def test_max_terms_limits_vocabulary_size(planted):
    assert [
        len(fit_topics(planted, [], max_terms=max_terms).terms)
        for max_terms in (4, None)
    ] == [4, 30]


def test_single_topic_is_normalized_tfidf_with_ties_broken_by_word(spark):
    articles = make_articles(
        spark,
        [("1", None, "all b a c c"), ("2", None, "all b a c c"), ("3", None, "all")],
    )
    [topic] = fit_topics(articles, [], n_topics=1).topics(7)
    assert (topic.words, topic.weights) == (["c", "a", "b"], [0.5, 0.25, 0.25])


@pytest.mark.parametrize("fit", [fit_topics, fit_online])
@pytest.mark.parametrize(
    "bodies", [["same words", "same words"], ["one", "two", None], ["alone"]]
)
def test_articles_without_positive_tfidf_give_no_topics(spark, fit, bodies):
    model = fit(
        make_articles(spark, [(str(n), None, body) for n, body in enumerate(bodies)]),
        [],
    )
    assert (model.topics(7), model.n_fitted) == (
        [],
        sum(body is not None for body in bodies),
    )


def test_model_save_load_round_trip(spark, planted, tmp_path):
    model = fit_online(planted, [], n_topics=3, min_updates=2)
    store = Store(spark, tmp_path)
    with store.change():
        model.save(store)
    loaded = TopicModel.load(Store(spark, tmp_path))
    assert loaded.terms == model.terms
    np.testing.assert_equal(
        *map(attrgetter("idf", "totals", "n_fitted"), (loaded, model))
    )


def test_online_update_adds_new_articles_to_matching_topic(spark, planted):
    model = fit_topics(planted, [], n_topics=3)
    updated = update_online(
        model,
        make_articles(
            spark, [("new", None, "b7 " * 100 + "unknown"), ("none", None, None)]
        ),
    )
    [original_topic] = [topic for topic in model.topics(10) if "b7" in topic.words]
    assert updated.topics(1)[original_topic.number - 1].words == ["b7"]
    assert updated.n_fitted == 91
    assert (updated.totals - model.totals).sum() == pytest.approx(100 * model.idf[0])


def test_exp_digamma():
    digamma = np.log(exp_digamma(np.array([0.5, 1.0, 100.0])))
    np.testing.assert_allclose(
        digamma, [-1.96351003, -0.57721566, 4.60016185], atol=1e-5
    )


@pytest.mark.parametrize("n_months", [1, 3])
def test_model_batch_weights_are_read_in_one_scan(spark, planted, n_months):
    month_offset = substring("id", 3, 2).cast("int") * n_months / 90
    articles = planted.withColumn(
        "published_date", add_months("published_date", month_offset.cast("int"))
    )
    [batch] = fit_each_group(build_monthly_corpus(articles, []), n_topics=3)
    weights = reports.build_weight_table(spark, batch)
    assert len(batch) == n_months and get_physical_plan(weights).count("FileScan") <= 1
    expected = [
        {"group": fit.group, **row}
        for fit, model in batch.items()
        for row in records(model.term_weights(spark).drop("topic_share"))
    ]
    assert_same_rows(weights, expected)
