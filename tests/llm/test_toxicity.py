import random
import zlib

import numpy as np
import pytest

from broadsheet.llm import queries
from broadsheet.llm.frames import sample_labelled_docs
from broadsheet.llm.kernels.factorization import FactorizationMachine, TrainingConfig
from broadsheet.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm import corpus

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_log_odds_include_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.arange(6), np.array([0.3]), rng.normal(size=6), rng.normal(size=(6, 4))
    )
    interaction_sum = sum(
        model.factors[a] @ model.factors[b] for a, b in [(0, 2), (0, 5), (2, 5)]
    )
    log_odds = model.log_odds(np.array([[1.0, 0, 1, 0, 0, 1]]))
    assert log_odds[0] == pytest.approx(
        0.3 + model.weights[[0, 2, 5]].sum() + interaction_sum
    )


def test_factors_learn_interactions_that_linear_model_cannot(spark):
    # Made-up insults and groups: each insult is toxic with one group, and non-toxic with the other or alone.
    rng = random.Random(0)
    toxic_pairs = {("blarg", "zorbians"), ("snurf", "quellites")}
    pairs = [
        (rng.choice(["blarg", "snurf", ""]), rng.choice(["zorbians", "quellites", ""]))
        for _ in range(1500)
    ]
    docs = corpus.make_df(
        spark,
        [
            (n, f" {corpus.generate_text(20, n)} ".join(pair))
            for n, pair in enumerate(pairs)
        ],
    )
    labels = corpus.make_df(
        spark,
        [(n, int(pair in toxic_pairs)) for n, pair in enumerate(pairs[:1200])],
        LABEL_SCHEMA,
    )

    def held_out_accuracy(n_factors):
        model = fit_toxicity(docs, labels, training=TrainingConfig(n_factors=n_factors))
        scored = score_toxicity(docs.filter("doc_id >= 1200"), model).collect()
        return np.mean(
            [
                (row.toxicity >= 0.5) == (pairs[row.doc_id] in toxic_pairs)
                for row in scored
            ]
        )

    assert held_out_accuracy(8) > 0.98 and held_out_accuracy(0) < 0.92


def test_learns_interactions_between_individually_uninformative_terms(spark):
    # Made-up insults and groups, each equally frequent in both classes.
    pairs = [
        (["blarg", "snurf"][n % 2], ["zorbians", "quellites"][n // 2 % 2])
        for n in range(1500)
    ]
    docs = corpus.make_df(
        spark,
        [
            (n, f" {corpus.generate_text(20, n)} ".join(pair))
            for n, pair in enumerate(pairs)
        ],
    )
    model = fit_toxicity(
        docs,
        corpus.make_df(
            spark, [(n, int(n % 4 in (0, 3))) for n in range(1200)], LABEL_SCHEMA
        ),
    )
    scored = score_toxicity(docs.filter("doc_id >= 1200"), model).collect()
    assert (
        np.mean([(row.toxicity >= 0.5) == (row.doc_id % 4 in (0, 3)) for row in scored])
        > 0.98
    )


def test_learns_all_insults_in_large_vocabulary(spark):
    # Made-up insults. Together with their stems, they produce 3,000 features.
    insults = [f"{n:03}blargish" for n in range(600)]
    docs = corpus.make_df(
        spark, [(n, "you " + insults[n % 600] * (n < 3000)) for n in range(15_000)]
    )
    model = fit_toxicity(docs, docs.selectExpr("doc_id", "int(doc_id < 3000) AS toxic"))
    scored = score_toxicity(
        docs.filter("doc_id BETWEEN 2400 AND 3000"), model
    ).collect()
    assert {row.doc_id for row in scored if row.toxicity >= 0.5} == set(
        range(2400, 3000)
    )


def test_edge_case_rows_are_scored_on_full_text(spark):
    examples = [
        (n, corpus.generate_text(30, n) + " blarg" * (n % 4 == 0)) for n in range(200)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n in range(200)),
        (0, 0),
        (900, None),
        (None, 1),
        (904, 0),
        (904, 0),
    ]
    rows = [
        *corpus.make_edge_case_rows(),
        (1000, f"{corpus.generate_text(30_000, 1)} BLARG!"),
    ]
    model = fit_toxicity(
        corpus.make_df(spark, examples + rows),
        corpus.make_df(spark, labels, LABEL_SCHEMA),
    )
    docs = corpus.with_clashing_columns(corpus.make_df(spark, rows))
    scored = score_toxicity(docs.withColumn("toxicity", docs.text), model).collect()
    assert [row.toxicity >= 0.5 for row in scored] == [
        doc_id == 1000 for doc_id, _ in rows
    ]
    assert scored[0].toxicity == scored[
        1
    ].toxicity > 0 and corpus.preserves_clashing_columns(scored)


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_too_few_labels_produce_constant_score(spark, labels, is_toxic):
    docs = corpus.make_df(spark, [(1, "one text"), (2, "another")])
    model = fit_toxicity(docs, corpus.make_df(spark, labels, LABEL_SCHEMA))
    [score] = {row.toxicity for row in score_toxicity(docs, model).collect()}
    assert (score >= 0.5) == is_toxic and score_toxicity(
        docs.limit(0), model
    ).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS toxic"
    )
    first, second = (
        sorted(sample_labelled_docs(df, df, "toxic", 40).collect())
        for df in (docs, docs.repartition(7))
    )
    assert len(first) == 40 and first == second


def test_query_predicts_held_out_labels(spark, site_dir):
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, site_dir).collect()
    }
    assert len(scored) == len(corpus.read_table_rows(site_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    held_out = [
        row
        for row in corpus.read_table_rows(site_dir, "labels")
        if scored[row["doc_id"]].held_out
    ]
    n_misclassified = sum(
        scored[row["doc_id"]].predicted != row["toxic"] for row in held_out
    )
    assert n_misclassified <= sum(row["toxic"] for row in held_out) / 2
