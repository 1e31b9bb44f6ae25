import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import queries
from broadsheet.llm.kernels import statistics
from broadsheet.llm.kernels.trees import BoostingConfig, boost
from broadsheet.llm.quality import fit_quality, score_quality
from tests.llm import corpus, plain

TEXT_FRAGMENTS = [
    "a",
    "a",
    "b ",
    "a b c ",
    "é😀",
    "longer-than-eight",
    *"#< \n\n\r\t\xa0\x00\x1f",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=6
    )
)
@settings(deadline=None, database=None)
def test_statistics_match_brute_force(texts):
    for counts, text in zip(
        statistics.count(pa.array(texts, pa.string())).to_pylist(), texts, strict=True
    ):
        assert plain.statistics(text).items() <= counts.items()


@pytest.fixture(scope="module")
def wavy():
    rows = np.random.default_rng(0).uniform(-1, 1, (3000, 3))
    return rows, (
        rows[:, 0] + 0.6 * np.sin(9 * rows[:, 0]) - rows[:, 1] + np.abs(rows[:, 2])
        > 0.5
    ).astype(int)


@pytest.mark.parametrize("direction", [0, 1])
def test_monotonic_constraints_hold_with_non_monotonic_labels(wavy, direction):
    forest = boost(
        *wavy, np.array([direction, -direction, 0]), BoostingConfig(n_trees=30)
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-1, 1, 25)] * 3, indexing="ij"), axis=-1)
    scores = forest.probability(grid.reshape(-1, 3)).reshape(25, 25, 25)
    assert (
        (np.diff(scores, axis=0) > -1e-12).all()
        and (np.diff(scores, axis=1) < 1e-12).all()
    ) == bool(direction)
    assert np.mean((forest.probability(wavy[0]) >= 0.5) == wavy[1]) > (
        0.85 if direction else 0.93
    )


def test_vectorised_scoring_matches_recursive_tree_traversal(wavy):
    forest = boost(*wavy, np.array([1, 0, 0]), BoostingConfig(n_trees=10))

    def get_leaf_value(row, node):
        child = forest.children[
            node, int(row[forest.feature[node]] > forest.threshold[node])
        ]
        return forest.value[node] if child == node else get_leaf_value(row, child)

    log_odds = np.array(
        [
            forest.base + sum(get_leaf_value(row, root) for root in forest.roots)
            for row in wavy[0][:50]
        ]
    )
    np.testing.assert_allclose(
        forest.probability(wavy[0][:50]), 1 / (1 + np.exp(-log_odds))
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        *corpus.make_edge_case_rows(),
        (1, corpus.generate_text(49, 1)),
        (2, corpus.generate_text(50, 2)),
        (3, corpus.generate_text(30, 3) * 2),
    ]
    docs = corpus.with_clashing_columns(corpus.make_df(spark, rows))
    forest = fit_quality(
        docs, corpus.make_df(spark, [(1, None)], "doc_id bigint, quality int")
    )
    scored = score_quality(docs.withColumn("statistics", docs.text), forest).collect()
    for row, (_, text) in zip(scored, rows, strict=True):
        assert (
            plain.statistics(text).items() <= row.statistics.asDict().items()
            and row.quality == 0.5
        )
    assert [row.doc_id for row in scored if row.kept] == [
        904,
        904,
        905,
        905,
        None,
        None,
        910,
        2,
    ]
    assert (
        corpus.preserves_clashing_columns(scored)
        and score_quality(docs.limit(0), forest).collect() == []
    )
    with pytest.raises(ValueError, match="no such features"):
        fit_quality(docs, docs, directions={"beauty": 1})


def test_predicts_held_out_labels(spark, site_dir):
    docs, labels = (
        queries.read_table(spark, site_dir, name) for name in ("documents", "labels")
    )
    forest = fit_quality(docs, labels.filter("doc_id % 3 > 0"))
    held_out = labels.filter("doc_id % 3 = 0").withColumnRenamed("quality", "label")
    rows = score_quality(docs.join(held_out, "doc_id"), forest).collect()
    assert (
        np.mean([(row.quality >= 0.5) == row.label for row in rows])
        > 0.95
        > np.mean([row.label for row in rows])
    )


def test_query_applies_heuristic_filters_before_quality_score(spark, site_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in corpus.read_table_rows(site_dir, "documents")
    }
    for row in queries.quality_verdicts(spark, site_dir).collect():
        assert plain.statistics(texts.pop(row.doc_id)).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.quality >= 0.5)
    assert not texts
