from collections import Counter, defaultdict

import pytest

from broadsheet.llm import mixing, queries
from broadsheet.llm.mixing import cyclic_weights, mix, named_weights, plan_mix
from tests.llm import corpus, plain

SCHEMA = "doc_id bigint, text string, source string"


def assert_exact_budgets(plan, texts):
    by_source = defaultdict(list)
    for row, text in zip(plan, texts, strict=True):
        assert row.size == len(plain.words(text))
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = plain.mix_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    for source, rows in by_source.items():
        epochs = int(targets[source] + 0.5) // max(sizes[source], 1)
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 0.5
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in rows
        )
        assert sum(row.taken % row.size > 0 for row in rows if row.size) <= 1


def test_plan_handles_cascading_caps_and_edge_case_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MIN_RANGES", 20)
    rows = [
        (*row, None if row[0] in (904, None) else "😀")
        for row in corpus.make_edge_case_rows()
    ]
    rows += [
        (n, corpus.generate_text(n % 40, n), "ｚ" if n % 9 else "B") for n in range(400)
    ] + [(1, "x y", ""), (2, None, "a")]
    docs = corpus.with_clashing_columns(corpus.make_df(spark, rows, SCHEMA))
    plan = plan_mix(
        docs.withColumn("size", docs.text), cyclic_weights((5, 2, 1))
    ).collect()
    assert Counter(row[:3] for row in plan) == Counter(
        rows
    ) and corpus.preserves_clashing_columns(plan)
    assert_exact_budgets(plan, [row.text for row in plan])


def test_mix_has_exact_word_counts_regardless_of_partitioning(spark, nothing_is_small):
    texts = {
        n: f" {corpus.generate_text(10, n)}\n".replace(" ", " \t") for n in range(100)
    }
    rows = [
        (n, text, "web" if n < 80 else "spam" if n < 85 else None)
        for n, text in texts.items()
    ]
    docs = corpus.make_df(spark, rows, SCHEMA)
    weighting = named_weights({"web": 2, None: 1})
    mixed = mix(corpus.with_clashing_columns(docs), weighting).collect()
    assert Counter(row.source for row in mixed for _ in plain.words(row.text)) == {
        "web": 667,
        None: 333,
    }
    assert all(
        texts[row.doc_id].startswith(row.text) for row in mixed
    ) and corpus.preserves_clashing_columns(mixed)
    assert sum(row.text != texts[row.doc_id] for row in mixed) == 2
    assert Counter(
        map(tuple, mix(docs.repartition(7), weighting).collect())
    ) == Counter(row[:3] for row in mixed)


def test_duplicate_rows_are_downsampled_at_their_source_rate(spark):
    rows = [(n, "two words", "a" if n < 600 else "b") for n in range(1200)] + [
        (None, "two words", "b")
    ] * 600
    plan = plan_mix(
        corpus.make_df(spark, rows, SCHEMA), cyclic_weights((5, 2, 1))
    ).collect()
    assert_exact_budgets(plan, [row.text for row in plan])
    duplicates = [row for row in plan if row.doc_id is None]
    assert len(duplicates) == 600 and sum(
        row.taken for row in duplicates
    ) == pytest.approx(duplicates[0].target / 2, rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert mix(corpus.make_df(spark, [], SCHEMA), cyclic_weights((1,))).collect() == []


def test_query_meets_all_source_budgets(spark, site_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in corpus.read_table_rows(site_dir, "documents")
    }
    plan = queries.source_mix(spark, site_dir).collect()
    assert_exact_budgets(plan, [texts.pop(row.doc_id) for row in plan])
    assert not texts
