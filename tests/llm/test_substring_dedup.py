import hashlib
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from broadsheet.llm import queries, queries_sql
from broadsheet.llm.substring_dedup import remove_repeated_passages
from broadsheet.llm.unitigs import compact
from tests.llm import corpus, plain


def assert_matches_brute_force(docs, rows, width=35, **options):
    actual = remove_repeated_passages(docs, width, **options).collect()
    expected = zip(
        rows,
        plain.find_repeated_passages([text for _, text in rows], width),
        strict=True,
    )
    assert Counter(
        (row.doc_id, row.text, row.n_words, *map(tuple, row.spans), row.kept)
        for row in actual
    ) == Counter(
        (*row, n_words, *spans, deduped_text)
        for row, (n_words, spans, deduped_text) in expected
    )
    return actual


def test_handles_edge_case_rows_and_exact_boundaries(spark):
    def make_passage(start, stop):
        return " ".join(f"w{number}" for number in range(start, stop))

    rows = [
        *corpus.make_edge_case_rows(),
        (1, make_passage(0, 34)),
        (2, f"a {make_passage(0, 34)} b"),
        (3, make_passage(100, 135).replace(" ", " \n\t")),
        (4, f"a {make_passage(100, 135)} b"),
        (5, f"{make_passage(200, 240)} between {make_passage(200, 240)}"),
        # Every graph edge of document 6 also occurs in document 7 or 8, but no full window does.
        (6, make_passage(300, 340)),
        (7, f"{make_passage(300, 334)} {make_passage(400, 420)}"),
        (8, f"{make_passage(500, 520)} {make_passage(306, 340)}"),
        (9, "la " * 35),
        (10, "lo " * 36),
        (11, "tick tock " * 18 + "tick"),
    ]
    actual = assert_matches_brute_force(
        corpus.with_clashing_columns(corpus.make_df(spark, rows)), rows
    )
    deduped_texts = {row.doc_id: row.kept for row in actual}
    assert [deduped_texts[doc_id] for doc_id in (3, 4, 5, 10)] == [
        "",
        "a b",
        "between",
        "",
    ]
    assert (deduped_texts[1], deduped_texts[6]) == (
        make_passage(0, 34),
        make_passage(300, 340),
    )
    assert corpus.preserves_clashing_columns(actual)


def test_handles_graph_with_many_branches_and_cycles(spark, tiny_blocks):
    rng = random.Random(3)
    shared_text = corpus.generate_text(60, 3)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(80)]
    texts += [
        f"{corpus.generate_text(period, period)} " * rng.randrange(1, 9)
        for period in range(1, 14)
    ]
    texts += [
        " ".join(corpus.replace_random_words(shared_text, 3, seed).split()[seed:])
        for seed in range(12)
    ]
    rows = list(enumerate(texts))
    assert_matches_brute_force(corpus.make_df(spark, rows), rows, 9, k=6)


def test_compaction_merges_paths_across_sources_and_breaks_cycles(spark):
    path = [(1, 2, 10), (2, 3, 11), (3, 4, 50), (4, 5, 30)]
    fork = [(5, 6, 31), (5, 7, 70)]
    cycle = [(8, 9, 95), (9, 8, 90)]
    unitigs = defaultdict(dict)
    for edge in compact(
        corpus.make_df(
            spark, path + fork + cycle, "tail long, head long, coordinate long"
        )
    ).collect():
        unitigs[edge.unitig][edge.offset] = edge.coordinate
    assert unitigs == {
        10: {0: 10, 1: 11, 2: 50, 3: 30},
        31: {0: 31},
        70: {0: 70},
        90: {0: 90, 1: 95},
    }


def test_empty_input_returns_no_rows(spark):
    result = remove_repeated_passages(corpus.make_df(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "text", "n_words", "spans", "kept"],
        0,
    )
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(result, window=5)


def test_query_matches_brute_force_and_reference_sql(spark, site_dir):
    rows = corpus.read_table_rows(site_dir, "documents")
    results = plain.find_repeated_passages([row["text"] for row in rows], 35)
    expected = [
        (
            row["doc_id"],
            n_words,
            n_words - len(plain.words(deduped_text)),
            hashlib.sha256(deduped_text.encode()).hexdigest(),
        )
        for row, (n_words, _, deduped_text) in zip(rows, results, strict=True)
    ]
    assert sorted(
        map(tuple, queries.repeated_passages(spark, site_dir).collect())
    ) == sorted(expected)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{site_dir}/documents.parquet").create_view("documents")
        assert sorted(conn.sql(queries_sql.REPEATED_PASSAGES).fetchall()) == sorted(
            expected
        )
