import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm import queries
from broadsheet.llm.kernels.arrays import sizes_to_bounds
from broadsheet.llm.kernels.suffix_array import build_suffix_arrays
from broadsheet.llm.suffix_dedup import remove_earlier_substrings
from tests.llm import corpus, plain

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=50).map(bytes)


def assert_matches_brute_force(docs, rows, width=50, **options):
    actual = remove_earlier_substrings(docs, width, **options).collect()
    expected = zip(rows, plain.find_duplicate_substrings(rows, width), strict=True)
    assert Counter(
        (row.doc_id, row.text, *map(tuple, row.spans), bytes(row.kept))
        for row in actual
    ) == Counter(
        (*row, *spans, deduped_bytes) for row, (spans, deduped_bytes) in expected
    )
    return actual


@given(
    st.lists(
        SMALL_ALPHABET_BYTES
        | st.binary(max_size=30)
        | SMALL_ALPHABET_BYTES.map(lambda text: text[:5] * 9),
        max_size=8,
    )
)
@settings(deadline=None, database=None)
def test_lyndon_grouping_sorts_suffixes_of_each_text(texts):
    bounds = sizes_to_bounds(np.array([len(text) for text in texts], dtype=int))
    expected = [
        offset + start
        for text, offset in zip(texts, bounds[:-1], strict=True)
        for _, start in sorted((text[start:], start) for start in range(len(text)))
    ]
    assert (
        build_suffix_arrays(
            np.frombuffer(b"".join(texts), dtype=np.uint8), bounds
        ).tolist()
        == expected
    )


def test_handles_edge_case_rows_and_exact_boundaries(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=200))
    rows = [
        *corpus.make_edge_case_rows(),
        (1, passage),
        (2, f"<{passage[:49]}>"),
        (3, f"[{passage[60:110]}]"),
        (4, passage[150:] + passage[:50]),
        (5, corpus.generate_text(30, 5) * 3),
        (6, "é" * 25),
        (7, "©" + "é" * 24 + "è" + "x" * 60),
        (8, "é" * 26),
        (9, "©" + "é" * 25),
        (
            10,
            "".join(
                f"{n} connection closed by the remote peer at port {n % 97}\n"
                for n in range(0, 3000, 3)
            ),
        ),
        (
            11,
            "".join(
                f"{n} connection closed by the remote peer at port {n % 89}\n"
                for n in range(0, 3000, 7)
            ),
        ),
    ]
    actual = assert_matches_brute_force(
        corpus.with_clashing_columns(corpus.make_df(spark, rows)), rows
    )
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in actual}
    assert [spans[doc_id] for doc_id in (1, 2, 3, 4, 5, 904)] == [
        [],
        [],
        [(1, 51)],
        [(0, 100)],
        [],
        [],
    ]
    assert corpus.preserves_clashing_columns(actual)


def test_finds_all_matches_with_skewed_anchors(spark, tiny_blocks):
    rng = random.Random(2)
    boilerplate = "all rights reserved"
    texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(300)]
    rows = [
        (rng.randrange(500), f"{a}{boilerplate[: rng.randrange(30)]}{b}")
        for a, b in plain.windows(texts, 2)
    ]
    assert_matches_brute_force(
        corpus.make_df(spark, rows), rows, 13, anchor_bytes=9, max_owners=4
    )


def test_empty_input_returns_no_rows(spark):
    result = remove_earlier_substrings(corpus.make_df(spark, []))
    assert (result.columns, result.count()) == (["doc_id", "text", "spans", "kept"], 0)
    with pytest.raises(ValueError, match="min_bytes"):
        remove_earlier_substrings(result, 1)


def test_query_matches_brute_force(spark, site_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in corpus.read_table_rows(site_dir, "documents")
    ]
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, deduped_bytes) in zip(
            rows, plain.find_duplicate_substrings(rows, 50), strict=True
        )
    ]
    assert sorted(
        map(tuple, queries.earlier_substrings(spark, site_dir).collect())
    ) == sorted(expected)
