"""Tests for the fingerprint counting (``census``) and anchor kernels, run block by block without Spark."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm.kernels import census, excerpts, walks, weighted_minhash
from broadsheet.llm.kernels.anchors import find_anchor_runs
from broadsheet.llm.kernels.arrays import from_binary
from tests.llm import plain

TEXTS = st.lists(
    st.lists(st.sampled_from("ab"), max_size=20).map(" ".join), min_size=1, max_size=6
)


def run_census(texts_by_block, fingerprint, finish):
    def filter_by_key(table, column, key):
        return table.filter(pc.equal(table[column], key))

    columns = ("text_id", "origin", "doc_id", "start")
    blocks = [
        pa.table(
            {"text": texts, "block": [block_id] * len(texts)}
            | dict.fromkeys(columns, np.arange(len(texts)))
        )
        for block_id, texts in enumerate(texts_by_block)
    ]
    partial_counts = pa.concat_tables(
        census.report(block, fingerprint, 3) for block in blocks
    )
    totals = pa.concat_tables(
        census.merge_partial_counts(filter_by_key(partial_counts, "bucket", bucket))
        for bucket in range(3)
    )
    return [
        census.finalize_block(
            block, filter_by_key(totals, "block", i), fingerprint, finish
        )
        for i, block in enumerate(blocks)
    ]


@given(st.lists(TEXTS, min_size=1, max_size=4))
@settings(deadline=None, database=None)
def test_computes_document_frequency_for_every_shingle(blocks):
    def get_shingles(text):
        return plain.windows(text.split(), min(3, len(text.split()))) if text else []

    doc_freq = Counter(
        shingle
        for texts in blocks
        for text in texts
        for shingle in set(get_shingles(text))
    )
    actual = run_census(
        blocks,
        partial(weighted_minhash.shingles, width=3),
        lambda *args: args[2].totals.tolist(),
    )
    assert actual == [
        [doc_freq[shingle] for text in texts for shingle in get_shingles(text)]
        for texts in blocks
    ]


@given(TEXTS, st.integers(1, 9))
@settings(deadline=None, database=None)
def test_runs_cover_every_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_width
):
    data, offsets = from_binary(pa.array(texts))
    runs = zip(*find_anchor_runs(data, offsets, 9, anchor_width), strict=True)
    windows = [
        (text_id, start, key)
        for key, text_id, run_start, run_end in runs
        for start in range(run_start, run_end)
    ]
    assert [window[:2] for window in windows] == [
        (text_id, start)
        for text_id in range(len(texts))
        for start in range(offsets[text_id], offsets[text_id + 1] - 8)
    ]
    window_anchors = {
        (data[start : start + 9].tobytes(), key) for _, start, key in windows
    }
    assert len(window_anchors) == len(dict(window_anchors))


@pytest.mark.parametrize("texts", [[""], [" ", "too short"]])
@pytest.mark.parametrize(
    ("fingerprint", "finish"),
    [
        (
            partial(excerpts.anchors, window=50, anchor=32, max_owners=2),
            partial(excerpts.shared_excerpts, window=50, max_owners=2),
        ),
        (
            partial(walks.anchors, window=35, k=28),
            partial(walks.walks, window=35, k=28),
        ),
        (
            partial(weighted_minhash.shingles, width=5),
            partial(
                weighted_minhash.sketch,
                n_texts=1,
                similarity=weighted_minhash.SimilarityConfig(),
            ),
        ),
    ],
)
def test_block_without_shared_fingerprints_returns_no_rows(texts, fingerprint, finish):
    assert [len(rows) for rows in run_census([texts], fingerprint, finish)] == [0]
