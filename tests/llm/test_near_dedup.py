from collections import Counter

import numpy as np
import pytest

from broadsheet.llm import queries
from broadsheet.llm.kernels.arrays import mix64
from broadsheet.llm.kernels.weighted_minhash import compute_weighted_minhash
from broadsheet.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from tests.llm import corpus, plain


def expected_classes(rows):
    clusters = plain.near_duplicate_classes([text for _, text in rows])
    members = [
        [other_id for other_id, other in rows if (other or "") in clusters[text or ""]]
        for _, text in rows
    ]
    return Counter(
        (
            doc_id,
            min((other for other in ids if other is not None), default=None),
            len(ids),
        )
        for (doc_id, _), ids in zip(rows, members, strict=True)
    )


@pytest.mark.parametrize("n_keys", [3, 700])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(n_keys):
    keys = mix64(np.arange(n_keys))
    seeds = mix64(np.arange(4000) + 10**6)
    weights_a, weights_b = (
        np.random.default_rng(0).uniform(0.1, 6, (2, n_keys)).astype(np.float32)
    )
    collision_rate = np.mean(
        compute_weighted_minhash(keys, weights_a, seeds)
        == compute_weighted_minhash(keys[::-1], weights_b[::-1], seeds)
    )
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.025,
    )


def test_finds_all_matches_in_skewed_buckets(spark, tiny_blocks):
    """Most variants are too dissimilar to match each other or a bucket representative, but some form pairs or a chain."""
    original = corpus.generate_text(200, 0)
    texts = [corpus.replace_random_words(original, 3, seed) for seed in range(40)]
    texts += [
        corpus.replace_random_words(text, 1, 100 + seed)
        for seed, text in enumerate(texts[:10])
    ]
    for seed in range(200, 215):
        texts.append(corpus.replace_random_words(texts[-1], 2, seed))
    rows = list(
        enumerate(
            [
                *texts,
                *texts[:5],
                *(corpus.generate_text(50, seed) for seed in range(1, 30)),
            ]
        )
    )
    expected = expected_classes(rows)
    assert {1, 2, 3} < {size for _, _, size in expected}
    assert (
        Counter(
            map(
                tuple,
                find_near_duplicate_clusters(corpus.make_df(spark, rows)).collect(),
            )
        )
        == expected
    )


def test_keeps_one_row_per_cluster(spark):
    boilerplate = corpus.generate_text(200, 1)
    long_text = corpus.generate_text(30_000, 910)
    rows = [
        *corpus.make_edge_case_rows(),
        (1, corpus.replace_random_words(long_text, 20, 1)),
        (2, long_text[:20_000] + corpus.generate_text(20_000, 2)),
        (3, "One"),
        (4, corpus.generate_text(80, 907).upper()),
        # Unweighted Jaccard similarity would match these at 0.83, but they only share common boilerplate.
        *(
            (doc_id, f"{boilerplate} {corpus.generate_text(20, doc_id)}")
            for doc_id in range(10, 40)
        ),
    ]
    docs = corpus.with_clashing_columns(corpus.make_df(spark, rows))
    result = drop_near_duplicates(docs)
    deduplicated = result.collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [1, 2, 3, 4, *range(10, 40), 900, 902, 904, 905, 905, None, -909, 911]
    )
    assert {(row.doc_id, row.text) for row in deduplicated} <= set(rows)
    assert result.columns == docs.columns and corpus.preserves_clashing_columns(
        deduplicated
    )


def test_empty_input_returns_no_rows(spark):
    result = find_near_duplicate_clusters(corpus.make_df(spark, []))
    assert (result.columns, result.count()) == (["doc_id", "class_id", "class_size"], 0)


def test_query_matches_brute_force(spark, site_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in corpus.read_table_rows(site_dir, "documents")
    ]
    actual = queries.near_duplicates(spark, site_dir).collect()
    assert Counter(row[:3] for row in actual) == expected_classes(rows)
    assert all(row.is_duplicate == (row.doc_id != row.class_id) for row in actual)
