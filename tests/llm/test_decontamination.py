import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from broadsheet.llm import decontamination, queries
from broadsheet.llm.decontamination import decontaminate, find_leaks, randomised_svd
from broadsheet.llm.kernels import latent
from broadsheet.llm.kernels.leaks import common_subsequence_length
from broadsheet.llm.kernels.tokens import terms
from tests.llm import corpus, plain

ITEMS = [
    (number, corpus.generate_text(12 + number % 60, 5000 + number))
    for number in range(300)
]
ITEM_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 4), max_size=90)


@given(SEQUENCES, SEQUENCES)
@settings(deadline=None, database=None)
def test_bit_parallel_lcs_length_matches_reference(first, second):
    assert common_subsequence_length(first, second) == plain.common_subsequence_length(
        first, second
    )


def test_terms_ignore_case_and_punctuation_and_hash_long_words_in_full():
    hashes = terms(
        pa.array(["¿ÉTÉ… “Été”—été!", "x" * 40 + "a " + "x" * 40 + "b"])
    ).hashes.tolist()
    assert [hashes.index(value) for value in hashes] == [0, 0, 0, 3, 4]


def test_randomised_svd_finds_leading_singular_vectors(spark):
    rng = np.random.default_rng(0)
    rows = (
        1 + 20 * rng.integers(0, 5, (330, 1)) + rng.integers(0, 20, (330, 32))
    ).astype(np.int32)
    idf = np.append(0, rng.uniform(1, 5, 100)).astype(np.float32)
    dense = np.array([np.bincount(row, minlength=101) * idf for row in rows])
    scales = np.sqrt(np.repeat([1 / 300, decontamination.ITEM_WEIGHT / 30], [300, 30]))
    _, exact_values, exact_vectors = np.linalg.svd(
        dense * (scales / np.linalg.norm(dense, axis=1))[:, None]
    )
    sample = corpus.make_df(
        spark, [(row.tobytes(),) for row in rows[:300]], "passage binary"
    )
    values, vectors = randomised_svd(sample, rows[300:], idf, rank=5)
    np.testing.assert_allclose(values, exact_values[:5], rtol=1e-3)
    np.testing.assert_allclose(
        np.linalg.norm(exact_vectors[:5] @ vectors, axis=1), 1, atol=1e-3
    )


def test_svd_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    passage_counts = []

    def svd_spy(passages, *args):
        passage_counts.append(passages.count())
        return randomised_svd(passages, *args)

    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    # Synthetic texts with 100 passages each. All passages are distinct.
    words = [f"w{number}" for number in range(40)]
    rng = random.Random(0)
    texts = [" ".join(rng.choices(words, k=101 * latent.STRIDE)) for _ in range(1200)]
    find_leaks(
        corpus.make_df(spark, enumerate(texts)),
        corpus.make_df(spark, [(1, " ".join(words))], ITEM_SCHEMA),
    )
    assert passage_counts == [120_000]


@pytest.mark.parametrize("n_dense", [1, 40, latent.DENSE_TERMS])
def test_gram_bands_product_matches_exact_product(monkeypatch, n_dense):
    monkeypatch.setattr(latent, "SPARSE_CELLS", 5000)
    rng = np.random.default_rng(0)
    rows = (
        rng.integers(0, 150, (400, 32)) * (rng.random((400, 32)) < rng.random((400, 1)))
    ).astype(np.int32)
    idf = np.append(0, rng.uniform(1, 5, 149)).astype(np.float32)
    basis = rng.random((150, 4), np.float32)
    bands = latent.gram_bands(
        [pa.record_batch({"passage": [row.tobytes() for row in rows]})], idf, n_dense
    )
    [batch] = latent.partial_product(bands, SimpleNamespace(value=basis))
    product = np.frombuffer(batch["product"][0].as_py(), np.float32).reshape(
        basis.shape
    )
    np.testing.assert_allclose(
        product, latent.gram_product(rows, idf, basis), rtol=1e-4
    )


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 40_000])
def test_recall_against_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    texts = [corpus.generate_text(150, seed) for seed in range(600)]
    for item_id, item in ITEMS:
        perturbed = corpus.replace_random_words(
            item, len(item.split()) * (item_id % 3) // 10, item_id
        )
        texts.append(
            f"{corpus.generate_text(item_id % 50, 7000 + item_id)} {perturbed.upper()}. {corpus.generate_text(30, 8000 + item_id)}"
        )
    tokenised_items = [(item_id, item.split()) for item_id, item in ITEMS]
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(map(plain.terms, texts))
        for item_id, item in tokenised_items
        if len(set(item).intersection(words)) >= 0.5 * len(set(item))
        and any(
            common_subsequence_length(item, words[start : start + 2 * len(item)])
            >= 0.8 * len(item)
            for start in range(len(words))
        )
    }
    docs = corpus.make_df(spark, enumerate(texts))
    benchmark = corpus.make_df(spark, ITEMS, ITEM_SCHEMA)
    rows = find_leaks(docs, benchmark, max_fit_passages=2000).collect()
    actual = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    assert len(expected) == len(ITEMS) and actual <= expected
    assert len(actual) >= 0.95 * len(expected)


@pytest.mark.parametrize(("blocks_per_wave", "n_passes"), [(4, 3), (2, 5)])
def test_blocks_in_same_wave_share_corpus_scans(
    spark, monkeypatch, blocks_per_wave, n_passes
):
    items = ITEMS[:40]
    monkeypatch.setattr(
        decontamination,
        "BLOCK_BYTES",
        sum(len(text.encode()) for _, text in items) // 4 + 1,
    )
    monkeypatch.setattr(decontamination, "BLOCKS_PER_WAVE", blocks_per_wave)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    docs = corpus.make_df(spark, items)
    result = find_leaks(
        docs.mapInArrow(count_rows, docs.schema),
        corpus.make_df(spark, items, ITEM_SCHEMA),
    )
    assert dict(result.select("doc_id", col("leaks.item_id")).collect()) == {
        item_id: [item_id] for item_id, _ in items
    }
    assert n_rows_read.value == n_passes * len(items)


def test_detects_embedded_short_items_without_false_positives(spark):
    # Synthetic text in which the long items contain nearly every word surrounding the short items.
    short_items = [
        (1000 + number, corpus.generate_text(8 + number % 5, 9000 + number))
        for number in range(100)
    ]
    contaminated_rows = [
        (
            item_id,
            f"{corpus.generate_text(40, item_id)} {item} {corpus.generate_text(40, 2 * item_id)}",
        )
        for item_id, item in short_items
    ]
    clean_rows = [(seed, corpus.generate_text(150, seed)) for seed in range(600)]
    trivial_items = [
        (2000, corpus.VOCABULARY[0]),
        (2001, " ".join(clean_rows[0][1].split()[70:73])),
    ]
    benchmark = corpus.make_df(spark, ITEMS + short_items + trivial_items, ITEM_SCHEMA)
    rows = find_leaks(
        corpus.make_df(spark, clean_rows + contaminated_rows), benchmark
    ).collect()
    actual = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    assert actual == {(item_id, item_id) for item_id, _ in short_items}


def test_flags_paraphrase_only_when_answer_is_present(spark):
    # A synthetic benchmark item.
    question = "Which river flows through the old harbour town before it reaches the northern sea"
    paraphrase = "So which stream runs through the ancient harbour town until it meets the northern sea?"
    rows = [
        (1, f"{paraphrase} It is the Varn."),
        (2, f"{paraphrase} Nobody knows."),
        (3, "The Varn is a river."),
    ]
    rows += [
        (4, question),
        *((doc_id, corpus.generate_text(50, doc_id)) for doc_id in range(5, 30)),
    ]
    benchmark = corpus.make_df(
        spark, [(7, question, "the Varn")], f"{ITEM_SCHEMA}, answer string"
    )
    actual = find_leaks(corpus.make_df(spark, rows), benchmark).collect()
    assert [
        (row.doc_id, leak.overlap, leak.has_answer)
        for row in actual
        for leak in row.leaks
    ] == [
        (1, 9 / 14, True),
        (4, 1.0, False),
    ]


def detect_embedded_leaks(spark, excerpts, items):
    rows = [
        (
            n,
            f"{corpus.generate_text(20 + n % 16, n)} {excerpt} {corpus.generate_text(30, 2 * n)}",
        )
        for n, excerpt in excerpts
    ]
    result = find_leaks(
        corpus.make_df(spark, rows), corpus.make_df(spark, ITEMS + items, ITEM_SCHEMA)
    ).collect()
    return {(row.doc_id, leak.item_id) for row in result for leak in row.leaks}


def test_flags_copied_question_without_implicit_answer_suffix(spark):
    # Synthetic items. Insert a filler after every tenth word of the question to prevent long exact matches.
    items = [
        (1000 + size, corpus.generate_text(size, 9000 + size)) for size in range(12, 60)
    ]
    questions = [(n, item.split()[: 3 * len(item.split()) // 4]) for n, item in items]
    perturbed = [
        (n, " ".join(word + " um" * (i % 10 == 9) for i, word in enumerate(words)))
        for n, words in questions
    ]
    assert detect_embedded_leaks(spark, perturbed, items) == {(n, n) for n, _ in items}


def test_flags_long_exact_match_regardless_of_overlap_ratio(spark):
    # Synthetic items. Quotes are 13 words long for odd IDs and 12 words long for even IDs.
    items = [(n, corpus.generate_text(200, 9000 + n)) for n in range(1000, 1040)]
    quotes = [
        (n, " ".join(["quote", *item.split()[n - 950 : n - 938 + n % 2], "unquote"]))
        for n, item in items
    ]
    assert detect_embedded_leaks(spark, quotes, items) == {
        (n, n) for n, _ in items if n % 2
    }


def test_handles_edge_case_rows_and_items(spark):
    words = corpus.generate_text(30_000, 1).split()
    words.insert(random.Random(0).randrange(29_000, 30_000), ITEMS[20][1])
    clean_rows = corpus.make_edge_case_rows()
    docs = corpus.with_clashing_columns(
        corpus.make_df(
            spark, [*clean_rows, (None, ITEMS[0][1]), (904, " ".join(words))]
        )
    )
    items = [
        *ITEMS[1:30],
        ITEMS[20],
        (None, ITEMS[0][1]),
        (400, None),
        (401, ""),
        (402, "?!"),
    ]
    actual = decontaminate(
        docs.withColumn("leaks", docs.text), corpus.make_df(spark, items, ITEM_SCHEMA)
    ).collect()
    assert [
        (row.doc_id, row.leaks) for row in actual
    ] == clean_rows and corpus.preserves_clashing_columns(actual)


@pytest.mark.parametrize(
    ("rows", "items"), [([], ITEMS[:3]), (ITEMS[:3], []), (ITEMS[:3], [(1, "...")])]
)
def test_empty_input_has_no_leaks(spark, rows, items):
    result = find_leaks(
        corpus.make_df(spark, rows), corpus.make_df(spark, items, ITEM_SCHEMA)
    )
    assert [row.leaks for row in result.collect()] == [[]] * len(rows)


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, site_dir):
    def normalise_and_pad(row):
        return f" {' '.join(plain.terms(row['text']))} "

    items = [
        normalise_and_pad(row) for row in corpus.read_table_rows(site_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalise_and_pad(row)
        for row in corpus.read_table_rows(site_dir, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in queries.benchmark_leaks(spark, site_dir).collect()
    } == expected
