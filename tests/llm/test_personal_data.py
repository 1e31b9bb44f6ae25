"""Tests for PII detection. All names, numbers, addresses and credentials are synthetic."""

import hashlib
import random
from collections import Counter

import numpy as np

from broadsheet.llm import queries
from broadsheet.llm.personal_data import estimate_reliability, find_personal_data
from tests.llm import corpus, plain

INJECTED_PII = {
    "Dear Maria Quellen, welcome": [("name", "Maria Quellen")],
    "signed by Dr Xanthe Vorlop": [("name", "Xanthe Vorlop")],
    "please call (415) 555-0134 today": [("local_phone", "(415) 555-0134")],
    "ssn: 123-45-6789": [("id_number", "123-45-6789")],
    "she lives at 12 Quince Lane now": [("address", "12 Quince Lane")],
    'token = "9f8e7d6c5b4a39281706aabbccddeeff"': [
        ("secret", "9f8e7d6c5b4a39281706aabbccddeeff")
    ],
    "😀 ring +1 (415) 555-0134": [("phone", "+1 (415) 555-0134")],
    "version 10.0.0.1": [("ip", "10.0.0.1")],
    "flights to New York and Grand Hotel rooms": [],
    "order 000-12-3456 and part 123 456 7890": [],
    "invoice 4111111111111112": [],
}
EDGE_CASE_TEXTS = [
    "a@b.cd+e@f.gh a@b @c.d x@y..z é@a.b",
    "1.2.3.4.5.6.7.8 256.1.1.1 0000000000000255.1.1.1 99999999999999999999.1.1.1",
    "4111 1111-1111 1111, 4111  1111 1111 1111; 4111111111111111 7",
    "+12345678 +123456789 +1 (23) 456.789-0 ) +1234567890123456",
    "1" * 100_000,
    "a@" + "b." * 50_000,
    "😀 x@y.z " * 3000,
]


def test_expectation_maximisation_recovers_labeler_reliabilities():
    rng = np.random.default_rng(0)
    is_pii = np.random.default_rng(1).random(100_000) < 0.3
    p_incorrect, p_correct = np.array([[0.02, 0.1, 0.3], [0.9, 0.4, 0.6]])
    pii_vote_probs = np.stack(
        [p_incorrect, 1 - p_incorrect - p_correct, p_correct], axis=1
    )
    votes = np.stack(
        [rng.choice([-1, 0, 1], len(is_pii), p=p) for p in pii_vote_probs], axis=1
    )
    patterns, counts = np.unique(
        np.where(is_pii[:, None], votes, -votes), axis=0, return_counts=True
    )
    reliability, class_balance = estimate_reliability(patterns, counts, prior_spans=50)
    np.testing.assert_allclose(
        reliability,
        np.stack([pii_vote_probs[:, ::-1], pii_vote_probs], axis=1),
        atol=0.04,
    )
    np.testing.assert_allclose(class_balance, [0.7, 0.3], atol=0.03)


def test_keeps_all_valid_spans_and_adds_classifier_spans(spark):
    rng = random.Random(0)
    fragments = ["4111", "1111", "1", "25", ".", ".", " ", "-", "+", "@", "a", "é", "("]
    fuzz_texts = ["".join(rng.choices(fragments, k=300)) for _ in range(100)]
    rows = [
        *corpus.make_edge_case_rows(),
        *enumerate([*INJECTED_PII, *EDGE_CASE_TEXTS, *fuzz_texts]),
    ]
    docs = corpus.with_clashing_columns(corpus.make_df(spark, rows)).repartition(2)
    result = find_personal_data(docs.withColumn("spans", docs.text))
    actual = result.collect()
    assert (
        len(actual) == len(rows)
        and corpus.preserves_clashing_columns(actual)
        and not corpus.uses_python_udf(result)
    )
    for row in actual:
        assert [span[:3] for span in row.spans if span.is_valid] == plain.valid_spans(
            row.text
        )
    pii_by_text = {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in actual
    }
    assert {text: pii_by_text[text] for text in INJECTED_PII} == INJECTED_PII
    assert not any(pii_by_text[text] for _, text in corpus.make_edge_case_rows())


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(corpus.make_df(spark, [])).collect() == []


def test_query_counts_and_hashes_valid_spans(spark, site_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in corpus.read_table_rows(site_dir, "documents")
    }
    for row in queries.personal_data_spans(spark, site_dir).collect():
        text = texts.pop(row.doc_id)
        spans = plain.valid_spans(text)
        serialised, counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(kind for kind, _, _ in spans)
        assert list(row[1:5]) == [counts[kind] for kind in plain.CHECKED_PATTERNS]
        assert row.base_sha256 == hashlib.sha256(
            serialised.encode()
        ).hexdigest() and row.spans.startswith(serialised)
        assert "secret" in row.spans or "password=" not in text
        assert not row.spans or any(character.isdigit() for character in text)
    assert not texts
