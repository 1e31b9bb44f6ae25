"""Key phrase results are exact even though most bigrams are pruned before the shuffle. All texts are synthetic."""

import random
from collections import Counter
from itertools import pairwise
from math import floor, log

import pytest

from broadsheet.operators import term_reports
from broadsheet.operators.term_reports import key_phrases_by_month
from tests.helpers import make_articles, records, traffic


def brute_force_top_phrases(bodies: list[str | None], n_phrases: int) -> list[tuple]:
    """Return one month's top phrases by scoring every bigram that does not contain the stop word ``the``."""
    bigrams_per_doc = [
        [pair for pair in pairwise((body or "").lower().split()) if "the" not in pair]
        for body in bodies
    ]
    bigrams = [pair for doc_bigrams in bigrams_per_doc for pair in doc_bigrams]
    doc_freq = Counter(
        pair for doc_bigrams in bigrams_per_doc for pair in set(doc_bigrams)
    )
    first_counts = Counter(first for first, _ in bigrams)
    second_counts = Counter(second for _, second in bigrams)
    scored = [
        (
            " ".join(pair),
            n,
            n
            * log(n * len(bigrams) / (first_counts[pair[0]] * second_counts[pair[1]])),
        )
        for pair, n in Counter(bigrams).items()
        if doc_freq[pair] >= 2
    ]
    top_phrases = sorted(scored, key=lambda row: (-floor(row[2] * 1e6 + 0.5), row[0]))[
        :n_phrases
    ]
    return [
        (rank, phrase, n, pytest.approx(score))
        for rank, (phrase, n, score) in enumerate(top_phrases, start=1)
    ]


def assert_matches_brute_force(spark, rows: list[tuple], n_phrases: int) -> list[str]:
    phrases_df = key_phrases_by_month(make_articles(spark, rows), ["The"], n_phrases)
    actual = sorted(
        (str(row.pop("month_start")), *row.values()) for row in records(phrases_df)
    )
    bodies_by_month = {
        month: [body for _, day, body in rows if day == month]
        for _, month, _ in rows
        if month
    }
    assert actual == [
        (month, *row)
        for month in sorted(bodies_by_month)
        for row in brute_force_top_phrases(bodies_by_month[month], n_phrases)
    ]
    return [row[2] for row in actual]


def test_prunes_low_scoring_bigrams_before_shuffle(spark):
    words = [f"w{n}" for n in range(1000)]
    rng = random.Random(1)
    rows = [
        (
            str(n),
            "2018-05-01",
            "storm warning the " + " ".join(rng.choices(words, k=201)),
        )
        for n in range(200)
    ]
    with traffic(spark) as metrics:
        assert assert_matches_brute_force(spark, rows, 1) == ["storm warning"]
    assert metrics["shuffled_rows"] < 200 * 200 / 4


def test_phrase_outside_initial_candidates_can_exceed_threshold_or_win_tiebreak(
    spark, monkeypatch
):
    monkeypatch.setattr(term_reports, "TRIAL_WORDS_PER_PHRASE", 3)
    higher_score_rows = [
        (str(n), "2018-05-01", "x x y y z z x z y x the rare pair") for n in range(2)
    ]
    tied_score_rows = [(str(n), "2018-06-01", "b c the a z") for n in range(2, 4)]
    assert assert_matches_brute_force(
        spark, higher_score_rows + tied_score_rows, 1
    ) == ["rare pair", "a z"]


def test_handles_nulls_duplicate_ids_and_months_with_few_phrases(spark):
    rng = random.Random(2)
    bodies = [
        " ".join(rng.choices("abcdefgh", weights=range(1, 9), k=12)) for _ in range(30)
    ]
    rows = [
        (rng.choice([None, "a", "b"]), "2018-04-01", body)
        for body in [*bodies, None, "", " \t", "alone"]
    ]
    rows += [
        ("c", "2018-05-01", "echo Echo echo"),
        ("d", None, "no date"),
        ("e", "2018-06-01", None),
    ] * 2
    rows += [("f", "2018-07-01", "only here only here")]
    assert assert_matches_brute_force(spark, rows, 3)[3:] == ["echo echo"]
