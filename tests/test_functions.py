from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql.types import TimestampType

from broadsheet.functions.cleaning import (
    clean_body,
    clean_title,
    cut_body,
    survives_cleaning,
)
from broadsheet.functions.dates import exact_day, to_utc_date, written_day
from broadsheet.functions.scores import weight_text
from broadsheet.functions.tokens import (
    build_bigrams,
    filter_words,
    pieces,
    term_counts,
    terms,
    tokens,
)
from broadsheet.options import Period, TrendSizes
from broadsheet.runtime import tuned
from broadsheet.sources.stop_words import english_stop_words
from tests import brute_force
from tests.helpers import evaluate, make_articles, records
from tests.odd_tables import EDGE_CASE_TEXTS


@pytest.mark.parametrize(
    ("raw", "title", "body"),
    [
        (None, "N/A", None),
        ("?!", "", ""),
        ("It's a well-known café", "Its a wellknown caf", "Its a wellknown caf"),
        (" \nup - 5%\n ", " \nup  5\n ", "up  5"),
        ("a\tb\r\nc", "ab\nc", "ab\nc"),
    ],
)
def test_cleaning(spark, raw, title, body):
    assert evaluate(spark, clean_title, [raw]) == [title]
    assert evaluate(spark, clean_body, [raw]) == [body]
    assert bool(evaluate(spark, survives_cleaning, [raw])[0]) == bool(body)


def test_truncates_only_bodies_over_the_length_limit(spark):
    assert list(
        map(len, evaluate(spark, cut_body, ["x" * n for n in (32765, 32766, 32767)]))
    ) == [32765, 32766, 32766]


def test_prefix_and_exact_date_parsing(spark):
    texts = [
        "2018-05-01",
        "2018-05-01T23:10:00-05:00",
        "2018-05-01 x",
        "2018-05-01\n",
        "2018-02-30",
        "2018-5-1",
        None,
    ]
    assert evaluate(spark, written_day, texts) == [date(2018, 5, 1)] * 3 + [None] * 4
    assert evaluate(spark, exact_day, texts) == [date(2018, 5, 1)] + [None] * 6


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999999, timezone.utc)
        for year in (1969, 2018)
    ]
    with tuned(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = evaluate(
            spark,
            lambda value: to_utc_date(value, TimestampType()),
            timestamps,
            "timestamp",
        )
    assert dates == [date(1969, 12, 31), date(2018, 12, 31)]


def test_tokens_split_on_ascii_whitespace_only(spark):
    assert evaluate(spark, tokens, EDGE_CASE_TEXTS) == [
        None,
        *map(brute_force.tokens, EDGE_CASE_TEXTS[1:]),
    ]


def test_tokenization_and_stop_word_removal_match_mllib(spark):
    articles_df = make_articles(
        spark,
        [("a", None, "A  b\nC "), ("b", None, "\tThe cat don't dont"), ("c", None, "")],
    )
    tokenized_df = (
        Tokenizer(inputCol="body_text", outputCol="theirs")
        .transform(articles_df)
        .withColumn("ours", pieces())
    )
    remover = StopWordsRemover(inputCol="words", outputCol="theirs", locale="en_US")
    filtered_df = remover.transform(
        articles_df.withColumn("words", tokens())
    ).withColumn("ours", terms(english_stop_words()))
    assert all(
        row["ours"] == row["theirs"]
        for row in records(tokenized_df) + records(filtered_df)
    )


def test_filter_words_handles_edge_case_tokens(spark):
    allowed_words = {
        word for text in EDGE_CASE_TEXTS for word in brute_force.tokens(text)
    } - {"the"}
    filtered = evaluate(
        spark,
        lambda text: filter_words(tokens(text), allowed_words),
        EDGE_CASE_TEXTS[1:],
    )
    assert filtered == [
        [word for word in brute_force.tokens(text) if word != "the"]
        for text in EDGE_CASE_TEXTS[1:]
    ]


def test_term_counts(spark):
    counts_per_text = evaluate(
        spark, lambda text: term_counts(tokens(text)), EDGE_CASE_TEXTS
    )
    assert counts_per_text[0] is None
    for text, counts in zip(EDGE_CASE_TEXTS[1:], counts_per_text[1:], strict=True):
        assert [(entry["term"], entry["tf"]) for entry in counts] == sorted(
            Counter(brute_force.tokens(text)).items()
        )


def test_bigrams_do_not_span_stop_words(spark):
    bigrams = evaluate(
        spark,
        lambda text: build_bigrams(tokens(text), ["THE"]),
        ["a a a the b c", "a", ""],
    )
    assert bigrams == [["a a", "a a", "b c"], [], []]


def test_weight_formatting_rounds_half_away_from_zero(spark):
    formatted = evaluate(
        spark, weight_text, [0.03125, 0.00004, 0.00015, -0.00001, 1e10], "double"
    )
    assert formatted == ["0.0313", "0.0000", "0.0002", "-0.0000", "10000000000.0000"]


@pytest.mark.parametrize(
    "bound",
    [
        "",
        "2018-5-1",
        "20180501",
        "2018-02-30",
        "2018-05-01T00:00",
        "2018-05-01\n",
        None,
    ],
)
def test_rejects_invalid_period_bounds(bound):
    with pytest.raises(ValueError, match="is not"):
        Period.parse(bound, "2019-01-01")


@pytest.mark.parametrize("size", [0, -1, 2.0, True, None])
def test_rejects_invalid_trend_sizes(size):
    with pytest.raises(ValueError, match="n_words"):
        TrendSizes(n_words=size)
