"""Test report queries against hand-calculated results for six synthetic articles."""

from datetime import date, datetime
from math import log, sqrt

import pytest

from tests import odd_tables
from tests.helpers import QUERIES, assert_same_rows

APRIL_30 = date(2018, 4, 30)


def may(day: int) -> date:
    return date(2018, 5, day)


ARTICLES = [
    ("a1", APRIL_30, "calm sea", "News"),
    ("a2", APRIL_30, "quiet", "News"),
    ("b1", may(1), "storm warning the coast", "News"),
    ("b2", may(1), "storm warning storm warning coast", "Weather"),
    ("b3", may(4), "calm sea", "News"),
    ("b4", may(8), "storm warning", "Weather"),
]
# Topic 1 matches b1 and b2; topic 2 matches b3 and b4; topic 3 matches b1, b2 and b3.
TOPICS = [
    (1, may(1), may(4), ["Storm"], [1.0]),
    (2, may(4), may(8), ["calm", "warning"], [0.5, 0.5]),
    (3, may(1), may(4), ["coast", "sea"], [0.9, 0.1]),
]
FEED = [
    ("b1", "2018-05-01", "storm warning, the coast"),
    ("b2", "2018-05-01", "draft"),
    ("b2", "2018-05-02T10:00:00Z", "final"),
    ("n1", "2018-05-03", "new"),
    ("n2", "2018-05-03", None),
    (None, "2018-05-03", "?! "),
    ("n3", "2018-02-30", "never"),
    ("n4", "2019-01-01", "late"),
]
LOADS = [
    (1, 1, "b1", may(1), "storm warning the coast"),
    (2, 1, "b3", date(2018, 6, 1), "calm sea"),
    (3, 1, "n1", may(3), "second"),
    (4, 1, "n1", may(2), "first"),
    (4, 1, "n1", may(2), "first"),
    (5, 1, None, may(2), "keyless"),
    (6, 2, "n1", may(2), "first"),
]
# Squared inverse document frequency (IDF) for terms in three and two of the six articles, respectively.
IN_3, IN_2 = log(7 / 4) ** 2, log(7 / 3) ** 2

EXPECTED = {
    "load_change_report": [(1, 5, 1, 1, 1, 1, 1, 1), (2, 1, 0, 0, 0, 0, 1, 0)],
    "reconcile_feed_collection": [
        ("a1", "unsourced", 0, None, APRIL_30),
        ("a2", "unsourced", 0, None, APRIL_30),
        ("b1", "current", 1, may(1), may(1)),
        ("b2", "stale", 2, may(2), may(1)),
        ("b3", "unsourced", 0, None, may(4)),
        ("b4", "unsourced", 0, None, may(8)),
        ("n1", "missing", 1, may(3), None),
    ],
    "extract_audit": [
        ("News", "kept", 4, 0, 0, 0, 1),
        ("News", "no_body", 1, 0, 0, 0, 0),
        ("News", "cleaned_away", 1, 0, 1, 0, 2),
        ("News", "no_date", 1, 0, 0, 0, 0),
        ("News", "out_of_range", 1, 0, 0, 0, 0),
    ],
    "collection_calendar": [
        (APRIL_30, 2, 1, 2, 0),
        (may(1), 2, 2, 4, 0),
        (may(2), 0, 0, 4, 2),
        (may(3), 0, 0, 4, 2),
        (may(4), 1, 1, 5, 0),
        (may(5), 0, 0, 5, 3),
        (may(6), 0, 0, 5, 3),
        (may(7), 0, 0, 3, 3),
        (may(8), 1, 1, 2, 0),
    ],
    "rising_terms": [
        (may(1), 1, "storm", 3, 0, 2.4),
        (may(1), 2, "warning", 3, 0, 2.4),
        (may(1), 3, "coast", 2, 0, 1.8),
    ],
    "term_bursts": [
        (term, may(1), may(1), 2, 3.0) for term in ("coast", "storm", "warning")
    ],
    "monthly_key_phrases": [(may(1), 1, "storm warning", 4, 4 * log(7 / 4))],
    "phrase_search": [
        (1, 1, "b2", 2, 1, ARTICLES[3][2]),
        (1, 2, "b1", 1, 1, ARTICLES[2][2]),
    ],
    "story_chains": [("b1", "b1", 2, may(1), may(1)), ("b2", "b1", 2, may(1), may(1))],
    "expand_topic_words": [
        (1, 1, "coast", 2, 2 * log(1.5)),
        (1, 2, "warning", 2, 2 * log(1.5)),
    ],
    "topic_timeline": [
        (1, APRIL_30, 5, 2, 0.4, None, True),
        (1, may(7), 1, 1, 1.0, 0.4, False),
        (2, APRIL_30, 5, 4, 0.8, None, True),
        (2, may(7), 1, 1, 1.0, 0.8, False),
        (3, APRIL_30, 5, 4, 0.8, None, True),
        (3, may(7), 1, 0, 0.0, 0.8, False),
    ],
    "topic_section_mix": [
        (1, "News", 1, 0.5, 0.75),
        (1, "Weather", 1, 0.5, 1.5),
        (2, "News", 1, 0.5, 1.0),
        (2, "Weather", 1, 0.5, 1.0),
        (3, "News", 2, 2 / 3, 1.0),
        (3, "Weather", 1, 1 / 3, 1.0),
    ],
    "topic_overlap": [(1, 3, 2, 3, 2, 2 / 3), (2, 3, 2, 3, 1, 0.25)],
    "topic_successors": [
        (1, 2, 4 * IN_3 / sqrt((8 * IN_3 + 4 * IN_2) * (2 * IN_3 + 2 * IN_2))),
        (2, None, None),
        (
            3,
            2,
            (4 * IN_3 + 2 * IN_2) / sqrt((8 * IN_3 + 6 * IN_2) * (2 * IN_3 + 2 * IN_2)),
        ),
    ],
    "tracked_topic_mixtures": [
        ("b1", 1, 0.5),
        ("b1", 3, 0.5),
        ("b2", 1, 2 / 3),
        ("b2", 3, 1 / 3),
        ("b3", 2, 0.5),
        ("b3", 3, 0.5),
        ("b4", 2, 1.0),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    def to_start_of_day(day: date) -> datetime:
        return datetime(day.year, day.month, day.day)

    tables = {
        "articles": [
            (id_, to_start_of_day(day), "T", body, "u", section)
            for id_, day, body, section in ARTICLES
        ],
        "news_feed": [
            (1, "", body, id_, False, "", "", "", "News", "", day, "T", "u", "")
            for id_, day, body in FEED
        ],
        "article_loads": [
            (*ids, to_start_of_day(may(9)), id_, day, "T", body, "u", "News")
            for *ids, id_, day, body in LOADS
        ],
        "tracked_topics": TOPICS,
        "search_requests": [(1, "Storm  WARNING", None, None, 2)],
        "stop_words": [("the", "english")],
    }
    return odd_tables.write(tmp_path_factory.mktemp("example"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    result_df = QUERIES[name](spark, example_dir)
    assert_same_rows(
        result_df,
        [dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[name]],
    )
