"""Tests for queries whose topic model is too large to collect to the driver after every iteration."""

from datetime import datetime

import numpy as np
import pytest

from tests import odd_tables
from tests.helpers import QUERIES, records, traffic

N_TERMS = 25_000
MODEL_BYTES = 8 * 5 * N_TERMS

SINGLE_FIT_QUERIES = [
    "fit_topic_model",
    "find_trends",
    "repeatable_topic_fit",
    "article_topic_mixtures",
    "discover_topics",
    "stream_topic_model",
    "infer_loaded_topics",
    "topic_prevalence",
    "feed_to_trends",
]
# Number of model-sized matrices each query must collect: one for inference and one for a model update.
MATRICES_NEEDED = {
    "fit_topic_model": 0,
    "find_trends": 0,
    "section_topics": 0,
    "stream_topic_model": 2,
    "monthly_topics": 0,
    "repeatable_topic_fit": 0,
    "article_topic_mixtures": 1,
    "discover_topics": 0,
    "infer_loaded_topics": 1,
    "topic_prevalence": 1,
    "feed_to_trends": 0,
    "empty_token_effect": 0,
}


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory) -> str:
    """Write 40 synthetic articles each for May and November, as both a collection and a feed."""
    term_ids = np.random.default_rng(0).integers(0, N_TERMS, (80, 3000))
    bodies = [
        " ".join(f"w{term_id}" for term_id in doc_term_ids) for doc_term_ids in term_ids
    ]
    rows = [
        (str(n), datetime(2018, 11 if n % 2 else 5, 2), body)
        for n, body in enumerate(bodies)
    ]
    tables = {
        "articles": [(id_, day, "t", body, "u", "s") for id_, day, body in rows],
        "news_feed": [
            odd_tables.make_feed_row(id_, f"{day:%Y-%m-%d}", "t", body, "s")
            for id_, day, body in rows
        ],
        "article_loads": [
            (int(id_), 1, day, id_, day.date(), "t", body, "u", "s")
            for id_, day, body in rows[:2]
        ],
    }
    return odd_tables.write(tmp_path_factory.mktemp("wordy"), tables)


@pytest.mark.parametrize("name", SINGLE_FIT_QUERIES)
def test_collected_bytes_stay_within_a_small_multiple_of_model_size(
    spark, wordy_dir, name
):
    with traffic(spark) as metrics:
        result_df = QUERIES[name](spark, wordy_dir)
    assert records(result_df)
    assert metrics["fetched"] < 4 * MODEL_BYTES


@pytest.mark.parametrize(("name", "n_matrices"), MATRICES_NEEDED.items())
def test_query_collects_model_only_for_inference_or_update(
    spark, wordy_dir, name, n_matrices
):
    with traffic(spark) as metrics:
        result_df = QUERIES[name](spark, wordy_dir)
    assert records(result_df)
    assert metrics["fetched"] < (n_matrices + 1) * MODEL_BYTES
