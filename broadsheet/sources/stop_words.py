"""Load stop word lists from Spark's English defaults or from a table."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

# Stop words are embedded in the query plan as literals, so a larger table is treated as an error.
MAX_STOP_WORDS = 100_000


def english_stop_words() -> frozenset[str]:
    """Return Spark's 181 default English stop words. Requires an active SparkSession."""
    return frozenset(StopWordsRemover.loadDefaultStopWords("english"))


def read_stop_lists(stop_words_df: DataFrame) -> dict[str, set[str]]:
    """Collect the ``word`` column into one set of lowercase words per ``list_name``."""
    rows = stop_words_df.select("list_name", "word").limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"a stop-word table may have at most {MAX_STOP_WORDS} rows")
    stop_lists: dict[str, set[str]] = {}
    for list_name, word in rows:
        stop_lists.setdefault(list_name, set()).add(word.lower())
    return stop_lists
