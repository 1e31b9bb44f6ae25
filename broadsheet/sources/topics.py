"""Read and write named collections of topics with date ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.keys import generate_surrogate_key
from broadsheet.schemas import TOPIC_CONTENT_COLUMNS, require_columns
from broadsheet.sources.store import Store


def write_topics(topics: DataFrame, path: str) -> None:
    """Overwrite the collection with ``topics``, assigning each a surrogate key derived from its content.

    Topics are deduplicated by content, keeping the lowest ``topic_id``.
    """
    require_columns(topics, ("topic_id", *TOPIC_CONTENT_COLUMNS))
    deduplicated_df = topics.groupBy(*TOPIC_CONTENT_COLUMNS).agg(
        F.min("topic_id").alias("topic_id")
    )
    surrogate_key = generate_surrogate_key(*TOPIC_CONTENT_COLUMNS).alias("topic_key")
    store = Store(topics.sparkSession, path)
    with store.change():
        store.clear()
        store.write(
            "topics",
            deduplicated_df.select("topic_id", surrogate_key, *TOPIC_CONTENT_COLUMNS),
        )


def read_topics(spark: SparkSession, path: str) -> DataFrame:
    return Store(spark, path).read("topics")
