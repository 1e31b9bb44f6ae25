"""Incrementally update a saved topic model from a stream of loads."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from broadsheet.options import DEFAULT_SIZES, TrendSizes
from broadsheet.sources.store import Store
from broadsheet.streaming.runner import deduplicate_stream, for_each_batch_idempotent
from broadsheet.topics.em import FitSpec, fit_topics
from broadsheet.topics.model import TopicModel
from broadsheet.topics.online import update_online
from broadsheet.topics.reports import build_topic_table, explode_topic_words


class LiveTopicModel:
    """A saved model that trains once on each distinct delivery and publishes its topics after each micro-batch.

    Topic IDs stay stable as their words change. Unlike the other streaming results, the exact weights depend
    on batch boundaries. A ``retention`` below 1 decays the contribution of earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sizes: TrendSizes = DEFAULT_SIZES,
        retention: float = 1.0,
    ) -> None:
        self.store = Store(spark, path)
        self._sizes, self._retention = sizes, retention

    def model(self) -> TopicModel:
        return TopicModel.load(self.store)

    def topics(self) -> DataFrame:
        """Return each current topic's top words by weight and the number of articles the model was trained on."""
        return self.store.read("topics")

    def follow(
        self,
        loads: DataFrame,
        articles: DataFrame,
        stop_words: Collection[str],
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Stream updates to the saved model. If none exists, first fit one on ``articles``, freezing the vocabulary."""
        if not self.store.has("model"):
            with self.store.change():
                self._write(fit_topics(articles, stop_words, self._sizes.n_topics))
        deliveries = deduplicate_stream(loads.select("row_id", "body_text"), "row_id")
        return for_each_batch_idempotent(
            deliveries, self.store, self._learn, trigger_interval
        )

    def _learn(self, deliveries: DataFrame) -> None:
        self._write(update_online(self.model(), deliveries, self._retention))

    def _write(self, model: TopicModel) -> None:
        model.save(self.store)
        topic_words = explode_topic_words(
            build_topic_table(
                self.store.spark,
                {FitSpec(n_topics=model.n_topics): model},
                self._sizes.n_words,
            )
        )
        self.store.write(
            "topics",
            topic_words.select("topic", "word_rank", "word", "weight", "n_fitted"),
        )
