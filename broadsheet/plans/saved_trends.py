"""Incrementally refresh persisted monthly trends as the collection changes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    bit_xor,
    col,
    concat,
    conv,
    lit,
    struct,
    substring,
)

from broadsheet.functions.keys import digest
from broadsheet.operators.articles import filter_dated, filter_has_body
from broadsheet.operators.index import IndexOpener
from broadsheet.options import DEFAULT_SIZES, TrendSizes
from broadsheet.plans.trends import TREND_COLUMNS, with_best_articles
from broadsheet.runtime import materialize
from broadsheet.sources.collection import Collection
from broadsheet.sources.store import Store, month_partition
from broadsheet.topics.corpus import Corpus
from broadsheet.topics.em import FitSpec
from broadsheet.topics.model import FittedTopics
from broadsheet.topics.reports import fit_each_group, build_topic_table


class SavedTrends:
    """Persisted monthly topics with their date ranges and top-ranked articles.

    Each month's topics are saved with a fingerprint of the ids and bodies they were trained on. A refresh refits
    only the months whose fingerprint changed, which also lets it resume an interrupted run. Article retrieval is
    then rerun for all topics, because any load changes the corpus statistics that every score depends on.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stop_words: Iterable[str],
        sizes: TrendSizes = DEFAULT_SIZES,
    ) -> None:
        self.store = Store(spark, path)
        self._stop_words = sorted(stop_words)
        self._sizes = sizes
        self._settings = hashlib.sha256(
            f"{sizes} {self._stop_words}".encode()
        ).hexdigest()[:16]

    def read(self) -> DataFrame:
        """Return the trends per ``month_start``. ``fitted_revision`` is the collection revision used for the fit."""
        return self.store.read("trends")

    def refresh(
        self, collection: Collection, open_index: IndexOpener | None = None
    ) -> list[str]:
        """Update the trends to the collection's current revision and return the months whose text changed.

        Pass ``open_index`` for an up-to-date stored index to avoid scanning the bodies of unchanged months.
        """
        source_state = {
            "source": f"{collection.identity} {self._settings}",
            "source_revision": collection.revision,
        }
        metadata = self.store.notes
        if source_state.items() <= metadata.items():
            return []
        is_same_source = metadata.get("source") == source_state["source"]
        changes = (
            collection.changes_since(metadata["source_revision"])
            if is_same_source
            else None
        )
        saved_hashes = metadata.get("fingerprints", {})
        current_hashes = self._fingerprints(collection.rows(changes and changes.months))
        candidates = changes.months if changes else {*saved_hashes, *current_hashes}
        stale_months = sorted(
            month
            for month in candidates
            if current_hashes.get(month) != saved_hashes.get(month)
        )

        unfitted_months = set(stale_months)
        if stale_months:
            corpus = Corpus.of(
                collection.rows(stale_months),
                self._stop_words,
                month_partition("published_date"),
            )
            for batch in fit_each_group(corpus, self._sizes.n_topics):
                self._save(
                    batch,
                    {spec.group: current_hashes[spec.group] for spec in batch},
                    collection.revision,
                )
                unfitted_months -= {spec.group for spec in batch}
        if unfitted_months or not self.store.has("topics"):
            self._save(
                {},
                {month: current_hashes.get(month) for month in unfitted_months},
                collection.revision,
            )

        topics = materialize(
            self.store.read("topics").withColumn(
                "topic_id", struct("start_date", "topic")
            )
        )
        trends = with_best_articles(
            topics, collection.rows(), self._sizes.n_articles, open_index
        )
        with self.store.change(**source_state):
            month = col("start_date").alias("month_start")
            self.store.write(
                "trends", trends.select(month, *TREND_COLUMNS, "fitted_revision")
            )
        return stale_months

    def _fingerprints(self, articles: DataFrame) -> dict[str, str]:
        """Return a 120-bit, order-independent hash of each month's ids and bodies, prefixed with the settings hash."""
        month = month_partition("published_date").alias("month")
        row_hash = digest("id", "body_text").alias("digest")
        xor_aggs = [
            bit_xor(conv(substring("digest", start, 15), 16, 10).cast("bigint"))
            for start in (1, 16)
        ]
        monthly_hashes = (
            filter_has_body(filter_dated(articles))
            .select(month, row_hash)
            .groupBy("month")
            .agg(*xor_aggs)
        )
        return {
            month: f"{self._settings} {high:x} {low:x}"
            for month, high, low in monthly_hashes.collect()
        }

    def _save(
        self,
        models: Mapping[FitSpec, FittedTopics],
        fingerprints: dict[str, str | None],
        revision: int,
    ) -> None:
        """Overwrite the topics for the months in ``fingerprints``, clearing any month that has no model."""
        start = concat("group", lit("-01")).cast("date")
        period_columns = [
            start.alias("start_date"),
            add_months(start, 1).alias("end_date"),
        ]
        topics = build_topic_table(
            self.store.spark, models, self._sizes.n_words
        ).select(
            *period_columns,
            "topic",
            "words",
            "weights",
            "n_fitted",
            lit(revision).alias("fitted_revision"),
        )
        # Topics match no single revision mid-refresh. Clear the source so that a restart compares every month.
        with self.store.change(
            source=None,
            fingerprints=self.store.notes.get("fingerprints", {}) | fingerprints,
        ):
            self.store.write_months("topics", topics, "start_date", fingerprints)
