"""Streaming aggregations over loads: delivery counts per day and section, and top terms per sliding window."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    to_date,
)
from pyspark.sql.streaming import StreamingQuery

from broadsheet.functions.scores import idf, round_score
from broadsheet.functions.tokens import terms
from broadsheet.operators.articles import filter_dated, filter_has_body
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.ranking import top_n_per_group
from broadsheet.operators.vocabulary import (
    MIN_DOC_FREQ,
    document_frequencies,
    is_article_total,
)
from broadsheet.options import DEFAULT_SIZES
from broadsheet.runtime import materialize
from broadsheet.sources.store import Store, list_month_partitions
from broadsheet.streaming.runner import deduplicate_stream, for_each_batch_idempotent

MAX_TIMELY_DELAY_DAYS = 7


def delay_days() -> Column:
    """Return the number of days from an article's publication to its delivery, negative if it arrived early."""
    return datediff(to_date("loaded_at"), "published_date")


class DeliveryCounts:
    """Persisted counts of on-time and late deliveries per publication date and section."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)

    def read(self, months: list[str] | None = None) -> DataFrame:
        schema = "published_date date, section string, n_on_time bigint, n_late bigint, max_delay_days int"
        return self.store.read("counts", months, if_absent=schema)

    def follow(
        self, loads: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        deliveries = filter_dated(loads).select(
            "row_id", "published_date", "section", delay_days().alias("delay")
        )
        return for_each_batch_idempotent(
            deduplicate_stream(deliveries, "row_id"),
            self.store,
            self._add,
            trigger_interval,
        )

    def _add(self, deliveries: DataFrame) -> None:
        months = list_month_partitions(deliveries, "published_date")
        is_late = col("delay") > MAX_TIMELY_DELAY_DAYS
        increments = deliveries.select(
            "published_date",
            "section",
            (~is_late).cast("int"),
            is_late.cast("int"),
            "delay",
        )
        counts = (
            self.read(months)
            .union(increments)
            .groupBy("published_date", "section")
            .agg(
                F.sum("n_on_time").alias("n_on_time"),
                F.sum("n_late").alias("n_late"),
                F.max("max_delay_days").alias("max_delay_days"),
            )
        )
        self.store.write_months("counts", counts, "published_date", months)


class TrendingTerms:
    """Persisted top terms for each sliding window of ``window_days`` days, computed from on-time deliveries.

    Terms are counted per day, and only the windows affected by a micro-batch are re-aggregated and re-ranked. Counts
    are weighted by IDF from the baseline articles supplied when the stream was first started.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stop_words: Collection[str],
        n_words: int = DEFAULT_SIZES.n_words,
        window_days: int = 7,
    ) -> None:
        self.store = Store(spark, path)
        self._stop_words = stop_words
        self._n_words = n_words
        self._window_days = window_days

    def read(self) -> DataFrame:
        schema = (
            "window_start date, word_rank int, term string, n_rows bigint, score double"
        )
        return self.store.read("windows", if_absent=schema)

    def follow(
        self, loads: DataFrame, articles: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if not self.store.has("baseline"):
            with self.store.change():
                self.store.write(
                    "baseline",
                    document_frequencies(
                        filter_has_body(filter_dated(articles)), terms(self._stop_words)
                    ),
                )
        on_time_df = loads.filter(delay_days() <= MAX_TIMELY_DELAY_DAYS).select(
            "row_id", "published_date", "body_text"
        )
        return for_each_batch_idempotent(
            deduplicate_stream(on_time_df, "row_id"),
            self.store,
            self._add,
            trigger_interval,
        )

    def _daily(self, months: list[str]) -> DataFrame:
        return self.store.read(
            "daily",
            months,
            if_absent="published_date date, term string, doc_freq bigint",
        )

    def _add(self, deliveries: DataFrame) -> None:
        batch_dates = materialize(deliveries.select("published_date").distinct())
        months = list_month_partitions(batch_dates, "published_date")
        increments = document_frequencies(
            deliveries, terms(self._stop_words), ["published_date"]
        ).filter(~is_article_total())
        grouped_counts = (
            self._daily(months)
            .unionByName(increments)
            .groupBy("published_date", "term")
        )
        self.store.write_months(
            "daily",
            grouped_counts.agg(F.sum("doc_freq").alias("doc_freq")),
            "published_date",
            months,
        )

        affected_windows = materialize(
            batch_dates.select(self._window_starts()).distinct()
        )
        unchanged_df = self.read().join(affected_windows, "window_start", "left_anti")
        self.store.write(
            "windows", unchanged_df.unionByName(self._ranked(affected_windows))
        )

    def _window_starts(self) -> Column:
        earliest_start = date_sub("published_date", self._window_days - 1)
        return explode(sequence(earliest_start, "published_date")).alias("window_start")

    def _ranked(self, windows: DataFrame) -> DataFrame:
        window_dates = explode(
            sequence("window_start", date_add("window_start", self._window_days - 1))
        )
        daily_counts = self._daily(
            list_month_partitions(windows.select(window_dates.alias("day")), "day")
        )
        # There is at most one window per calendar day, so the lookup side stays small.
        windowed_df = lookup_join(
            daily_counts.select("term", "doc_freq", self._window_starts()),
            windows,
            ["window_start"],
            small=True,
        )
        counts = windowed_df.groupBy("window_start", "term").agg(
            F.sum("doc_freq").alias("n_rows")
        )

        baseline = self.store.read("baseline")
        n_docs = coalesce(
            baseline.filter(is_article_total()).select("doc_freq").scalar(), lit(0)
        )
        score = col("n_rows") * idf(n_docs, coalesce("doc_freq", lit(0)))
        scored_df = (
            counts.filter(col("n_rows") >= MIN_DOC_FREQ)
            .join(baseline, "term", "left")
            .withColumn("score", score)
        )
        top_terms = top_n_per_group(
            scored_df,
            ["window_start"],
            [round_score("score").desc(), "term"],
            self._n_words,
            "word_rank",
        )
        return top_terms.select("window_start", "word_rank", "term", "n_rows", "score")
