"""Find the main topics of a period and the most relevant articles for each topic."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    col,
    concat_ws,
    date_sub,
    lit,
    struct,
    transform,
)

from broadsheet.functions.dates import month_start
from broadsheet.functions.scores import weight_text
from broadsheet.operators.index import IndexOpener
from broadsheet.operators.joins import join_day_ranges
from broadsheet.operators.requests import resolve_requests
from broadsheet.operators.retrieval import related_articles
from broadsheet.operators.vocabulary import MAX_TERMS
from broadsheet.options import DEFAULT_SIZES, TREND_PERIOD, Period, TrendSizes
from broadsheet.plans.views import StoredIndex
from broadsheet.runtime import materialize, repartition_small_scan
from broadsheet.schemas import DISPLAY_COLUMNS
from broadsheet.sources.collection import read_collection
from broadsheet.sources.stop_words import english_stop_words
from broadsheet.sources.store import Store
from broadsheet.sources.topics import write_topics
from broadsheet.topics.corpus import Corpus, build_monthly_corpus
from broadsheet.topics.em import DEFAULT_SEED, FitSpec, fit_in_batches, fit_topics
from broadsheet.topics.online import fit_online
from broadsheet.topics.reports import (
    fit_each_group,
    build_topic_table,
    build_topic_table_from_batches,
)

logger = logging.getLogger(__name__)

FIT_METHODS = {"em": fit_topics, "online": fit_online}

TREND_COLUMNS = (
    "topic",
    "keywords",
    "weights",
    "n_fitted",
    "hit_rank",
    "id",
    "score",
    *DISPLAY_COLUMNS,
)


@dataclass(frozen=True)
class Report:
    """A job's output ``rows``, the number of training articles, and the training time."""

    rows: DataFrame
    n_fitted: int
    training_seconds: float


def discover_topics(
    spark: SparkSession,
    collection: str,
    start: str | date = TREND_PERIOD.start,
    end: str | date = TREND_PERIOD.end,
    n_topics: int = DEFAULT_SIZES.n_topics,
    n_words: int = DEFAULT_SIZES.n_words,
    *,
    stop_words: Collection[str] | None = None,
    method: str = "em",
    seed: int = DEFAULT_SEED,
    max_terms: int | None = MAX_TERMS,
    keep_empty: bool = False,
    save_to: str | None = None,
) -> Report:
    """Fit a topic model to the articles in ``[start, end)`` and return the topics with their date range.

    The topics are also written to ``save_to`` if it is set. ``max_terms`` caps the vocabulary size (``None`` for no
    limit). ``keep_empty`` retains the empty tokens produced by consecutive whitespace.
    """
    period = Period.parse(start, end)
    sizes = TrendSizes(n_topics, n_words)
    if method not in FIT_METHODS:
        raise ValueError(
            f"method must be one of {', '.join(FIT_METHODS)}, not {method!r}"
        )
    articles = repartition_small_scan(read_collection(spark, collection, period), "id")
    stop_words = english_stop_words() if stop_words is None else stop_words
    model = FIT_METHODS[method](
        articles,
        stop_words,
        sizes.n_topics,
        seed,
        max_terms=max_terms,
        keep_empty=keep_empty,
    )
    logger.info(
        "Articles in %s: %d. Training time: %.2f s",
        period,
        model.n_fitted,
        model.training_seconds,
    )
    topics = model.ranged_topics(spark, period, sizes.n_words)
    if save_to:
        write_topics(topics, save_to)
    return Report(topics, model.n_fitted, model.training_seconds)


def find_trends(
    spark: SparkSession,
    collection: str,
    start: str | date = TREND_PERIOD.start,
    end: str | date = TREND_PERIOD.end,
    n_topics: int = DEFAULT_SIZES.n_topics,
    n_words: int = DEFAULT_SIZES.n_words,
    n_articles: int = DEFAULT_SIZES.n_articles,
    *,
    index: str | None = None,
    **fit_options,
) -> Report:
    """Discover the topics in ``[start, end)`` and return each with its top-ranked articles.

    The article search includes the end date. It uses the stored ``index`` if provided, and otherwise scans the
    collection once. ``fit_options`` are forwarded to ``discover_topics``.
    """
    sizes = TrendSizes(n_topics, n_words, n_articles)
    open_index = (
        StoredIndex.current_for(spark, index, collection).open if index else None
    )
    topic_report = discover_topics(
        spark, collection, start, end, sizes.n_topics, sizes.n_words, **fit_options
    )
    topics = topic_report.rows.withColumns(
        {
            "topic": col("topic_id").cast("int"),
            "n_fitted": lit(topic_report.n_fitted).cast("bigint"),
        }
    )
    articles = repartition_small_scan(read_collection(spark, collection), "id")
    trends = with_best_articles(topics, articles, sizes.n_articles, open_index)
    return Report(
        trends.select(*TREND_COLUMNS),
        topic_report.n_fitted,
        topic_report.training_seconds,
    )


def serve_requests(
    requests: DataFrame, articles: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Find trends for every valid trend request. Equivalent requests share a model, and all share the same scans."""
    valid = resolve_requests(requests).filter(
        (col("run_mode") == "trend") & (col("start_date") < col("end_date"))
    )
    valid = materialize(
        valid.withColumn("group", concat_ws("/", "start_date", "end_date"))
    )
    max_words, max_articles = valid.agg(F.max("n_words"), F.max("n_articles")).first()
    ranges = valid.select(
        "group",
        col("start_date").alias("first_day"),
        date_sub("end_date", 1).alias("last_day"),
    )
    corpus = Corpus.of(
        join_day_ranges(articles, ranges.distinct()), stop_words, col("group")
    )

    fitted = build_topic_table_from_batches(
        corpus.spark,
        fit_in_batches(corpus, _iter_requested_fits(valid, corpus)),
        max_words,
    )
    topics = valid.join(fitted, ["group", "n_topics"]).withColumns(
        {
            "topic_id": struct("request_id", "topic"),
            "words": F.slice("words", 1, col("n_words")),
            "weights": F.slice("weights", 1, col("n_words")),
        }
    )
    trends = with_best_articles(materialize(topics), articles, max_articles or 1)
    return trends.filter(col("hit_rank") <= col("n_articles")).select(
        "request_id", *TREND_COLUMNS
    )


def discover_monthly_topics(
    articles: DataFrame,
    stop_words: Collection[str],
    destination: str,
    sizes: TrendSizes = DEFAULT_SIZES,
) -> DataFrame:
    """Fit one model per month and save its topics with their date range. A restart skips months already saved."""
    spark = articles.sparkSession
    store = Store(spark, destination)
    finished_months = store.notes.get("finished_months", [])
    corpus = build_monthly_corpus(
        articles.filter(~month_start().cast("string").isin(finished_months)), stop_words
    )

    def add_date_range(topics: DataFrame) -> DataFrame:
        start = col("group").cast("date")
        period_columns = [
            start.alias("start_date"),
            add_months(start, 1).alias("end_date"),
        ]
        return topics.select(*period_columns, "topic", "words", "weights", "n_fitted")

    for batch in fit_each_group(corpus, sizes.n_topics):
        finished_months = sorted([*finished_months, *(spec.group for spec in batch)])
        with store.change(finished_months=finished_months):
            store.append(
                "topics", add_date_range(build_topic_table(spark, batch, sizes.n_words))
            )
    return (
        store.read("topics")
        if store.has("topics")
        else add_date_range(build_topic_table(spark, {}, sizes.n_words))
    )


def _iter_requested_fits(
    requests: DataFrame, corpus: Corpus
) -> Iterator[tuple[FitSpec, int]]:
    fit_specs = (
        requests.select("group", "n_topics")
        .distinct()
        .join(corpus.vocabulary_sizes(), "group")
    )
    return (
        (FitSpec(group, n_topics), vocab_size)
        for group, n_topics, vocab_size in fit_specs.toLocalIterator()
    )


def with_best_articles(
    topics: DataFrame,
    articles: DataFrame,
    n_articles: int,
    open_index: IndexOpener | None = None,
) -> DataFrame:
    """Join each topic to its top-ranked articles, with its words and weights formatted as strings."""
    formatted_topics = topics.withColumns(
        {
            "keywords": array_join("words", " "),
            "weights": array_join(transform("weights", weight_text), " "),
        }
    )
    return related_articles(articles, topics, n_articles, open_index=open_index).join(
        formatted_topics, "topic_id"
    )
