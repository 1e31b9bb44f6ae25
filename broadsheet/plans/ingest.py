"""Jobs that extract articles from the raw feed, load them into a collection, and export them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit, struct, when

from broadsheet.files import HadoopDirectory
from broadsheet.functions.cleaning import MAX_BODY_CHARS, survives_cleaning
from broadsheet.functions.dates import month_start
from broadsheet.operators.articles import (
    build_cleaned_columns,
    filter_dated,
    feed_articles,
)
from broadsheet.operators.audits import validate_records
from broadsheet.operators.ranking import top_n_per_group
from broadsheet.options import EXTRACT_PERIOD, Period
from broadsheet.runtime import materialize
from broadsheet.schemas import ARTICLE_COLUMNS, CONTENT_COLUMNS
from broadsheet.sources.article_csv import read_article_csv, write_article_csv
from broadsheet.sources.collection import Collection, read_collection
from broadsheet.sources.feed import feed_rows
from broadsheet.sources.records import read_records
from broadsheet.sources.store import Store

logger = logging.getLogger(__name__)

_LOCATION_COLUMNS = ["file", "line_no", "n_lines"]


def extract(
    spark: SparkSession,
    source: str,
    destination: str,
    start: str | date = EXTRACT_PERIOD.start,
    end: str | date = EXTRACT_PERIOD.end,
    single_file: bool = True,
    max_body_chars: int | None = MAX_BODY_CHARS,
    quarantine: str | None = None,
) -> int:
    """Clean the feed articles in ``[start, end)`` and overwrite ``destination`` with them as CSV, newest first.

    Pass ``single_file=False`` for large extracts. Bodies are truncated to ``max_body_chars`` unless it is ``None``.
    Returns the number of lines with malformed quoting, which are also written to ``quarantine`` if it is set.
    Raises on invalid bounds or a missing source before modifying the destination. Write failures also raise.
    """
    period = Period.parse(start, end)
    _require_disjoint_paths(spark, source, destination)
    records = _read_cleaned_records(spark, source, period, max_body_chars)
    n_bad_lines = _quarantine_bad_lines(records, quarantine)
    write_article_csv(
        records.dropna(subset="article").select("article.*"), destination, single_file
    )
    logger.info(
        "Extracted the articles of %s from %s to %s", period, source, destination
    )
    return n_bad_lines


def load(spark: SparkSession, source: str, collection: str) -> Collection:
    """Upsert extracted CSV into a collection, creating it if needed. Other articles are left unchanged."""
    target = Collection(spark, collection)
    target.upsert(read_article_csv(spark, source), fold_if_due=True)
    logger.info(
        "Loaded %s into %s, now at revision %d", source, collection, target.revision
    )
    return target


def extract_and_load(
    spark: SparkSession,
    source: str,
    extract_folder: str,
    collection: str,
    start: str | date = EXTRACT_PERIOD.start,
    end: str | date = EXTRACT_PERIOD.end,
    **extract_options,
) -> DataFrame:
    """Extract and load a period, then return the collection's rows with the ``action`` applied to each."""
    extract(
        spark, source, extract_folder, start, end, single_file=False, **extract_options
    )
    existing_ids = (
        Collection(spark, collection).rows().select("id", lit(True).alias("was_stored"))
    )
    extracted = (
        read_article_csv(spark, extract_folder)
        .select("id")
        .distinct()
        .join(existing_ids, "id", "left")
    )
    actions = extracted.select(
        "id", when(col("was_stored"), "replaced").otherwise("inserted").alias("action")
    )
    stored = load(spark, extract_folder, collection).rows().select(*ARTICLE_COLUMNS)
    return stored.join(actions, "id", "left").fillna({"action": "kept"})


def load_feed(
    spark: SparkSession,
    source: str,
    collection: str,
    quarantine: str,
    start: str | date = EXTRACT_PERIOD.start,
    end: str | date = EXTRACT_PERIOD.end,
    max_body_chars: int | None = MAX_BODY_CHARS,
) -> DataFrame:
    """Load a period from possibly malformed feed files directly into a collection and report each record's outcome.

    Returns each record's ``file``, ``line_no``, ``n_lines`` and ``outcome``: ``bad_quote`` if the line was written to
    ``quarantine``; ``dropped`` if it lacks an id, a cleaned body or a date in the period; ``superseded`` if another
    record with the same id took precedence; or ``stored``, with the article as read back from the collection.
    Ties between identical records keep the first occurrence. The job is idempotent.
    """
    records = _read_cleaned_records(
        spark, source, Period.parse(start, end), max_body_chars
    )
    _quarantine_bad_lines(records, quarantine)
    articles = records.select(*_LOCATION_COLUMNS, "article.*").dropna(subset="id")
    deduped = materialize(
        top_n_per_group(
            articles,
            ["id"],
            [*map(desc, CONTENT_COLUMNS), *_LOCATION_COLUMNS],
            1,
            "rank",
        )
    )
    target = Collection(spark, collection)
    target.upsert(deduped, fold_if_due=True)

    stored = deduped.select(*_LOCATION_COLUMNS, "id").join(target.rows(), "id")
    outcome = (
        when(col("bad_line").isNotNull(), "bad_quote")
        .when(col("article.id").isNull(), "dropped")
        .otherwise("superseded")
    )
    audit_rows = records.select(*_LOCATION_COLUMNS, outcome.alias("outcome")).join(
        stored, _LOCATION_COLUMNS, "left"
    )
    outcome = when(col("id").isNotNull(), "stored").otherwise(col("outcome"))
    return audit_rows.select(
        *_LOCATION_COLUMNS, outcome.alias("outcome"), *ARTICLE_COLUMNS
    )


def read_bad_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    """Return the ``file``, ``line_no`` and ``bad_line`` of every quarantined line."""
    return Store(spark, quarantine).read(
        "bad_lines", if_absent="file string, line_no bigint, bad_line string"
    )


def backfill(feed: DataFrame, collection: str, periods: Sequence[Period]) -> DataFrame:
    """Load a typed feed one period at a time and return monthly counts of extracted rows and stored articles.

    Each period is marked complete in the same commit as its articles, so a restart skips exactly the completed ones.
    """
    target = Collection(feed.sparkSession, collection)
    articles = feed_articles(feed).filter(col("id").isNotNull())
    for period in periods:
        finished = target.store.notes.get("finished_periods", [])
        if str(period) in finished:
            logger.info("Skipping %s, which is already loaded", period)
        else:
            target.upsert(
                articles.filter(period.holds()),
                fold_if_due=True,
                finished_periods=[*finished, str(period)],
            )

    extracted = articles.filter(
        reduce(or_, (period.holds() for period in periods), lit(False))
    )
    month = month_start().alias("month_start")
    combined = extracted.select(month, lit(True).alias("in_feed")).union(
        target.rows().select(month, lit(False))
    )
    monthly_counts = combined.groupBy("month_start").agg(
        count_if("in_feed").alias("n_extracted"),
        count_if(~col("in_feed")).alias("n_stored"),
    )
    return monthly_counts.filter(col("n_extracted") > 0)


def export(
    spark: SparkSession, collection: str, destination: str, single_file: bool = False
) -> None:
    """Overwrite ``destination`` with the collection's dated articles, in the CSV format that ``load`` reads."""
    _require_disjoint_paths(spark, collection, destination)
    write_article_csv(
        filter_dated(read_collection(spark, collection)), destination, single_file
    )


def quarantine(records: DataFrame, destination: str) -> tuple[DataFrame, DataFrame]:
    """Write raw CSV records partitioned by validity in one pass, then read back the valid and invalid records."""
    store = Store(records.sparkSession, destination)
    validation_status = when(col("reason").isNull(), "sound").otherwise("faulty")
    with store.change():
        store.write_parts(
            "records",
            validate_records(records).withColumn("verdict", validation_status),
            "verdict",
        )
    return store.read("records", ["sound"]).drop("reason"), store.read(
        "records", ["faulty"]
    )


def _read_cleaned_records(
    spark: SparkSession, source: str, period: Period, max_body_chars: int | None
) -> DataFrame:
    """Return each record's location and ``bad_line``, or its ``article`` if it has a body and falls in the period."""
    rows = feed_rows(read_records(spark, source), _LOCATION_COLUMNS)
    should_extract = period.holds("web_publication_date") & survives_cleaning(
        "body_text"
    )
    article = when(should_extract, struct(*build_cleaned_columns(max_body_chars)))
    return materialize(
        rows.select(*_LOCATION_COLUMNS, "bad_line", article.alias("article"))
    )


def _quarantine_bad_lines(records: DataFrame, quarantine: str | None) -> int:
    bad_lines = records.select("file", "line_no", "bad_line").dropna(subset="bad_line")
    if n_bad_lines := bad_lines.count():
        logger.warning(
            "Left out %d badly quoted line(s)%s",
            n_bad_lines,
            f"; see {quarantine}" if quarantine else "",
        )
    if n_bad_lines and quarantine:
        store = Store(records.sparkSession, quarantine)
        new_bad_lines = materialize(
            bad_lines.subtract(read_bad_lines(records.sparkSession, quarantine))
        )
        if not new_bad_lines.isEmpty():
            with store.change():
                store.append("bad_lines", new_bad_lines)
    return n_bad_lines


def _require_disjoint_paths(spark: SparkSession, source: str, destination: str) -> None:
    source_dir = HadoopDirectory(spark, source)
    destination_dir = HadoopDirectory(spark, destination)
    if destination_dir.contains(source_dir) or source_dir.contains(destination_dir):
        raise ValueError(f"the destination {destination} overlaps the source {source}")
