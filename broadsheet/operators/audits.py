"""Data quality checks for the feed and collection: invalid records, dropped rows, and stale or missing articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    get,
    lead,
    length,
    lit,
    sequence,
    size,
    when,
)

from broadsheet.functions.cleaning import (
    MAX_BODY_CHARS,
    clean_body,
    remove_unwanted_characters,
    survives_cleaning,
)
from broadsheet.functions.keys import digest
from broadsheet.operators.articles import filter_dated, feed_articles
from broadsheet.operators.joins import lookup_join
from broadsheet.options import Period
from broadsheet.schemas import CONTENT_COLUMNS, FEED_COLUMNS
from broadsheet.sources.feed import COLUMN_PARSERS
from broadsheet.sources.records import is_well_formed, record_fields


def validate_records(records: DataFrame) -> DataFrame:
    """Validate each CSV record after its file's header, setting ``reason`` to the first failure, or null if valid."""
    text = col("csv_text")
    headers = records.filter(col("record_no") == 1).select(
        "file_name", "csv_text", lit(True).alias("is_header")
    )
    flagged = lookup_join(
        records.filter(col("record_no") > 1),
        headers.distinct(),
        ["file_name", "csv_text"],
        "left",
    )

    def is_unparseable(column: str) -> Column:
        value = get("fields", FEED_COLUMNS.index(column))
        return (value != "") & COLUMN_PARSERS[column](value).isNull()

    reason = (
        when(text == "", "blank")
        .when(~is_well_formed(text), "quoting")
        .when(col("is_header"), "header")
        .when(size("fields") < len(FEED_COLUMNS), "too_few")
        .when(size("fields") > len(FEED_COLUMNS), "too_many")
        .when(is_unparseable("row_no"), "bad_integer")
        .when(is_unparseable("is_hosted"), "bad_boolean")
        .when(is_unparseable("web_publication_date"), "bad_date")
    )
    parsed = flagged.withColumn("fields", record_fields(text))
    return parsed.select(
        "record_id", "file_name", "record_no", reason.alias("reason"), "csv_text"
    )


def count_extract_outcomes(feed: DataFrame, period: Period) -> DataFrame:
    """Count the feed rows that the extract keeps, drops or modifies, by section and outcome."""
    outcome = (
        when(col("body_text").isNull(), "no_body")
        .when(~survives_cleaning("body_text"), "cleaned_away")
        .when(col("web_publication_date").isNull(), "no_date")
        .when(~period.holds("web_publication_date"), "out_of_range")
        .otherwise("kept")
    )
    row_metrics = feed.select(
        col("section_name").alias("section"),
        outcome.alias("outcome"),
        "web_title",
        "id",
        length(clean_body("body_text")).alias("cleaned_chars"),
        (length("body_text") - length(remove_unwanted_characters("body_text"))).alias(
            "chars_deleted"
        ),
    )
    return row_metrics.groupBy("section", "outcome").agg(
        count("*").alias("n_rows"),
        count_if(col("web_title").isNull()).alias("n_untitled"),
        count_if(col("id").isNull()).alias("n_keyless"),
        count_if(col("cleaned_chars") > MAX_BODY_CHARS).alias("n_cut"),
        coalesce(F.sum("chars_deleted"), lit(0)).alias("chars_deleted"),
    )


def reconcile(feed: DataFrame, articles: DataFrame, period: Period) -> DataFrame:
    """Compare one period of the feed with the collection and label each id current, stale, missing or unsourced."""
    content_hash = digest(*CONTENT_COLUMNS).alias("digest")
    extract = feed_articles(feed, period).filter(col("id").isNotNull())
    combined = extract.select(
        "id", "published_date", content_hash, lit(True).alias("in_feed")
    ).unionByName(
        articles.select(
            "id", "published_date", content_hash, lit(False).alias("in_feed")
        )
    )
    in_feed = col("in_feed")
    is_stored = col("stored")
    published_date = col("published_date")
    versions = combined.groupBy("id", "published_date", "digest").agg(
        bool_or(in_feed).alias("in_feed"), bool_or(~in_feed).alias("stored")
    )
    summary_by_id = versions.groupBy("id").agg(
        count_if(in_feed).alias("n_versions"),
        bool_or(is_stored).alias("stored"),
        F.max(when(in_feed, published_date)).alias("feed_date"),
        F.max(when(is_stored, published_date)).alias("stored_date"),
        F.max(when(in_feed & is_stored, published_date)).alias("agreed_date"),
    )
    status = (
        when(col("n_versions") == 0, "unsourced")
        .when(~is_stored, "missing")
        .when(col("agreed_date") == col("feed_date"), "current")
        .otherwise("stale")
    )
    in_period = summary_by_id.filter(
        (col("n_versions") > 0) | period.holds("stored_date")
    )
    return in_period.select(
        "id", status.alias("status"), "n_versions", "feed_date", "stored_date"
    )


def count_articles_by_section(articles: DataFrame, period: Period) -> DataFrame:
    """Count dated articles per section, overall and within ``period``, and add the total across all sections."""
    section_counts = (
        filter_dated(articles)
        .groupBy("section")
        .agg(
            count("*").alias("n_articles"), count_if(period.holds()).alias("n_in_range")
        )
    )
    return section_counts.withColumn(
        "n_total", filter_dated(articles).agg(count("*")).scalar()
    )


def compute_daily_volume(articles: DataFrame) -> DataFrame:
    """Return article counts for every day from the first publication date to the last, with the length of each gap.

    The unpartitioned windows process one row per day, so their size is bounded by the date range.
    """
    daily_counts = (
        filter_dated(articles)
        .groupBy(col("published_date").alias("day"))
        .agg(
            count("*").alias("n_articles"),
            count_distinct("section").alias("n_sections"),
        )
    )
    gap_days = coalesce(
        datediff(lead("day").over(Window.orderBy("day")), "day") - 1, lit(0)
    )
    gap_filled = daily_counts.withColumn("gap", gap_days).withColumn(
        "offset", explode(sequence(lit(0), "gap"))
    )
    is_gap_day = col("offset") > 0
    calendar = gap_filled.select(
        date_add("day", "offset").alias("calendar_date"),
        when(is_gap_day, 0).otherwise(col("n_articles")).alias("n_articles"),
        when(is_gap_day, 0).otherwise(col("n_sections")).alias("n_sections"),
        when(is_gap_day, col("gap")).otherwise(0).alias("gap_days"),
    )
    rolling_sum = F.sum("n_articles").over(
        Window.orderBy("calendar_date").rowsBetween(-6, 0)
    )
    return calendar.select(
        "calendar_date",
        "n_articles",
        "n_sections",
        rolling_sum.alias("n_last_7_days"),
        "gap_days",
    )
