"""Queries over the feed, the load batches and the collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from broadsheet.operators import audits, loads
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.requests import count_request_rows
from broadsheet.operators.sketches import compute_body_length_quantiles
from broadsheet.options import EXTRACT_PERIOD, TREND_PERIOD, Period
from broadsheet.plans import ingest
from broadsheet.runtime import create_scratch_dir
from broadsheet.schemas import CONTENT_COLUMNS
from broadsheet.sources.article_csv import (
    describe_article_csv,
    read_article_csv,
    write_load_csv,
)
from broadsheet.sources.collection import Collection
from broadsheet.sources.feed import parse_records, read_feed_by_line
from broadsheet.sources.tables import Tables

ARCHIVE_YEARS = (2016, 2017, 2018)


def parse_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw CSV records into the feed's 14 typed columns."""
    return parse_records(Tables(spark, data_dir).read("feed_records"))


def scan_feed_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV with the splittable reader, returning one row per physical line and flagging malformed records."""
    feed_dir = f"{create_scratch_dir(spark, 'lines')}/feed"
    Tables(spark, data_dir).read("feed_records").filter(col("record_no") > 1).select(
        "csv_text"
    ).write.text(feed_dir)
    return read_feed_by_line(spark, feed_dir, header=False)


def quarantine_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that violate the feed schema, each with its first validation error."""
    _, invalid = ingest.quarantine(
        Tables(spark, data_dir).read("feed_records"),
        create_scratch_dir(spark, "quarantine"),
    )
    return invalid


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the extract job for 2018 and read the cleaned articles back from its CSV output."""
    destination = f"{create_scratch_dir(spark, 'extract')}/articles"
    ingest.extract(
        spark, Tables(spark, data_dir).feed_as_csv(), destination, single_file=False
    )
    return read_article_csv(spark, destination)


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that the 2018 extract drops or modifies, by section and reason."""
    return audits.count_extract_outcomes(Tables(spark, data_dir).feed, EXTRACT_PERIOD)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of cleaned body length for each section of the feed."""
    return compute_body_length_quantiles(Tables(spark, data_dir).feed)


def load_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all load batches into the collection and return its rows, each with the batch it came from."""
    tables = Tables(spark, data_dir)
    batch_path = f"{create_scratch_dir(spark, 'loads')}/batch"
    write_load_csv(tables.loads, batch_path)
    return (
        ingest.load(spark, batch_path, tables.articles_as_collection().store.path)
        .rows()
        .drop("row_id")
    )


def extract_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and load the 2018 feed articles, then return the collection with the action applied to each row."""
    tables = Tables(spark, data_dir)
    extract_folder = f"{create_scratch_dir(spark, 'extract')}/articles"
    collection_path = tables.articles_as_collection().store.path
    return ingest.extract_and_load(
        spark, tables.feed_as_csv(), extract_folder, collection_path
    )


def load_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 2018 articles from raw feed files into an empty collection and return every record's outcome."""
    feed_dir, file_names = Tables(spark, data_dir).records_as_files()
    outcomes = ingest.load_feed(
        spark,
        feed_dir,
        create_scratch_dir(spark, "collection"),
        create_scratch_dir(spark, "quarantine"),
    )
    keyed_outcomes = outcomes.withColumn(
        "delivery", regexp_extract("file", r"delivery=(\w+)/[^/]+$", 1)
    )
    return lookup_join(keyed_outcomes, file_names, ["delivery"]).select(
        "file_name", *outcomes.columns[1:]
    )


def backfill_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty collection year by year and return monthly counts of extracted rows and stored articles."""
    periods = [Period.year(year) for year in ARCHIVE_YEARS]
    return ingest.backfill(
        Tables(spark, data_dir).feed, create_scratch_dir(spark, "collection"), periods
    )


def overwrite_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a collection with all articles and read back those published in 2018."""
    return Tables(spark, data_dir).articles_as_collection().articles(EXTRACT_PERIOD)


def save_keyed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a collection with incoming articles, deduplicated by supplied or generated key, and read them back."""
    incoming = Tables(spark, data_dir).loads
    collection = Collection(spark, create_scratch_dir(spark, "collection"))
    collection.replace(incoming)
    null_id_rows = (
        incoming.filter(col("id").isNull())
        .select("row_id", lit(True).alias("is_generated"))
        .distinct()
    )
    stored = (
        collection.rows()
        .join(null_id_rows, "row_id", "left")
        .fillna({"is_generated": False})
    )
    return stored.select("row_id", "id", "is_generated", *CONTENT_COLUMNS)


def export_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection to CSV and return each record with its position and text field lengths."""
    destination = f"{create_scratch_dir(spark, 'export')}/articles"
    ingest.export(spark, Tables(spark, data_dir).path("articles"), destination)
    return describe_article_csv(spark, destination)


def generate_article_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a key for each incoming record: its id if present, otherwise one derived from its content."""
    return loads.resolve_article_keys(Tables(spark, data_dir).loads)


def load_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each load batch inserts, updates, moves or leaves unchanged."""
    tables = Tables(spark, data_dir)
    return loads.build_change_report(tables.articles, tables.loads)


def reconcile_feed_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each 2018 article as current, stale, missing from the collection, or absent from the feed."""
    tables = Tables(spark, data_dir)
    return audits.reconcile(tables.feed, tables.articles, EXTRACT_PERIOD)


def collection_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection's daily volume and the date gaps that still need loading."""
    return audits.compute_daily_volume(Tables(spark, data_dir).articles)


def section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per section, both in the default trend period and overall."""
    return audits.count_articles_by_section(
        Tables(spark, data_dir).articles, TREND_PERIOD
    )


def resolve_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each queued run's status, its options with defaults applied, and the number of rows it would process."""
    tables = Tables(spark, data_dir)
    return count_request_rows(tables.read("run_requests"), tables.articles, tables.feed)
