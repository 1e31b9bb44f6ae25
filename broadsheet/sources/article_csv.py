"""CSV interchange format for passing articles from the extract job to the load job.

The format is lossless: it preserves quotes, commas, line breaks and leading and trailing spaces, and
distinguishes nulls from empty strings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    length,
    lit,
    spark_partition_id,
)

from broadsheet.functions.dates import written_day
from broadsheet.operators.ranking import number_in_read_order
from broadsheet.schemas import ARTICLE_COLUMNS, DELIVERY_COLUMNS, require_columns
from broadsheet.sources.feed import CSV_DIALECT, NON_CHARACTER


def newest_first() -> list[Column]:
    return [desc("published_date"), asc("id")]


def write_article_csv(articles: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite ``path`` with the articles, sorted by publication date descending, then by id.

    Single-file output is written by one task. With ``single_file=False``, tasks write in parallel and the
    global sort order is preserved across files in filename order.
    """
    # Salt the sort key with the input partition id so a skewed (date, id) key can be split across tasks.
    salted_df = articles.select(*ARTICLE_COLUMNS, spark_partition_id().alias("_salt"))
    sorted_df = salted_df.orderBy(*newest_first(), "_salt").drop("_salt")
    if single_file:
        sorted_df = sorted_df.coalesce(1)
    sorted_df.write.options(**CSV_DIALECT).csv(path, mode="overwrite")


def write_load_csv(loads: DataFrame, path: str) -> None:
    """Write load rows to a new directory, including ``batch_id`` and ``row_id`` for version ordering."""
    loads.select(*ARTICLE_COLUMNS, *DELIVERY_COLUMNS).write.options(**CSV_DIALECT).csv(
        path
    )


def read_article_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read extracted articles by header name, including ``batch_id`` and ``row_id`` if present.

    Fails if an article column is missing or the files' headers differ.
    """
    # Use a sentinel for nullValue; otherwise Spark also reads "" as null.
    raw_df = spark.read.options(**CSV_DIALECT).csv(
        path, multiLine=True, nullValue=NON_CHARACTER, enforceSchema=False
    )
    require_columns(raw_df, ARTICLE_COLUMNS)
    delivery_cols = {
        name: col(name).cast("bigint")
        for name in DELIVERY_COLUMNS
        if name in raw_df.columns
    }
    return raw_df.withColumns(
        {"published_date": written_day("published_date"), **delivery_cols}
    )


def describe_article_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's 1-based position across the files, with its title and body lengths."""
    records_df = read_article_csv(spark, path).select(
        "id",
        "published_date",
        coalesce(length("title"), lit(0)).alias("title_chars"),
        coalesce(length("body_text"), lit(0)).alias("body_chars"),
        col("_metadata.file_name").alias("file_name"),
    )
    numbered_df = number_in_read_order(
        records_df, col("file_name"), "file_position", first=1
    )
    return numbered_df.select(
        "file_position", "id", "published_date", "title_chars", "body_chars"
    )
