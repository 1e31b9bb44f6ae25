"""A news site's input tables, stored as ``<name>.parquet`` in a single directory."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from broadsheet.operators.articles import filter_dated, decode_articles
from broadsheet.operators.joins import lookup_join
from broadsheet.operators.loads import deduplicate_loads
from broadsheet.operators.ranking import number_rows
from broadsheet.runtime import materialize, create_scratch_dir, repartition_small_scan
from broadsheet.schemas import LOAD_SCHEMA, SEARCH_REQUEST_SCHEMA, TOPIC_SCHEMA
from broadsheet.sources.collection import Collection
from broadsheet.sources.feed import cast_feed_columns, write_feed
from broadsheet.sources.stop_words import read_stop_lists

_DECLARED_SCHEMAS = {
    "stop_words": "word string, list_name string",
    "tracked_topics": TOPIC_SCHEMA,
    "search_requests": SEARCH_REQUEST_SCHEMA,
    "run_requests": (
        "request_id bigint, run_mode string, start_text string, end_text string,"
        " n_topics int, n_words int, n_articles int"
    ),
}


def stream_loads(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream article loads from a directory of Parquet files."""
    reader = spark.readStream.schema(LOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class Tables:
    """Lazy accessors for the input tables."""

    def __init__(self, spark: SparkSession, input_dir: str) -> None:
        self.spark = spark
        self.folder = input_dir

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read a table without transforming it."""
        reader = (
            self.spark.read.schema(_DECLARED_SCHEMAS[name])
            if name in _DECLARED_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    @cached_property
    def articles(self) -> DataFrame:
        """All articles, including undated ones, with ``published_date`` as a date."""
        return decode_articles(self.read("articles"))

    @cached_property
    def texts(self) -> DataFrame:
        """``articles``, repartitioned as needed for jobs that process the body text."""
        return repartition_small_scan(self.articles, "id")

    @cached_property
    def dated_texts(self) -> DataFrame:
        return filter_dated(self.texts)

    @cached_property
    def feed(self) -> DataFrame:
        return cast_feed_columns(self.read("news_feed"))

    @cached_property
    def loads(self) -> DataFrame:
        return self.read("article_loads")

    @cached_property
    def deliveries(self) -> DataFrame:
        """Deduplicated ``loads``, for jobs that process the body text."""
        return deduplicate_loads(repartition_small_scan(self.loads, "row_id"))

    @cached_property
    def load_stream(self) -> DataFrame:
        """``loads`` as a stream. File streams require a directory or a glob, and the table may be a single file."""
        return stream_loads(self.spark, self.path("{article_loads}"))

    @cached_property
    def topics(self) -> DataFrame:
        return self.read("tracked_topics")

    @cached_property
    def stop_lists(self) -> dict[str, set[str]]:
        return read_stop_lists(self.read("stop_words"))

    @property
    def stop_words(self) -> set[str]:
        """The ``english`` stop word list."""
        return self.stop_lists.get("english", set())

    def feed_as_csv(self) -> str:
        """Export the raw feed table as CSV for the extract jobs and return the scratch directory path."""
        path = f"{create_scratch_dir(self.spark, 'feed')}/csv"
        write_feed(repartition_small_scan(self.read("news_feed"), "row_no"), path)
        return path

    def records_as_files(self) -> tuple[str, DataFrame]:
        """Rebuild the source files from ``feed_records`` in a scratch directory.

        Returns the path and a DataFrame mapping each ``delivery`` label to its ``file_name``. Each file is written
        under ``delivery=<label>``, and the labels sort in the same order as the file names.
        """
        records = self.read("feed_records")
        path = f"{create_scratch_dir(self.spark, 'deliveries')}/csv"
        numbered_files = number_rows(
            records.select("file_name").distinct(), ["file_name"], "number"
        )
        file_labels = materialize(
            numbered_files.select(
                "file_name", format_string("d%012d", "number").alias("delivery")
            )
        )
        partitioned_df = lookup_join(records, file_labels, ["file_name"]).repartition(
            "delivery"
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "delivery", "record_no", "record_id"
        ).select("delivery", "csv_text")
        sorted_df.write.partitionBy("delivery").text(path)
        return path, file_labels

    def articles_as_collection(self) -> Collection:
        """Copy the article table into a scratch collection, for jobs that modify a collection."""
        collection = Collection(
            self.spark, create_scratch_dir(self.spark, "collection")
        )
        collection.replace(self.articles)
        return collection
