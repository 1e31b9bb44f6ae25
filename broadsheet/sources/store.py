"""Versioned Parquet tables with monthly partition overwrites and atomic commits.

Every write goes to a new directory. A small, versioned JSON manifest then lists the current directories, so a failed
job leaves the previous version intact and readers always see a consistent snapshot. A store supports only one writer
at a time.

A run deletes the directories it wrote once they are no longer referenced. It never deletes those of earlier runs:
reads ignore them, and ``unused_folders`` lists them for cleanup by the storage system's retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, substring_index, trunc
from pyspark.sql.types import StructType

from broadsheet.files import HadoopDirectory
from broadsheet.runtime import create_local_df, tuned

UNDATED = "undated"

# Listing a few years of monthly partitions on the driver is faster than launching a Spark job to list them.
_DRIVER_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "64"}

# Directories written by this run and not yet deleted, keyed by store path.
_written_in_this_run: dict[str, set[str]] = defaultdict(set)


def month_partition(date_col: Column | str) -> Column:
    """Return the partition value for a date: ``yyyy-MM``, or ``undated`` if the date is null."""
    return coalesce(
        substring_index(trunc(date_col, "month").cast("string"), "-", 2), lit(UNDATED)
    )


def list_month_partitions(df: DataFrame, date_col: str) -> list[str]:
    """Return the sorted, distinct month partition values in ``df``."""
    return sorted(
        month for (month,) in df.select(month_partition(date_col)).distinct().collect()
    )


class Store:
    """The latest version of the tables under ``path``.

    Make writes inside a ``change`` block. They are visible to this instance immediately and to other readers on
    commit. ``notes`` holds small metadata values, such as completed periods, that are committed with the data.
    A DataFrame read before a commit stays valid until the following commit, unless the store is cleared.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        write_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._write_options = write_options or {}
        self.path = HadoopDirectory(spark, path).path
        self._versions = HadoopDirectory(spark, f"{path}/_versions")
        self.version = int(
            (self._versions.last_name("*.json") or "0").removesuffix(".json")
        )
        self._restore()

    def has(self, table: str) -> bool:
        return table in self._tables

    def folders(self, table: str) -> dict[str, str]:
        """Map each partition of a table to its directory."""
        partition_dirs = self._tables[table]["parts"] if self.has(table) else {}
        return {
            partition: f"{self.path}/{directory}"
            for partition, directory in partition_dirs.items()
        }

    def read(
        self,
        table: str,
        partitions: Iterable[str] | None = None,
        if_absent: str | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. A missing table reads as empty if ``if_absent`` provides a schema."""
        if not self.has(table):
            if if_absent is None:
                raise FileNotFoundError(f"{self.path} holds no table named {table}")
            return create_local_df(self.spark, [], if_absent)
        schema = StructType.fromJson(self._tables[table]["schema"])
        partition_dirs = self.folders(table)
        paths = [
            partition_dirs[partition]
            for partition in (partition_dirs if partitions is None else partitions)
            if partition in partition_dirs
        ]
        if not paths:
            return create_local_df(self.spark, [], schema)
        with tuned(self.spark, _DRIVER_LISTING_CONF):
            return self.spark.read.schema(schema).parquet(*paths)

    def write(self, table: str, df: DataFrame) -> None:
        """Overwrite an entire table."""
        self.drop(table)
        self.append(table, df)

    def drop(self, table: str) -> None:
        self._tables.pop(table, None)

    def append(self, table: str, df: DataFrame) -> None:
        output_dir = self._new_folder(table)
        df.write.options(**self._write_options).parquet(f"{self.path}/{output_dir}")
        self._register(table, df.schema, {output_dir: output_dir}, replacing=())

    def write_parts(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        replacing: Iterable[str] | None = None,
    ) -> None:
        """Write ``df`` partitioned by ``partition_col``, overwriting the partitions in ``replacing`` (default: all)."""
        output_dir = self._new_folder(table)
        df.write.options(**self._write_options).partitionBy(partition_col).parquet(
            f"{self.path}/{output_dir}"
        )
        dir_names = HadoopDirectory(self.spark, f"{self.path}/{output_dir}").names(
            f"{partition_col}=*"
        )
        partition_dirs = {
            name.removeprefix(f"{partition_col}="): f"{output_dir}/{name}"
            for name in dir_names
        }
        self._register(table, df.drop(partition_col).schema, partition_dirs, replacing)

    def write_months(
        self,
        table: str,
        df: DataFrame,
        date_col: str,
        months: Iterable[str] | None = None,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the given month partitions, or the entire table, with ``df``. Partitions left empty are dropped.

        The rebalance hint splits large months across tasks and coalesces small ones.
        """
        rebalanced_df = df.withColumn("month", month_partition(date_col)).hint(
            "rebalance", "month"
        )
        self.write_parts(
            table,
            rebalanced_df.sortWithinPartitions("month", *sort_by),
            "month",
            months,
        )

    def clear(self) -> None:
        """Drop all tables and notes from the next version. This may invalidate reads of the current version."""
        self._tables, self.notes, self._still_read = {}, {}, set()

    @contextmanager
    def change(self, **notes: Any) -> Iterator[None]:
        """Commit the writes in a ``with`` block and ``notes`` as the next version, or roll back on error.

        Rejects a directory that contains unrelated data, since a direct read would keep returning that data.
        """
        if (
            not self.version
            and HadoopDirectory(self.spark, self.path).holds_visible_data()
        ):
            raise ValueError(
                f"{self.path} holds other data; choose a new or empty folder"
            )
        self._still_read = self._in_use()
        try:
            yield
            self.notes.update(notes)
            manifest_json = json.dumps(
                {"tables": self._tables, "notes": self.notes}, indent=1
            )
            self._versions.publish_text(_version_file(self.version + 1), manifest_json)
        except BaseException:
            self._restore()
            raise
        self.version += 1
        written_dirs = _written_in_this_run[self.path]
        for directory in written_dirs - self._in_use() - self._still_read:
            HadoopDirectory(self.spark, f"{self.path}/{directory}").discard()
            written_dirs.remove(directory)

    def unused_folders(self) -> list[str]:
        """List the store's data directories that the current version does not reference."""
        root = HadoopDirectory(self.spark, self.path)
        referenced_dirs = self._in_use()
        table_dirs = [f"_tables/{name}" for name in root.names("_tables/*")]
        output_dirs = [
            f"{table_dir}/{name}"
            for table_dir in table_dirs
            for name in root.names(f"{table_dir}/*")
        ]
        partition_dirs = [
            f"{output_dir}/{name}"
            for output_dir in output_dirs
            for name in root.names(f"{output_dir}/*=*")
        ]
        unused_dirs = (
            directory
            for directory in output_dirs + partition_dirs
            if directory not in referenced_dirs and root.names(f"{directory}/*.parquet")
        )
        return sorted(f"{self.path}/{directory}" for directory in unused_dirs)

    def _in_use(self) -> set[str]:
        return {
            directory
            for table in self._tables.values()
            for directory in table["parts"].values()
        }

    def _restore(self) -> None:
        manifest = (
            json.loads(self._versions.read_text(_version_file(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def _new_folder(self, table: str) -> str:
        """Return a unique output path. The underscore prefix stops direct Parquet reads from mixing versions."""
        return f"_tables/{table}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _register(
        self,
        table: str,
        schema: StructType,
        partition_dirs: dict[str, str],
        replacing: Iterable[str] | None,
    ) -> None:
        _written_in_this_run[self.path].update(partition_dirs.values())
        if replacing is not None and self.has(table):
            replaced = set(replacing)
            partition_dirs = {
                partition: directory
                for partition, directory in self._tables[table]["parts"].items()
                if partition not in replaced
            } | partition_dirs
        self._tables[table] = {
            "schema": schema.toNullable().jsonValue(),
            "parts": dict(sorted(partition_dirs.items())),
        }


def _version_file(version: int) -> str:
    return f"{version:012d}.json"
