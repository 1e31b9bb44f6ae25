"""Spark session setup and fault-tolerant storage of intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from broadsheet.files import HadoopDirectory

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Model training and streaming run many small jobs; these three settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the project defaults. Jobs also run in any caller-provided session."""
    builder = SparkSession.builder.appName("broadsheet")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark settings within a ``with`` block and restore the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder inside ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder that goes when the session's process ends.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None)
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir and (
        not root_dir or urlparse(root_dir).path.rstrip("/") in checkpoint_dir
    ):
        return checkpoint_dir
    if not root_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root_dir = Path(tempfile.mkdtemp(prefix="broadsheet-")).as_uri()
        HadoopDirectory(spark, root_dir).discard_at_exit()
    sc.setCheckpointDir(root_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory on shared storage that is deleted when the application exits."""
    scratch_dir = HadoopDirectory(
        spark, f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.create()
    scratch_dir.discard_at_exit()
    return scratch_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint so it can be reused without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage and clean up the resulting shuffle files.

    Downstream steps read the Parquet files, so executor loss never triggers upstream recomputation.
    """
    spark = df.sparkSession
    path = f"{create_scratch_dir(spark, prefix)}/rows"
    with tuned(spark, SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.block.size", 8 << 20).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def repartition_small_scan(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive text processing. Large scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so reading it launches no Python tasks."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
