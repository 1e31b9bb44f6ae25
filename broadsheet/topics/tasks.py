"""Choose task counts for model fitting, and sum the matrices that the tasks return."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from broadsheet.kernels import lda
from broadsheet.runtime import SHUFFLE_CLEANUP_CONF, tuned

# Bounds on the (article, term, topic) cells per task. Smaller tasks are not worth the startup overhead.
MIN_TASK_CELLS = 1_500_000
MAX_TASK_CELLS = 200_000_000
# Minimum ratio of a shard's workload to the model size, to justify exchanging the full model in every iteration.
MIN_WORK_PER_MODEL_CELL = 16
# Matrices whose combined size exceeds this are merged on the executors, FAN_IN per task, before being collected.
COLLECT_BYTES = 1 << 20
FAN_IN = 16

# Blocks are large rows. Spark copies them to Python several times faster in small Arrow batches.
BLOCK_TRANSFER = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


def task_count(spark: SparkSession, n_cells: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_cells / MIN_TASK_CELLS)
    )
    return max(parallelism, shard_count(n_cells))


def shard_count(n_cells: int) -> int:
    """Return the minimum number of tasks that keeps each within ``MAX_TASK_CELLS``."""
    return max(1, math.ceil(n_cells / MAX_TASK_CELLS))


def single_model_shard_count(
    spark: SparkSession, n_cells: int, model_cells: int
) -> int:
    """Return the shard count for a model that can use all cores. Shuffle volume grows no faster than the workload."""
    parallelism = min(
        task_count(spark, n_cells),
        math.ceil(n_cells / (MIN_WORK_PER_MODEL_CELL * model_cells)),
    )
    return max(parallelism, shard_count(n_cells))


def total(state: DataFrame, n_tasks: int, shape: tuple[int, int]) -> np.ndarray:
    """Sum the per-task ``sums`` matrices with a tree aggregation on the executors.

    Regardless of the task count, the driver collects either a single matrix or at most ``COLLECT_BYTES``.
    """
    sums = state.select("sums")
    while n_tasks > 1 and n_tasks * 8 * math.prod(shape) > COLLECT_BYTES:
        n_tasks = math.ceil(n_tasks / FAN_IN)
        merged = (
            sums.dropna()
            .repartition(n_tasks)
            .mapInArrow(partial(lda.add_up, shape=shape), lda.STATE_SCHEMA)
        )
        sums = merged.select("sums")
    with tuned(state.sparkSession, SHUFFLE_CLEANUP_CONF):
        return lda.sum_term_totals(sums.toArrow().to_batches(), shape)
