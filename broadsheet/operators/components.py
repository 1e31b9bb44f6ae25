"""Connected components by repeated local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from broadsheet.kernels import graph
from broadsheet.operators.joins import lookup_join
from broadsheet.runtime import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the edge list ``a``, ``b`` (longs) with a representative node of its ``component``.

    Each iteration merges every node into the neighbour with the lowest hash, which shrinks even a long chain by a
    constant factor. Once at most ``edges_per_task`` edges remain, they are labelled in a single task.
    """
    edges = materialize(_normalize_edges(edges))
    merges = []
    while edges.count() > edges_per_task:
        merges.append(materialize(_find_merge_targets(edges, seed=len(merges))))
        for endpoint in ("a", "b"):
            joined = lookup_join(
                edges.withColumnRenamed(endpoint, "node"),
                merges[-1],
                ["node"],
                demand="degree",
            )
            edges = joined.withColumnRenamed("component", endpoint).select("a", "b")
        edges = materialize(_normalize_edges(edges))

    labels = materialize(
        edges.coalesce(1).mapInArrow(
            graph.label_components, "node bigint, component bigint"
        )
    )
    for merge in reversed(merges):
        labels = materialize(relabel(merge.select("node", "component"), labels))
    return labels


def relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace the node in the ``component`` column with its label. Isolated nodes keep their own id."""
    label_mapping = labels.select(
        col("node").alias("component"), col("component").alias("_label")
    )
    labelled = lookup_join(df, label_mapping, ["component"], "left")
    return labelled.withColumn("component", coalesce("_label", "component")).drop(
        "_label"
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    priority_a, priority_b = (xxhash64(endpoint, lit(seed)) for endpoint in ("a", "b"))
    min_hash_node = when(priority_a < priority_b, col("a")).otherwise(col("b"))
    return (
        edges.withColumn("node", explode(array("a", "b")))
        .groupBy("node")
        .agg(
            min_by(min_hash_node, least(priority_a, priority_b)).alias("component"),
            count("*").alias("degree"),
        )
    )
