"""Compact the nonbranching paths of a de Bruijn graph into unitigs using DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    least,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    when,
)

from broadsheet.llm.frames import stored
from broadsheet.operators.joins import broadcast_if_small, fits_broadcast, lookup_join

# Edges are first merged within blocks of 2**STRETCH_BITS source coordinates, limiting how much of a path a task holds.
STRETCH_BITS = 14


def compact(edges: DataFrame) -> DataFrame:
    """Add each edge's ``unitig`` (maximal nonbranching path) and its ``offset`` within that unitig.

    Each edge goes from node ``tail`` to node ``head`` and has a unique ``coordinate``. Edges with consecutive
    coordinates are adjacent in the source, so one sort merges most of a path; pointer jumping then ranks the resulting
    segments. A cycle with no branches is broken at its lowest coordinate. ``edges`` should already be materialized.
    """
    endpoints = edges.selectExpr(
        "stack(2, tail, true, head, false) AS (node, is_leaving)"
    )
    branching = endpoints.groupBy("node", "is_leaving").count().filter(col("count") > 1)
    branches = stored(
        branching.select(
            col("node").alias("tail"), lit(True).alias("branches")
        ).distinct(),
        "branches",
    )

    coordinate = col("coordinate")
    window = Window.partitionBy("stretch").orderBy(coordinate)
    flagged = lookup_join(edges, branches, ["tail"], "left").withColumn(
        "stretch", shiftright(coordinate, STRETCH_BITS)
    )
    continues_segment = col("branches").isNull() & lag(coordinate).over(
        window
    ).eqNullSafe(coordinate - 1)
    flagged = flagged.withColumn("opening", when(~continues_segment, coordinate))
    segmented = stored(
        flagged.withColumn("piece", F.max("opening").over(window)).drop(
            "stretch", "opening"
        ),
        "pieces",
    )

    segments = segmented.groupBy("piece").agg(
        count("*").alias("length"),
        min_by("tail", coordinate).alias("tail"),
        max_by("head", coordinate).alias("head"),
        F.max("branches").alias("branches"),
    )
    ranked = segmented.join(
        broadcast_if_small(_rank_segments(stored(segments, "piece-ends"))), "piece"
    )
    return ranked.select(
        *edges.columns,
        "unitig",
        (col("distance") + coordinate - col("piece")).alias("offset"),
    )


def _rank_segments(segments: DataFrame) -> DataFrame:
    """Map each segment (``piece``) to the first segment of its ``unitig`` and its ``distance`` from it in edges.

    Each round of pointer jumping doubles the range of the ``back`` pointer. ``best`` tracks the best root seen so far:
    the start of the path, or else the lowest segment id. A segment has converged once it finds the start of its path
    or has the same ``best`` as the segment it points to.
    """
    predecessors = segments.selectExpr(
        "head AS joint", "piece AS back", "length AS reach"
    )
    successors = segments.filter(col("branches").isNull()).select(
        "piece", col("tail").alias("joint")
    )
    linked = segments.select("piece").join(
        successors.join(predecessors, "joint"), "piece", "left"
    )
    state = linked.select(
        "piece",
        coalesce("back", "piece").alias("back"),
        coalesce("reach", lit(0)).alias("reach"),
        struct(col("back").isNotNull().alias("is_inner"), "piece").alias("best"),
        lit(0).cast("bigint").alias("distance"),
        col("back").isNull().alias("is_settled"),
    )
    state = stored(state, "ranks")
    can_broadcast = fits_broadcast(state)
    while not state.filter(~col("is_settled")).isEmpty():
        ancestors = state.select(col("piece").alias("back"), struct("*").alias("other"))
        has_better_root = col("other.best") < col("best")
        best_root = least("best", "other.best")
        next_state = state.join(
            broadcast(ancestors) if can_broadcast else ancestors, "back"
        ).select(
            "piece",
            col("other.back").alias("back"),
            (col("reach") + col("other.reach")).alias("reach"),
            best_root.alias("best"),
            when(has_better_root, col("reach") + col("other.distance"))
            .otherwise(col("distance"))
            .alias("distance"),
            (~best_root["is_inner"] | (col("best") == col("other.best"))).alias(
                "is_settled"
            ),
        )
        state = stored(next_state, "ranks")
    return state.select("piece", col("best.piece").alias("unitig"), "distance")
