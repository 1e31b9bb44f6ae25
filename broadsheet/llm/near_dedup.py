"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

Exact duplicates are merged first. Shingle document frequencies are computed over the distinct texts to down-weight
boilerplate. Texts are sketched with consistent weighted sampling, and those that match on a full band share an LSH
bucket. Clusters are the connected components of the candidate pairs that meet the weighted Jaccard threshold.

Buckets are never capped or expanded into all pairs. The first pass compares each member with its bucket's hub
(representative), which connects almost all of them. The second compares only members outside the bucket's largest
cluster with the rest. Both passes compare bounded batches of probes and members, and return only new edges.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from broadsheet.llm.census import map_with_fingerprint_counts
from broadsheet.llm.frames import (
    MAX_ID,
    digest,
    deduplicate_texts,
    join_by_text,
    stored,
    text_or_empty,
    unnest_columns,
    nest_columns,
)
from broadsheet.llm.kernels import weighted_minhash as kernel
from broadsheet.llm.kernels.weighted_minhash import SimilarityConfig
from broadsheet.operators.components import connected_components
from broadsheet.operators.joins import lookup_join

PACK_SHINGLES = 100_000
NEAR_COPIES = SimilarityConfig()


def find_near_duplicate_clusters(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_COPIES
) -> DataFrame:
    """Return each row's ``doc_id`` with its cluster's smallest id (``class_id``) and row count (``class_size``).

    Identical texts always share a cluster, as do all null and empty texts. A text shorter than one shingle only
    matches texts with the same words. Duplicate rows each produce an output row. A null id joins its text's cluster
    and becomes the ``class_id`` only if there is no other id. Other columns are dropped; empty input returns no rows.
    """
    joined = join_by_text(
        docs.select("doc_id", "text"), _cluster_texts(docs, similarity), keep_text=False
    )
    return joined.select(col("row.doc_id").alias("doc_id"), "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_COPIES
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicate_clusters`` cluster: the one with the smallest id."""
    canonical = _cluster_texts(docs, similarity).where("is_winner")
    canonical = canonical.select(
        "digest", coalesce("class_id", lit(MAX_ID)).alias("rank")
    )
    rank = coalesce(col("doc_id").cast("bigint"), lit(MAX_ID))
    rows = nest_columns(docs, digest=digest(text_or_empty()), rank=rank).dropDuplicates(
        ["digest", "rank"]
    )
    return unnest_columns(rows.join(canonical, ["digest", "rank"]))


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``digest``, ``n_copies`` and cluster, and whether it is canonical (``is_winner``)."""
    texts = deduplicate_texts(docs)
    sketches = map_with_fingerprint_counts(
        texts.select("text_id", "n_bytes", "text"),
        partial(kernel.shingles, width=similarity.shingle_words),
        partial(kernel.sketch, n_texts=texts.count(), similarity=similarity),
        from_arrow_schema(kernel.SKETCH_ARROW_SCHEMA),
    )
    labelled = _add_component_labels(
        texts.drop("text"), _find_components(sketches, similarity.threshold)
    )
    clusters = labelled.groupBy("label").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("n_copies").alias("class_size"),
        F.min(struct(coalesce("doc_id", lit(MAX_ID)), "digest"))["digest"].alias(
            "winner"
        ),
    )
    joined = lookup_join(
        labelled,
        stored(clusters, "classes"),
        ["label"],
        small=False,
        demand="class_size",
    )
    is_canonical = (col("digest") == col("winner")).alias("is_winner")
    return stored(
        joined.select("digest", "n_copies", "class_id", "class_size", is_canonical),
        "membership",
    )


def _find_components(sketches: DataFrame, threshold: float) -> DataFrame:
    members = _get_bucket_members(sketches)
    is_hub = col("text_id") == col("hub")
    singletons = members.withColumn("label", col("text_id"))
    hub_edges = _verify_candidates(
        singletons.where(is_hub), singletons.where(~is_hub), sketches, threshold
    )
    components = connected_components(hub_edges)

    non_hubs = _add_component_labels(members.where(~is_hub), components)
    sizes = non_hubs.groupBy("bucket", "label").count()
    largest = sizes.groupBy("bucket").agg(
        max_by("label", "count").alias("leader"), count("*").alias("n_labels")
    )
    pending = stored(
        lookup_join(
            non_hubs, stored(largest.where(col("n_labels") > 1), "leaders"), ["bucket"]
        ),
        "divided",
    )
    if pending.isEmpty():
        return components
    # Rebatch members outside the largest cluster. If they stayed scattered across that cluster's batches, every pair
    # of batches would have to be compared.
    probes = _assign_batches(pending.where(col("label") != col("leader")))
    return connected_components(
        hub_edges.union(_verify_candidates(probes, pending, sketches, threshold))
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of each multi-text ``bucket`` and its ``hub``, the one with the highest ``shared_share``."""
    entries = sketches.select(
        "text_id", "n_shared", "shared_share", explode("bands").alias("bucket")
    )
    hub = max_by("text_id", "shared_share")
    buckets = entries.groupBy("bucket").agg(hub.alias("hub"), count("*").alias("size"))
    members = lookup_join(
        entries,
        stored(buckets.where(col("size") > 1), "buckets"),
        ["bucket"],
        demand="size",
    )
    by_text = members.groupBy("text_id", "n_shared").agg(
        max_by("hub", "size").alias("home"),
        collect_list(struct("bucket", "hub")).alias("buckets"),
    )
    return _assign_batches(stored(by_text, "members")).select(
        "text_id", "n_shared", "home", "pack", inline("buckets")
    )


def _assign_batches(members: DataFrame) -> DataFrame:
    """Group texts by ``home`` into as few bounded batches as possible, since most comparisons are within a group."""
    texts = members.select("text_id", "home", "n_shared").distinct()
    batch_counts = texts.groupBy("home").agg(
        ceil(F.sum("n_shared") / PACK_SHINGLES).alias("n_packs")
    )
    joined = lookup_join(
        members,
        stored(batch_counts.where(col("n_packs") > 1), "volumes"),
        ["home"],
        "left",
    )
    batch_index = pmod(xxhash64("text_id"), coalesce("n_packs", lit(1)))
    return joined.withColumn("pack", xxhash64("home", batch_index)).drop("n_packs")


def _verify_candidates(
    probes: DataFrame, members: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Return edges connecting each probe's ``label`` to the labels of similar members in its buckets."""

    def buckets(rows: DataFrame, side: str) -> DataFrame:
        return rows.select("bucket", col("pack").alias(f"{side}_pack")).distinct()

    def batches(rows: DataFrame, side: str) -> DataFrame:
        texts = rows.select(
            "text_id", "label", col("pack").alias(f"{side}_pack")
        ).dropDuplicates(["text_id"])
        payload = struct("label", "total", "n_shared", "bands", "shingles", "weights")
        return (
            sketches.join(texts, "text_id")
            .groupBy(f"{side}_pack")
            .agg(collect_list(payload).alias(side))
        )

    pairs = (
        buckets(probes, "probes")
        .join(buckets(members, "members"), "bucket")
        .drop("bucket")
        .distinct()
    )
    pairs = pairs.join(batches(probes, "probes"), "probes_pack").join(
        batches(members, "members"), "members_pack"
    )
    verify = partial(kernel.verified_links, threshold=threshold)
    return stored(
        pairs.select("probes", "members").mapInArrow(verify, "a bigint, b bigint"),
        "links",
    )


def _add_component_labels(texts: DataFrame, components: DataFrame) -> DataFrame:
    labels = components.withColumnRenamed("node", "text_id")
    return texts.join(labels, "text_id", "left").withColumn(
        "label", coalesce("component", "text_id")
    )
