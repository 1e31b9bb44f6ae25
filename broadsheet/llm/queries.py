"""Predefined queries that apply each corpus operator to a full table. Each takes ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from broadsheet.llm import (
    decontamination,
    mixing,
    near_dedup,
    personal_data,
    quality,
    sharding,
    substring_dedup,
    suffix_dedup,
    toxicity,
    url_filter,
)
from broadsheet.llm.frames import text_or_empty
from broadsheet.llm.personal_spans import VALIDATED_PATTERNS
from broadsheet.llm.spans import sum_span_lengths
from broadsheet.llm.url_filter import UrlRule
from broadsheet.runtime import create_scratch_dir

TOXICITY_THRESHOLD = 0.5
N_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set used to evaluate the toxicity model."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def fit_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.FactorizationMachine:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and highest-overlap item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    with_leaks = decontamination.find_leaks(docs, benchmark)
    best_match = get(
        F.filter("leaks", lambda leak: leak["overlap"] == array_max("leaks.overlap")), 0
    )
    return with_leaks.withColumn("closest", best_match).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").alias("n_items"),
        "closest.*",
    )


def earlier_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 50-byte substring found in an earlier document."""
    return suffix_dedup.remove_earlier_substrings(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        sum_span_lengths(col("spans")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the holdout labels."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), fit_toxicity_model(spark, data_dir)
    )
    predicted = (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("toxicity").alias("score"),
        predicted,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identify each cluster by its smallest id, and flag other ids as duplicates."""
    clusters = near_dedup.find_near_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )
    return clusters.withColumn(
        "is_duplicate", ~col("doc_id").eqNullSafe(col("class_id"))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's valid PII span counts by kind, a hash of those spans, and all spans.

    Spans are formatted as ``kind:start:end``.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_valid_spans(kind: str) -> Column:
        return (
            size(F.filter(valid_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    valid_spans = F.filter("spans", lambda span: span["is_valid"])
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_valid_spans, VALIDATED_PATTERNS),
        sha2(format_spans(valid_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality score, whether it fails the base rules, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(
        docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels"))
    )
    counts = (
        f"statistics.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    return scored.select("doc_id", *counts, "base_failed", "kept", "quality")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with weights 5, 2 and 1 assigned round-robin to the sorted sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS), keep_text=False)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by URL rule, falling back to its host's reputation in the link graph."""
    verdicts = url_filter.filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write eight shuffled shards of equal row count and return each document's position, read back from the files."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.write_shards(
        docs, f"{create_scratch_dir(spark, 'shards')}/shards", N_SHARDS
    ).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 35-word sequence that occurs more than once."""
    return substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        sum_span_lengths(col("spans")).alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )
