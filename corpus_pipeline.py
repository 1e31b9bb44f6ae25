"""Turn raw documents into training shards: drop toxic texts, near-duplicates and benchmark leaks, then mix and shuffle.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``documents``, ``labels`` and
``benchmark`` tables. Every stage except the last returns the same columns as its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from broadsheet.llm import decontamination, mixing, near_dedup, sharding, toxicity
from broadsheet.llm.frames import stored, unnest_columns, nest_columns
from broadsheet.llm.queries import (
    N_SHARDS,
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    read_table,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model fitted to the ``labels`` table. Null text is scored as empty."""
    scored = toxicity.score_toxicity(
        nest_columns(docs, text=col("text")), fit_toxicity_model(spark, sf_dir)
    )
    return unnest_columns(scored.filter(col("toxicity") < TOXICITY_THRESHOLD))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster.

    Duplicate rows belong to the same cluster, as do all empty texts.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, verbatim or paraphrased. Null and empty texts are kept."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target share of the words.

    A row appears once per epoch, and rows with no words are dropped. The text that crosses a source's word budget is
    truncated, so ``n_chars`` is recomputed.
    """
    mixed = mixing.mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS))
    if dict(docs.dtypes).get("n_chars") == "bigint":
        return mixed.withColumn("n_chars", length("text").cast("bigint"))
    return mixed


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates and nulls.

    Existing columns with those names are overwritten.
    """
    return sharding.shuffle_into_shards(docs, N_SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and read back by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
