"""Track topic evolution across months: births, splits, merges and ends (based on Mei and Zhai, 2005)."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    sort_array,
    sqrt,
    when,
)

from broadsheet.options import DEFAULT_SIZES
from broadsheet.runtime import create_local_df, materialize
from broadsheet.topics.corpus import build_monthly_corpus
from broadsheet.topics.reports import (
    fit_each_group,
    build_topic_table,
    build_weight_table,
)

_WEIGHT_SCHEMA = "month_start date, topic int, term string, weight double"


def topic_evolution(
    articles: DataFrame,
    stop_words: Collection[str],
    n_topics: int = DEFAULT_SIZES.n_topics,
    n_words: int = DEFAULT_SIZES.n_words,
    min_similarity: float = 0.3,
) -> DataFrame:
    """Fit one model per month and link its topics to those of the previous and next months."""
    corpus = build_monthly_corpus(articles, stop_words)
    spark = corpus.spark
    topics = build_topic_table(spark, {}, n_words)
    weights = create_local_df(spark, [], _WEIGHT_SCHEMA)
    for batch in fit_each_group(corpus, n_topics):
        weights = weights.union(
            build_weight_table(spark, batch).withColumn(
                "group", col("group").cast("date")
            )
        )
        topics = topics.union(build_topic_table(spark, batch, n_words))
    linked = link_monthly_topics(
        topics.withColumn("month_start", col("group").cast("date")),
        weights,
        min_similarity,
    )
    keywords = array_join("words", " ").alias("keywords")
    return linked.select(
        "month_start",
        "topic",
        keywords,
        "n_fitted",
        "origin",
        "parents",
        "similarity",
        "fate",
        "children",
    )


def link_monthly_topics(
    topics: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Link topics in consecutive months whose full term distributions have cosine similarity >= ``min_similarity``.

    ``weights`` contains one ``weight`` per ``month_start``, ``topic`` and ``term``.
    ``origin`` is ``birth`` with no parent, ``merge`` with several, ``split`` if the only parent has other children,
    and ``continuation`` otherwise. ``fate`` is the forward equivalent, using ``end`` for no children and ``open`` in
    the last month. ``parents`` and ``children`` list the linked topics; ``similarity`` is that of the closest parent.
    """
    links = materialize(_find_topic_links(weights, min_similarity))
    backward = links.groupBy("month_start", col("child").alias("topic")).agg(
        _format_topic_list("parent").alias("parents"),
        F.max("similarity").alias("similarity"),
        _classify_link(several="merge", shared="split", sharers="n_children").alias(
            "origin"
        ),
    )
    forward = links.groupBy(
        add_months("month_start", -1).alias("month_start"), col("parent").alias("topic")
    ).agg(
        _format_topic_list("child").alias("children"),
        _classify_link(several="split", shared="merge", sharers="n_parents").alias(
            "fate"
        ),
    )
    is_latest = col("month_start") == topics.agg(F.max("month_start")).scalar()
    linked = topics.join(backward, ["month_start", "topic"], "left").join(
        forward, ["month_start", "topic"], "left"
    )
    linked = linked.withColumn(
        "fate", coalesce("fate", when(is_latest, "open").otherwise("end"))
    )
    return linked.fillna({"origin": "birth", "parents": "", "children": ""})


def _find_topic_links(weights: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each ``child`` topic with similar ``parent`` topics from the previous month, with link counts for both."""
    norms = weights.groupBy("month_start", "topic").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("norm")
    )
    with_norms = weights.join(norms, ["month_start", "topic"])
    unit_weight = col("weight") / col("norm")
    children = with_norms.select(
        "month_start",
        "term",
        col("topic").alias("child"),
        unit_weight.alias("child_unit"),
    )
    parents = with_norms.select(
        add_months("month_start", 1).alias("month_start"),
        "term",
        col("topic").alias("parent"),
        unit_weight.alias("unit"),
    )
    similarities = (
        parents.join(children, ["month_start", "term"])
        .groupBy("month_start", "parent", "child")
        .agg(F.sum(col("unit") * col("child_unit")).alias("similarity"))
    )
    return similarities.filter(col("similarity") >= min_similarity).withColumns(
        {
            "n_children": count("*").over(Window.partitionBy("month_start", "parent")),
            "n_parents": count("*").over(Window.partitionBy("month_start", "child")),
        }
    )


def _classify_link(several: str, shared: str, sharers: str) -> Column:
    """Label a topic's links in one direction: one-to-many (``several``), many-to-one (``shared``) or continuation."""
    return (
        when(count("*") > 1, several)
        .when(F.max(sharers) > 1, shared)
        .otherwise("continuation")
    )


def _format_topic_list(topic_col: str) -> Column:
    return array_join(sort_array(collect_list(topic_col)), " ")
