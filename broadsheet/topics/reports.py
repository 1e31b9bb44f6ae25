"""Report tables for fitted topics and per-article topic distributions."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    arrays_overlap,
    avg,
    col,
    count,
    count_if,
    from_json,
    get,
    lit,
    posexplode,
    split,
    to_json,
    try_element_at,
    when,
)

from broadsheet.functions.tokens import filter_words, tokens
from broadsheet.operators.articles import add_month_start, filter_has_body
from broadsheet.options import DEFAULT_SIZES
from broadsheet.runtime import create_local_df, materialize
from broadsheet.topics.corpus import Corpus
from broadsheet.topics.em import FitSpec, fit_in_batches
from broadsheet.topics.model import FittedTopics

_FITTED_TOPIC_SCHEMA = "`group` string, n_topics int, seed bigint, n_fitted bigint, topic int, words array<string>, weights array<double>"


def build_topic_table(
    spark: SparkSession, models: Mapping[FitSpec, FittedTopics], n_words: int
) -> DataFrame:
    """Return one row per model and topic, with its top ``words`` and their ``weights``."""
    rows = [
        (spec.group, spec.n_topics, spec.seed, model.n_fitted, *topic)
        for spec, model in models.items()
        for topic in model.topics(n_words)
    ]
    return create_local_df(spark, rows, _FITTED_TOPIC_SCHEMA)


def build_topic_table_from_batches(
    spark: SparkSession, batches: Iterable[Mapping[FitSpec, FittedTopics]], n_words: int
) -> DataFrame:
    """Union ``build_topic_table`` over model batches, writing each to shared storage before the next is fitted."""
    tables = [
        materialize(build_topic_table(spark, batch, n_words)) for batch in batches
    ]
    return (
        reduce(DataFrame.unionByName, tables)
        if tables
        else build_topic_table(spark, {}, n_words)
    )


def fit_each_group(
    corpus: Corpus, n_topics: int
) -> Iterator[dict[FitSpec, FittedTopics]]:
    """Fit one model per group with positive TF-IDF, yielding one batch of models at a time."""
    sizes = corpus.vocabulary_sizes().toLocalIterator()
    return fit_in_batches(
        corpus, ((FitSpec(group, n_topics), size) for group, size in sizes)
    )


def build_weight_table(
    spark: SparkSession, models: Mapping[FitSpec, FittedTopics]
) -> DataFrame:
    """Return ``group``, ``topic``, ``term`` and ``weight`` for a whole batch: one model, or several stored together."""
    spec, model = next(iter(models.items()))
    if len(models) > 1:
        return model.wave_weights()
    return model.term_weights(spark).select(
        lit(spec.group).alias("group"), "topic", "term", "weight"
    )


def explode_topic_words(topics: DataFrame) -> DataFrame:
    """Explode each topic's ``words`` and ``weights`` into rows of ``word_rank``, ``word`` and ``weight``."""
    exploded = topics.select("*", posexplode("words").alias("place", "word"))
    ranked = exploded.withColumns(
        {"word_rank": col("place") + 1, "weight": get("weights", "place")}
    )
    return ranked.drop("words", "weights", "place")


def topics_by_section(
    articles: DataFrame, stop_words: Collection[str], n_topics: int, n_words: int
) -> DataFrame:
    """Fit a separate model per section and return its topics. Null is treated as its own section."""
    corpus = Corpus.of(articles, stop_words, to_json(array("section")))
    topics = build_topic_table_from_batches(
        corpus.spark, fit_each_group(corpus, n_topics), n_words
    )
    return topics.withColumn("section", get(from_json("group", "array<string>"), 0))


def article_mixtures(model: FittedTopics, articles: DataFrame) -> DataFrame:
    """Return each topic's ``share`` of every article that has a body."""
    inferred = _infer_article_topics(model, articles.select("id", "body_text"))
    shares = inferred.select("id", posexplode("shares").alias("place", "share"))
    return shares.select("id", (col("place") + 1).alias("topic"), "share")


def assign_dominant_topics(
    model: FittedTopics,
    df: DataFrame,
    key_col: str,
    n_words: int = DEFAULT_SIZES.n_words,
) -> DataFrame:
    """Return each row's dominant topic with its share and keywords, all null if the row has no known terms."""
    inferred = model.apply(df.select(key_col, "body_text"))
    labelled = inferred.withColumn("topic", when(col("n_known") > 0, _dominant_topic()))
    share = try_element_at("shares", "topic").alias("share")
    keywords = array_join(
        try_element_at(_keyword_lists(model, n_words), "topic"), " "
    ).alias("keywords")
    return labelled.select(key_col, "n_known", "topic", share, keywords)


def monthly_prevalence(
    model: FittedTopics, articles: DataFrame, n_words: int = DEFAULT_SIZES.n_words
) -> DataFrame:
    """Return each topic's monthly mean share, with article counts by dominant topic and by keyword match."""
    all_keywords = {word for topic in model.topics(n_words) for word in topic.words}
    matched_keywords = array_distinct(filter_words(tokens(), all_keywords)).alias(
        "held"
    )
    inferred = _infer_article_topics(
        model,
        add_month_start(articles).select("month_start", matched_keywords, "body_text"),
    )
    shares = inferred.select(
        "month_start",
        "held",
        _dominant_topic().alias("leader"),
        posexplode("shares").alias("place", "share"),
    ).withColumn("topic", col("place") + 1)
    words = try_element_at(_keyword_lists(model, n_words), "topic")
    metrics = shares.groupBy("month_start", "topic").agg(
        count("*").alias("n_articles"),
        avg("share").alias("prevalence"),
        count_if(col("leader") == col("topic")).alias("n_leading"),
        count_if(arrays_overlap("held", words)).alias("n_mentioning"),
    )
    return metrics.select(
        "month_start",
        "topic",
        array_join(words, " ").alias("keywords"),
        *metrics.columns[2:],
    )


def _infer_article_topics(model: FittedTopics, articles: DataFrame) -> DataFrame:
    """Apply the model to the articles that have a body. An empty model returns no rows."""
    return model.apply(filter_has_body(articles).filter(lit(not model.is_empty)))


def _dominant_topic() -> Column:
    return array_position("shares", array_max("shares")).cast("int")


def _keyword_lists(model: FittedTopics, n_words: int) -> Column:
    return array(
        *(split(lit(" ".join(topic.words)), " ") for topic in model.topics(n_words))
    ).cast("array<array<string>>")
