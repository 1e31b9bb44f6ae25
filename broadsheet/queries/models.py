"""Queries that fit topic models."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from broadsheet.functions.scores import round_score
from broadsheet.operators.ranking import top_n_per_group
from broadsheet.options import (
    DEFAULT_SIZES,
    EXTRACT_PERIOD,
    TREND_PERIOD,
    Period,
    TrendSizes,
)
from broadsheet.plans import trends
from broadsheet.plans.ingest import load
from broadsheet.plans.run import run
from broadsheet.plans.saved_trends import SavedTrends
from broadsheet.runtime import create_scratch_dir
from broadsheet.sources.store import Store
from broadsheet.sources.tables import Tables
from broadsheet.topics import evaluation, reports
from broadsheet.topics.em import fit_with_round_robin_init, fit_topics, load_topics
from broadsheet.topics.evolution import topic_evolution
from broadsheet.topics.online import fit_online

WALKTHROUGH_PERIOD = Period.month(2018, 5)
WALKTHROUGH_SIZES = TrendSizes(n_topics=5, n_words=8, n_articles=6)


def find_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five main topics of November 2018, each with its five most representative articles."""
    tables = Tables(spark, data_dir)
    return trends.find_trends(
        spark, tables.path("articles"), stop_words=tables.stop_words
    ).rows


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five topics of 2018, each with its top seven words by weight."""
    tables = Tables(spark, data_dir)
    period = EXTRACT_PERIOD
    result = trends.discover_topics(
        spark, tables.path("articles"), **asdict(period), stop_words=tables.stop_words
    )
    return reports.explode_topic_words(result.rows).select(
        col("topic_id").cast("int").alias("topic"),
        "word_rank",
        "word",
        "weight",
        "start_date",
        "end_date",
        lit(result.n_fitted).cast("bigint").alias("n_fitted"),
    )


def feed_to_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end walkthrough: extract 2018 from the raw feed, load it, and report the trends for May."""
    tables = Tables(spark, data_dir)
    scratch_dir = create_scratch_dir(spark, "walkthrough")
    extract_path = f"{scratch_dir}/extract"
    collection_path = f"{scratch_dir}/collection"
    run(
        spark,
        "extract",
        source=tables.feed_as_csv(),
        destination=extract_path,
        single_file=False,
    )
    n_loaded = (
        lit(load(spark, extract_path, collection_path).rows().count())
        .cast("bigint")
        .alias("n_loaded")
    )
    options = {**asdict(WALKTHROUGH_PERIOD), **asdict(WALKTHROUGH_SIZES)}
    trends_df = run(
        spark,
        "trend",
        collection=collection_path,
        stop_words=tables.stop_words,
        **options,
    ).rows
    return trends_df.select(
        "topic",
        "keywords",
        "weights",
        n_loaded,
        *trends_df.drop("topic", "keywords", "weights").columns,
    )


def requested_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend report for every valid request in the queue."""
    tables = Tables(spark, data_dir)
    return trends.serve_requests(
        tables.read("run_requests"), tables.texts, tables.stop_words
    )


def fit_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model to November 2018 and return each topic's full term distribution."""
    tables = Tables(spark, data_dir)
    return fit_topics(
        tables.texts.filter(TREND_PERIOD.holds()), tables.stop_words
    ).term_weights(spark)


def fit_topic_model_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five topics to the whole collection in mini-batches and return their term distributions."""
    tables = Tables(spark, data_dir)
    model = fit_online(tables.dated_texts, tables.stop_words)
    return (
        model.term_weights(spark)
        .drop("topic_share")
        .withColumn("n_fitted", lit(model.n_fitted).cast("bigint"))
    )


def repeatable_topic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the 2018 topics with deterministic initialization, so any implementation of the algorithm reproduces them."""
    tables = Tables(spark, data_dir)
    model = fit_with_round_robin_init(
        tables.texts.filter(EXTRACT_PERIOD.holds()), tables.stop_words
    )
    weights = model.term_weights(spark).filter(col("weight") > 0)
    top_terms = top_n_per_group(
        weights,
        ["topic"],
        [round_score("weight", 9).desc(), "term"],
        DEFAULT_SIZES.n_words,
        "word_rank",
    )
    return top_terms.select("topic", "word_rank", "term", "weight")


def article_topic_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 2018 article's distribution over that year's five topics."""
    tables = Tables(spark, data_dir)
    articles = tables.texts.filter(EXTRACT_PERIOD.holds())
    return reports.article_mixtures(fit_topics(articles, tables.stop_words), articles)


def infer_loaded_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each incoming article's dominant topic using a saved model fitted to the collection."""
    tables = Tables(spark, data_dir)
    store = Store(spark, create_scratch_dir(spark, "model"))
    with store.change():
        fit_topics(tables.dated_texts, tables.stop_words).save(store)
    return reports.assign_dominant_topics(
        load_topics(store), tables.deliveries, "row_id"
    )


def monthly_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save five topics per month, then return the saved topics."""
    tables = Tables(spark, data_dir)
    saved_topics = trends.discover_monthly_topics(
        tables.texts, tables.stop_words, create_scratch_dir(spark, "topics")
    )
    month = col("start_date").alias("month_start")
    return reports.explode_topic_words(saved_topics).select(
        month, "topic", "word_rank", "word", "weight", "n_fitted"
    )


def refresh_saved_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's saved topics and articles after upserting the load batches, flagging refitted months."""
    tables = Tables(spark, data_dir)
    collection = tables.articles_as_collection()
    saved_trends = SavedTrends(
        spark, create_scratch_dir(spark, "trends"), tables.stop_words
    )
    saved_trends.refresh(collection)
    initial_revision = collection.revision
    collection.upsert(tables.loads)
    saved_trends.refresh(collection)
    is_refitted = (col("fitted_revision") > initial_revision).alias("is_refitted")
    return saved_trends.read().select(
        "month_start", "topic", is_refitted, *trends.TREND_COLUMNS[1:]
    )


def section_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five topics per section and return their top words."""
    tables = Tables(spark, data_dir)
    sizes = DEFAULT_SIZES
    topics = reports.topics_by_section(
        tables.dated_texts, tables.stop_words, sizes.n_topics, sizes.n_words
    )
    return reports.explode_topic_words(topics).select(
        "section", "topic", "word_rank", "word", "weight", "n_fitted"
    )


def topic_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly prevalence of five topics fitted to the whole collection."""
    tables = Tables(spark, data_dir)
    return reports.monthly_prevalence(
        fit_topics(tables.dated_texts, tables.stop_words), tables.texts
    )


def choose_topic_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit models with 3, 5, 8 and 12 topics to November 2018 and identify the most coherent."""
    tables = Tables(spark, data_dir)
    return evaluation.compare_topic_counts(
        tables.texts, tables.stop_words, TREND_PERIOD
    )


def topic_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which November 2018 topics recur across three fits with different random initializations."""
    tables = Tables(spark, data_dir)
    return evaluation.stability(
        tables.texts.filter(TREND_PERIOD.holds()), tables.stop_words
    )


def empty_token_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit November 2018 keeping the empty token from repeated whitespace, and report its contribution to each topic."""
    tables = Tables(spark, data_dir)
    return evaluation.empty_term_effect(
        tables.texts.filter(TREND_PERIOD.holds()), tables.stop_words
    )


def topic_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each later month's perplexity under the May 2018 model, and whether a refit is needed."""
    tables = Tables(spark, data_dir)
    return evaluation.drift(tables.texts, tables.stop_words, WALKTHROUGH_PERIOD)


def evolving_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's topics with their origin and subsequent evolution."""
    tables = Tables(spark, data_dir)
    return topic_evolution(tables.texts, tables.stop_words)
