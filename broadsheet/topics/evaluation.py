"""Evaluate topic models: topic count selection, stability across seeds and drift detection."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    avg,
    coalesce,
    col,
    exp,
    explode,
    lit,
    pmod,
    rank,
    try_divide,
    when,
    xxhash64,
)

from broadsheet.functions.scores import round_score
from broadsheet.functions.tokens import terms
from broadsheet.kernels.lda import TERM_SMOOTHING
from broadsheet.operators.articles import add_month_start, filter_has_body
from broadsheet.operators.topic_reports import coherence
from broadsheet.options import DEFAULT_SIZES, Period, day_literal
from broadsheet.runtime import materialize
from broadsheet.topics.corpus import WHOLE_CORPUS_GROUP, Corpus
from broadsheet.topics.em import DEFAULT_SEED, FitSpec, fit_in_batches, fit_topics
from broadsheet.topics.model import FittedTopics, TopicModel
from broadsheet.topics.reports import (
    fit_each_group,
    build_topic_table,
    build_topic_table_from_batches,
)


def _fit_and_list_topics(
    articles: DataFrame,
    stop_words: Collection[str],
    specs: Sequence[FitSpec],
    n_words: int,
) -> DataFrame:
    """Fit several models, sharing one vocabulary and the passes over the articles, and return their topics."""
    corpus = Corpus.of(articles, stop_words)
    sized_specs = [
        (spec, size)
        for _, size in corpus.vocabulary_sizes().collect()
        for spec in specs
    ]
    topics = build_topic_table_from_batches(
        corpus.spark, fit_in_batches(corpus, sized_specs), n_words
    )
    return topics.withColumn("keywords", array_join("words", " "))


def compare_topic_counts(
    articles: DataFrame,
    stop_words: Collection[str],
    period: Period,
    topic_counts: Sequence[int] = (3, 5, 8, 12),
    n_words: int = DEFAULT_SIZES.n_words,
) -> DataFrame:
    """Fit one model per topic count on a period, and flag the one with the highest mean keyword coherence."""
    period_articles = articles.filter(period.holds())
    fitted = _fit_and_list_topics(
        period_articles,
        stop_words,
        [FitSpec(n_topics=count) for count in topic_counts],
        n_words,
    )
    topics = fitted.withColumns(
        {
            "topic_id": col("n_topics").cast("bigint") * max(topic_counts)
            + col("topic"),
            "start_date": day_literal(period.start),
            "end_date": day_literal(period.end),
        }
    )
    scored = topics.join(coherence(period_articles, topics), "topic_id").fillna(
        {"coherence": -1.0}
    )
    # These windows process only one row per fitted topic.
    averaged = scored.withColumn(
        "model_coherence", avg("coherence").over(Window.partitionBy("n_topics"))
    )
    is_best = (
        rank().over(Window.orderBy(round_score("model_coherence").desc(), "n_topics"))
        == 1
    )
    return averaged.select(
        "n_topics",
        "topic",
        "keywords",
        "coherence",
        "model_coherence",
        is_best.alias("is_best"),
        "n_fitted",
    )


def stability(
    articles: DataFrame,
    stop_words: Collection[str],
    n_runs: int = 3,
    n_topics: int = DEFAULT_SIZES.n_topics,
    n_words: int = DEFAULT_SIZES.n_words,
) -> DataFrame:
    """Fit with several seeds and average each topic's best keyword Jaccard similarity with each other run."""
    if n_runs < 2:
        raise ValueError("stability needs at least two runs")
    specs = [
        FitSpec(n_topics=n_topics, seed=DEFAULT_SEED + run) for run in range(n_runs)
    ]
    run_no = (col("seed") - DEFAULT_SEED + 1).cast("int")
    topics = _fit_and_list_topics(articles, stop_words, specs, n_words).withColumn(
        "run_no", run_no
    )

    words = topics.select(
        "run_no", "topic", F.size("words").alias("size"), explode("words").alias("word")
    )
    other_words = words.toDF("other_run", "other_topic", "other_size", "word")
    n_shared = F.count("*")
    stability_scores = (
        words.join(other_words, "word")
        .filter(col("run_no") != col("other_run"))
        .groupBy("run_no", "topic", "other_run", "other_topic")
        .agg(
            (n_shared / (F.max(col("size") + col("other_size")) - n_shared)).alias(
                "jaccard"
            )
        )
        .groupBy("run_no", "topic", "other_run")
        .agg(F.max("jaccard").alias("jaccard"))
        .groupBy("run_no", "topic")
        .agg((F.sum("jaccard") / (n_runs - 1)).alias("stability"))
    )
    scored = topics.join(stability_scores, ["run_no", "topic"], "left").fillna(
        {"stability": 0.0}
    )
    return scored.select("run_no", "topic", "keywords", "stability", "n_fitted")


def drift(
    articles: DataFrame,
    stop_words: Collection[str],
    period: Period,
    n_topics: int = DEFAULT_SIZES.n_topics,
    tolerance: float = 0.1,
    n_folds: int = 5,
) -> DataFrame:
    """Measure how well a model trained on ``period`` fits each later month.

    ``perplexity`` covers all terms, weighted by TF-IDF as in training. Out-of-vocabulary terms are weighted as if
    their document frequency were zero, and get their probability from the prior alone. ``unknown_share`` is the
    fraction of term occurrences that are out of vocabulary, and ``known_perplexity`` excludes them.

    Training articles always score better than unseen ones, so the baseline for ``perplexity_ratio`` is the period's
    cross-validated perplexity. ``needs_refit`` flags months that exceed the baseline by more than ``tolerance``,
    or all months if the period is too small to compute a baseline.
    """
    train_df = materialize(
        filter_has_body(articles).filter(period.holds()).select("id", "body_text")
    )
    fold = pmod(xxhash64("id"), lit(n_folds)).cast("string")
    # Each article is used to train the full model and every fold's model except its own.
    groups = array_remove(lit([WHOLE_CORPUS_GROUP, *map(str, range(n_folds))]), fold)
    corpus = Corpus.of(
        train_df.withColumn("group", explode(groups)), stop_words, col("group")
    )
    models = {
        spec.group: model
        for batch in fit_each_group(corpus, n_topics)
        for spec, model in batch.items()
    }
    full_model = models.pop(WHOLE_CORPUS_GROUP, TopicModel.empty(n_topics, 0))

    perplexity = exp(-try_divide(F.sum("all_log_likelihood"), F.sum("all_mass")))
    held_out = [
        _compute_likelihoods(model, train_df.filter(fold == group), stop_words)
        for group, model in models.items()
    ]
    baseline = (
        reduce(DataFrame.union, held_out).agg(perplexity).first()[0]
        if held_out
        else None
    )

    eval_df = filter_has_body(articles).filter(
        (col("published_date") >= day_literal(period.end))
        & lit(not full_model.is_empty)
    )
    by_month = _compute_likelihoods(
        full_model,
        add_month_start(eval_df).select("month_start", "body_text"),
        stop_words,
    ).groupBy("month_start")
    monthly_metrics = by_month.agg(
        F.count("*").alias("n_articles"),
        (1 - try_divide(F.sum("n_known"), F.sum("n_terms"))).alias("unknown_share"),
        exp(-try_divide(F.sum("log_likelihood"), F.sum("mass"))).alias(
            "known_perplexity"
        ),
        perplexity.alias("perplexity"),
    )
    ratio = col("perplexity") / lit(baseline).cast("double")
    return monthly_metrics.select(
        day_literal(period.start).alias("fitted_from"),
        "*",
        ratio.alias("perplexity_ratio"),
        coalesce(ratio > 1 + tolerance, lit(baseline is None)).alias("needs_refit"),
    )


def empty_term_effect(
    articles: DataFrame,
    stop_words: Collection[str],
    n_topics: int = DEFAULT_SIZES.n_topics,
    n_words: int = DEFAULT_SIZES.n_words,
) -> DataFrame:
    """Fit topics including the empty term produced by repeated whitespace, and report its weight in each topic.

    Each row has a topic's ``words``, ``weights``, ``topic_share`` of total TF-IDF and ``empty_weight``. ``n_empty``
    counts the empty term's occurrences in the articles, and ``empty_share`` is its fraction of total TF-IDF.
    """
    spark = articles.sparkSession
    model = fit_topics(articles, stop_words, n_topics, keep_empty=True)
    empty_terms = F.filter(terms(stop_words, keep_empty=True), lambda term: term == "")
    n_empty = articles.agg(F.sum(array_size(empty_terms))).first()[0] or 0
    shares = model.term_weights(spark).groupBy("topic", "topic_share")
    shares = shares.agg(
        F.sum(when(col("term") == "", col("weight")).otherwise(0.0)).alias(
            "empty_weight"
        )
    )
    # This window processes only one row per topic.
    empty_share = F.sum(col("topic_share") * col("empty_weight")).over(
        Window.partitionBy("group")
    )
    topics = build_topic_table(
        spark, {FitSpec(n_topics=n_topics): model}, n_words
    ).join(shares, "topic")
    topic_metrics = topics.withColumns(
        {"n_empty": lit(n_empty).cast("bigint"), "empty_share": empty_share}
    )
    return topic_metrics.select(
        "topic",
        "words",
        "weights",
        "topic_share",
        "empty_weight",
        "n_empty",
        "empty_share",
        "n_fitted",
    )


def _compute_likelihoods(
    model: FittedTopics, articles: DataFrame, stop_words: Collection[str]
) -> DataFrame:
    """Apply the model and add ``n_terms``, ``all_mass`` and ``all_log_likelihood``, which include unknown terms."""
    inferred = model.apply(
        articles.withColumn(
            "n_terms", F.size(terms({*stop_words, *model.weightless_terms()}))
        )
    )
    unknown_mass = (col("n_terms") - col("n_known")) * math.log(model.n_fitted + 1)
    unknown_probability = TERM_SMOOTHING / (
        model.masses.mean() + TERM_SMOOTHING * (model.n_terms + 1)
    )
    return inferred.withColumns(
        {
            "all_mass": col("mass") + unknown_mass,
            "all_log_likelihood": col("log_likelihood")
            + unknown_mass * math.log(unknown_probability),
        }
    )
