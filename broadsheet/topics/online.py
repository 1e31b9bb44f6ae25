"""Fit and update LDA topics in mini-batches, using online variational inference (Hoffman, Blei and Bach, 2010).

No per-article state is kept between updates, and each update reads only its own mini-batch from shared
storage, so the data need not fit in cluster memory and a large corpus takes only one pass.
"""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Collection
from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, lower, pmod, xxhash64

from broadsheet.files import HadoopDirectory
from broadsheet.kernels import lda
from broadsheet.operators.articles import filter_has_body
from broadsheet.options import DEFAULT_SIZES, require_positive_int
from broadsheet.runtime import create_scratch_dir, tuned
from broadsheet.topics.corpus import WHOLE_CORPUS_GROUP, Corpus
from broadsheet.topics.em import DEFAULT_SEED
from broadsheet.topics.model import TopicModel
from broadsheet.topics.shards import StoredModel
from broadsheet.topics.tasks import BLOCK_TRANSFER, task_count, total

logger = logging.getLogger(__name__)

BATCH_ARTICLES = 1000
MIN_UPDATES = 20
# Default cap on mini-batches per pass, because updates run sequentially and each transfers the whole model.
MAX_BATCHES = 32
ARTICLE_ITERATIONS = 10
# Dirichlet priors on the document-topic and topic-term distributions.
ARTICLE_PRIOR = 1.0
TERM_PRIOR = 1.0
# Update t moves the topics towards its mini-batch estimate with learning rate t ** -LEARNING_DECAY.
LEARNING_DECAY = 0.51


def fit_online(
    articles: DataFrame,
    stop_words: Collection[str],
    n_topics: int = DEFAULT_SIZES.n_topics,
    seed: int = DEFAULT_SEED,
    batch_size: int | None = None,
    passes: int = 1,
    min_updates: int = MIN_UPDATES,
    **vocabulary_options,
) -> TopicModel:
    """Fit one model with an update per mini-batch of roughly ``batch_size`` articles, regardless of corpus size.

    Each of the ``passes`` uses every article, and full passes are added until ``min_updates`` is reached.
    ``batch_size`` defaults to ``BATCH_ARTICLES`` or the article count divided by ``MAX_BATCHES``, whichever is
    larger. A larger corpus then uses more tasks per update rather than more updates.
    """
    min_batch_size = BATCH_ARTICLES if batch_size is None else batch_size
    for name, value in {
        "n_topics": n_topics,
        "batch_size": min_batch_size,
        "passes": passes,
    }.items():
        require_positive_int(name, value)
    spark = articles.sparkSession
    corpus = Corpus.of(articles, stop_words, **vocabulary_options)
    vocabulary = corpus.fetch([WHOLE_CORPUS_GROUP]).get(WHOLE_CORPUS_GROUP)
    if vocabulary is None:
        return TopicModel.empty(n_topics, corpus.articles.count())

    start_time = time.perf_counter()
    initial_weights = lda.init_topic_term_weights(n_topics, len(vocabulary.terms), seed)
    totals = vocabulary.mass * initial_weights / initial_weights.sum(axis=0)
    model = TopicModel(vocabulary.terms, vocabulary.idf, totals, vocabulary.n_docs)
    n_batches = math.ceil(vocabulary.n_docs / min_batch_size)
    if batch_size is None:
        n_batches = min(n_batches, MAX_BATCHES)
    blocks = _pack_blocks(
        corpus.articles, model, pmod(xxhash64("id", lit(seed)), lit(n_batches))
    )
    path = f"{create_scratch_dir(spark, 'mini-batches')}/blocks"
    # Small row groups let a mini-batch's file be split across many tasks.
    write_options = {
        "parquet.block.size": 1 << 20,
        "parquet.page.size.row.check.min": 10,
    }
    blocks.hint("rebalance", "mini_batch").write.options(**write_options).partitionBy(
        "mini_batch"
    ).parquet(path)
    blocks_dir = HadoopDirectory(spark, path)

    n_tasks = task_count(
        spark, ARTICLE_ITERATIONS * n_topics * vocabulary.n_entries // n_batches
    )
    for update in range(n_batches * max(passes, math.ceil(min_updates / n_batches))):
        if blocks_dir.holds(partition := f"mini_batch={update % n_batches}"):
            batch_totals = _expected_totals(
                spark.read.schema("block binary").parquet(f"{path}/{partition}"),
                model,
                n_tasks,
            )
            learning_rate = (update + 1) ** -LEARNING_DECAY
            scale = vocabulary.mass.sum() / batch_totals.sum()
            model = replace(
                model,
                totals=(1 - learning_rate) * model.totals
                + learning_rate * scale * batch_totals,
            )
    elapsed_seconds = time.perf_counter() - start_time
    logger.info(
        "Trained a topic model online on %d articles in %.2f s",
        vocabulary.n_docs,
        elapsed_seconds,
    )
    return replace(model, training_seconds=elapsed_seconds)


def update_online(
    model: TopicModel | StoredModel, articles: DataFrame, retention: float = 1.0
) -> TopicModel:
    """Update a model with new articles, using the current topics as the prior (Broderick et al., 2013).

    The vocabulary is unchanged. A ``retention`` below 1 decays the weight of earlier articles on each update.
    """
    model = TopicModel(
        model.terms, model.idf, model.totals, model.n_fitted, model.training_seconds
    )
    new_articles = filter_has_body(articles)
    n_new = new_articles.count()
    if model.is_empty or not n_new:
        return model
    new_totals = _expected_totals(
        _pack_blocks(new_articles, model, lit(0)),
        model,
        new_articles.rdd.getNumPartitions(),
    )
    return replace(
        model,
        totals=retention * model.totals + new_totals,
        n_fitted=model.n_fitted + n_new,
    )


def _pack_blocks(
    articles: DataFrame, model: TopicModel, mini_batch: Column
) -> DataFrame:
    lexicon_bc = articles.sparkSession.sparkContext.broadcast(model.lexicon)
    pack = partial(lda.pack_mini_batches, shared=lexicon_bc, n_topics=model.n_topics)
    texts = articles.select(
        mini_batch.alias("mini_batch"), lower("body_text").alias("text")
    )
    return texts.mapInArrow(pack, "mini_batch bigint, block binary")


def _expected_totals(blocks: DataFrame, model: TopicModel, n_tasks: int) -> np.ndarray:
    spark = blocks.sparkSession
    posterior = model.totals + TERM_PRIOR
    topic_term_weights = lda.exp_digamma(posterior) / lda.exp_digamma(
        posterior.sum(axis=1, keepdims=True)
    )
    model_bc = spark.sparkContext.broadcast((model.idf, topic_term_weights))
    e_step = partial(
        lda.variational_step,
        shared=model_bc,
        prior=ARTICLE_PRIOR,
        iterations=ARTICLE_ITERATIONS,
    )
    with tuned(spark, BLOCK_TRANSFER):
        partial_totals = (
            blocks.select("block")
            .coalesce(n_tasks)
            .mapInArrow(e_step, lda.STATE_SCHEMA)
        )
        totals = total(partial_totals, n_tasks, model.totals.shape)
    model_bc.destroy()
    return totals
