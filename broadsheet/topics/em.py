"""Fit LDA topics to TF-IDF by expectation maximisation (MAP form; Asuncion et al., 2009).

Articles are cached on the executors as packed sparse blocks, together with their document-topic totals. Each
iteration broadcasts the topics, updates every block and sums the per-task term totals, so iterations never shuffle
articles and are unaffected by term or group skew. This suits a single small model. Larger models, and multiple models
such as one per month, are fitted in ``shards`` instead, where the topics stay on the executors between iterations.

Random initialisation is per term rather than per row, so the topics do not depend on how the data is partitioned.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower
from pyspark.sql.types import StructType

from broadsheet.kernels import lda
from broadsheet.operators.vocabulary import assign_document_numbers
from broadsheet.options import DEFAULT_SIZES, require_positive_int
from broadsheet.runtime import materialize, tuned
from broadsheet.sources.store import Store
from broadsheet.topics.corpus import WHOLE_CORPUS_GROUP, Corpus, GroupTerms
from broadsheet.topics.model import FittedTopics, TopicModel
from broadsheet.topics.shards import fit_in_shards
from broadsheet.topics.table_model import TableModel, fit_as_table
from broadsheet.topics.tasks import BLOCK_TRANSFER, task_count, total

logger = logging.getLogger(__name__)

DEFAULT_SEED = 42
ITERATIONS = 20
CHECKPOINT_INTERVAL = 10
# Models are batched together as long as their broadcast topic-term matrix stays within 64 MB.
WAVE_CELLS = 8 << 20
# A single model may use 128 MB, or 64 topics over a full vocabulary. Larger models are stored as tables.
MAX_MODEL_CELLS = 16 << 20
# Limit on the total bytes collected to the driver across iterations. Above it, a model is collected only for inference.
MAX_FETCHED_BYTES = 16 << 20


@dataclass(frozen=True)
class FitSpec:
    """The corpus group, number of topics and random seed of a model to fit."""

    group: str = WHOLE_CORPUS_GROUP
    n_topics: int = DEFAULT_SIZES.n_topics
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        require_positive_int("n_topics", self.n_topics)


def fit_topics(
    articles: DataFrame,
    stop_words: Collection[str],
    n_topics: int = DEFAULT_SIZES.n_topics,
    seed: int = DEFAULT_SEED,
    **vocabulary_options,
) -> FittedTopics:
    """Fit one model to the articles that have a body. The model is empty if they have no positive TF-IDF.

    ``vocabulary_options`` accepts ``max_terms`` and ``keep_empty``. Returns a ``TopicModel`` if the fit stays within
    ``MAX_FETCHED_BYTES``, and an equivalent table-backed model otherwise.
    """
    spec = FitSpec(WHOLE_CORPUS_GROUP, n_topics, seed)
    return _fit_whole_corpus(
        Corpus.of(articles, stop_words, **vocabulary_options), spec
    )


def fit_with_round_robin_init(
    articles: DataFrame,
    stop_words: Collection[str],
    n_topics: int = DEFAULT_SIZES.n_topics,
) -> FittedTopics:
    """Fit like ``fit_topics`` but without randomness, assigning initial topics round-robin in article id order."""
    spec = FitSpec(WHOLE_CORPUS_GROUP, n_topics)
    corpus = Corpus.of(articles, stop_words)
    initial_topics = assign_document_numbers(articles).select(
        "id", (col("doc_no") % n_topics).alias("first_topic")
    )
    return _fit_whole_corpus(
        replace(
            corpus, articles=corpus.articles.join(initial_topics.hint("merge"), "id")
        ),
        spec,
    )


def load_topics(store: Store) -> FittedTopics:
    """Load a saved model of any size. Models above ``MAX_MODEL_CELLS`` stay in the store and are read as tables."""
    model_df = store.read("model")
    if model_df.count() * store.notes["n_topics"] > MAX_MODEL_CELLS:
        return TableModel.of(model_df, store.notes["n_fitted"])
    return TopicModel.load(store)


def _fit_whole_corpus(corpus: Corpus, spec: FitSpec) -> FittedTopics:
    cap_within_limit = (
        corpus.max_terms is not None
        and spec.n_topics * corpus.max_terms <= MAX_MODEL_CELLS
    )
    sizes = (
        [corpus.max_terms]
        if cap_within_limit
        else [row["size"] for row in corpus.vocabulary_sizes().collect()]
    )
    models = next(fit_in_batches(corpus, [(spec, size) for size in sizes]), {})
    return models.get(spec) or TopicModel.empty(spec.n_topics, corpus.articles.count())


def fit_in_batches(
    corpus: Corpus, sized_specs: Iterable[tuple[FitSpec, int]]
) -> Iterator[dict[FitSpec, FittedTopics]]:
    """Fit a model for each (spec, vocabulary size) pair, in batches limited by ``WAVE_CELLS``.

    With multiple batches, the corpus is first stored by group so that each batch reads only its own articles.
    """
    batches = _batch_fits(sized_specs)
    first_batches = list(islice(batches, 2))
    stored_corpus = corpus.shelved() if len(first_batches) > 1 else None
    for specs, n_cells in chain(first_batches, batches):
        batch_corpus = (
            stored_corpus.narrowed({spec.group for spec in specs})
            if stored_corpus
            else corpus
        )
        if len(specs) == 1 and n_cells > MAX_MODEL_CELLS:
            yield {
                spec: fit_as_table(
                    batch_corpus, spec.group, spec.n_topics, spec.seed, ITERATIONS
                )
                for spec in specs
            }
        else:
            yield fit_model_batch(batch_corpus, specs, ITERATIONS)


def _batch_fits(
    sized_specs: Iterable[tuple[FitSpec, int]],
) -> Iterator[tuple[list[FitSpec], int]]:
    batch, n_terms, n_topics = [], 0, 0
    for spec, size in sized_specs:
        if batch and (n_terms + size) * max(n_topics, spec.n_topics) > min(
            WAVE_CELLS, MAX_MODEL_CELLS
        ):
            yield batch, n_terms * n_topics
            batch, n_terms, n_topics = [], 0, 0
        batch.append(spec)
        n_terms = n_terms + size
        n_topics = max(n_topics, spec.n_topics)
    if batch:
        yield batch, n_terms * n_topics


def fit_model_batch(
    corpus: Corpus, specs: Sequence[FitSpec], iterations: int = ITERATIONS
) -> dict[FitSpec, FittedTopics]:
    """Fit a batch of models in shared passes over the articles, skipping groups with no positive TF-IDF."""
    vocabularies = corpus.fetch(spec.group for spec in specs)
    terms_by_spec = {
        spec: vocabularies[spec.group] for spec in specs if spec.group in vocabularies
    }
    if not terms_by_spec:
        return {}
    start_time = time.perf_counter()
    (spec, terms), *others = terms_by_spec.items()
    if (
        others
        or (iterations + 1) * 8 * spec.n_topics * len(terms.terms) > MAX_FETCHED_BYTES
    ):
        models = fit_in_shards(corpus, terms_by_spec, iterations)
    else:
        totals = _run_em_iterations(corpus, spec, terms, iterations)
        models = {
            spec: TopicModel(
                terms.terms,
                terms.idf,
                totals,
                terms.n_docs,
                time.perf_counter() - start_time,
            )
        }
    elapsed_seconds = time.perf_counter() - start_time
    n_articles = sum(terms.n_docs for terms in vocabularies.values())
    logger.info(
        "Trained %d topic model(s) on %d articles in %.2f s",
        len(terms_by_spec),
        n_articles,
        elapsed_seconds,
    )
    return models


def _get_group_articles(corpus: Corpus, spec: FitSpec) -> DataFrame:
    """Return the articles in a model's group. Stop words can stay because the vocabularies already exclude them."""
    articles = corpus.articles.filter(col("group") == spec.group)
    init_cols = ["first_topic"] if "first_topic" in articles.columns else []
    constant_cols = [lit(0).alias("model"), lit(spec.n_topics).alias("n_topics")]
    return articles.select(*constant_cols, lower("body_text").alias("text"), *init_cols)


def _run_em_iterations(
    corpus: Corpus, spec: FitSpec, terms: GroupTerms, iterations: int
) -> np.ndarray:
    """Run EM and return the final topic-term totals.

    Each iteration's blocks are cached. A lost executor's blocks are recomputed from the last checkpoint, so
    broadcast variables are only unpersisted and never destroyed.
    """
    spark = corpus.spark
    schema = StructType.fromDDL(lda.STATE_SCHEMA)
    n_tasks = task_count(spark, spec.n_topics * terms.n_entries)
    shape = (spec.n_topics, len(terms.terms))
    lexicon = terms.terms, np.arange(len(terms.terms)), terms.idf
    model_bc = spark.sparkContext.broadcast(
        (lexicon, lda.init_topic_term_weights(*shape, spec.seed))
    )
    blocks = materialize(
        _get_group_articles(corpus, spec).mapInArrow(
            partial(lda.em_start, shared=model_bc), schema
        )
    )
    n_partitions = blocks.rdd.getNumPartitions()
    totals = total(blocks, n_partitions, shape)
    state = (
        blocks.coalesce(n_tasks)
        if n_tasks <= n_partitions
        else blocks.select("block").dropna().repartition(n_tasks)
    )
    with tuned(spark, BLOCK_TRANSFER):
        for iteration in range(1, iterations + 1):
            model_bc.unpersist()
            model_bc = spark.sparkContext.broadcast(
                (terms.idf, lda.smooth_topic_terms(totals))
            )
            previous, state = state, state.select("block").mapInArrow(
                partial(lda.em_iteration, shared=model_bc), schema
            )
            if iteration < iterations:
                state = (
                    state.persist()
                    if iteration % CHECKPOINT_INTERVAL
                    else materialize(state)
                )
            totals = total(state, n_tasks, shape)
            previous.unpersist()
    model_bc.unpersist()
    return totals
