"""Fit one or more topic models, keeping their state on the executors from the first iteration to the stored result.

Each model's articles are partitioned into *shards* with a bounded workload. A single-shard model runs all iterations
within one task. A multi-shard model shuffles and sums its term totals after each iteration without moving its articles.
"""

from __future__ import annotations

import time
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce
from itertools import accumulate
from operator import add, itemgetter
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    struct,
    try_divide,
)

from broadsheet.kernels import shards
from broadsheet.operators.ranking import top_n_per_group
from broadsheet.runtime import create_local_df, materialize, stored
from broadsheet.topics.corpus import Corpus, GroupTerms
from broadsheet.topics.model import WEIGHT_DECIMALS, Topic, TopicModel
from broadsheet.topics.table_model import TableModel
from broadsheet.topics.tasks import single_model_shard_count, shard_count, task_count

if TYPE_CHECKING:
    from broadsheet.topics.em import FitSpec

EXCHANGES_PER_CHECKPOINT = 5

_SHARD_ASSIGNMENT_SCHEMA = "`group` string, model bigint, first_shard int"


@dataclass(frozen=True, eq=False)
class StoredModel(TableModel):
    """A model that is small enough to broadcast, but is collected to the driver only when it is applied.

    ``wave_weights`` returns ``group``, ``topic``, ``term`` and ``weight`` for all models in its batch, in one scan.
    """

    vocabulary: GroupTerms
    list_topics: Callable[[int], list[Topic]]
    wave_weights: Callable[[], DataFrame]

    @property
    def terms(self) -> pa.Array:
        return self.vocabulary.terms

    @property
    def idf(self) -> np.ndarray:
        return self.vocabulary.idf

    @cached_property
    def totals(self) -> np.ndarray:
        """The topic-term matrix, in the same layout as ``TopicModel.totals``."""
        totals = (
            self.table.select("term", "totals")
            .toArrow()
            .sort_by("term")["totals"]
            .combine_chunks()
        )
        return totals.flatten().to_numpy().reshape(-1, self.n_topics).T.copy()

    def topics(self, n_words: int) -> list[Topic]:
        return self.list_topics(n_words)

    def apply(self, articles: DataFrame) -> DataFrame:
        return TopicModel(self.terms, self.idf, self.totals, self.n_fitted).apply(
            articles
        )


def fit_in_shards(
    corpus: Corpus, vocabularies: dict[FitSpec, GroupTerms], iterations: int
) -> dict[FitSpec, StoredModel]:
    """Fit each model on its group's vocabulary. The top words of all models are computed in a single job."""
    start_time = time.perf_counter()
    table = _compute_term_totals(corpus, vocabularies, iterations)
    elapsed = time.perf_counter() - start_time
    cells = table.select("model", "term", posexplode("totals").alias("place", "total"))
    mass_rows = sorted(cells.groupBy("model", "place").agg(F.sum("total")).collect())
    masses_by_model = defaultdict(list)
    for model_id, _, mass in mass_rows:
        masses_by_model[model_id].append(mass)

    @cache
    def collect_top_words(n_words: int) -> dict[int, dict[int, Topic]]:
        mass_df = broadcast(
            create_local_df(
                corpus.spark, mass_rows, "model bigint, place int, mass double"
            )
        )
        weight = F.round(try_divide("total", "mass"), WEIGHT_DECIMALS)
        weights = cells.join(mass_df, ["model", "place"]).withColumn("weight", weight)
        top_terms = top_n_per_group(
            weights, ["model", "place"], [desc("weight"), "term"], n_words, "rank"
        )
        topics_by_model = defaultdict(dict)
        for row in sorted(
            top_terms.filter("weight > 0")
            .select("model", "place", "rank", "term", "weight")
            .collect()
        ):
            topic = topics_by_model[row.model].setdefault(
                row.place, Topic(row.place + 1, [], [])
            )
            topic.words.append(row.term)
            topic.weights.append(row.weight)
        return topics_by_model

    def get_topics(model_id: int, n_words: int) -> list[Topic]:
        return list(collect_top_words(n_words)[model_id].values())

    def get_batch_weights() -> DataFrame:
        groups = [spec.group for spec in vocabularies]
        rows = [
            (model_id, topic_index, mass, groups[model_id])
            for model_id, topic_index, mass in mass_rows
        ]
        mass_df = create_local_df(
            corpus.spark, rows, "model bigint, place int, mass double, `group` string"
        )
        topic = (col("place") + 1).alias("topic")
        weight = (col("total") / col("mass")).alias("weight")
        return cells.join(broadcast(mass_df), ["model", "place"]).select(
            "group", topic, "term", weight
        )

    def build_model(model_id: int, vocab: GroupTerms) -> StoredModel:
        model_df = table.filter(col("model") == model_id).drop("model")
        masses = np.array(masses_by_model[model_id])
        list_topics = partial(get_topics, model_id)
        return StoredModel(
            model_df,
            masses,
            len(vocab.terms),
            vocab.n_docs,
            elapsed,
            vocab,
            list_topics,
            get_batch_weights,
        )

    return {
        spec: build_model(model_id, vocab)
        for model_id, (spec, vocab) in enumerate(vocabularies.items())
    }


def _compute_term_totals(
    corpus: Corpus, vocabularies: dict[FitSpec, GroupTerms], iterations: int
) -> DataFrame:
    spark = corpus.spark
    plans = []
    small_models = {}
    large_models = []
    n_shards = 0
    for model_id, (spec, vocab) in enumerate(vocabularies.items()):
        n_cells = spec.n_topics * vocab.n_entries
        n_model_shards = (
            shard_count(n_cells)
            if len(vocabularies) > 1
            else single_model_shard_count(
                spark, n_cells, spec.n_topics * len(vocab.idf)
            )
        )
        shard_ids = range(n_shards, n_shards + n_model_shards)
        plans.append((vocab.terms, vocab.idf, spec.n_topics, spec.seed, shard_ids))
        if len(shard_ids) == 1:
            small_models[spec.group, model_id] = n_cells
        else:
            large_models.append((spec.group, model_id, shard_ids.start))
            n_shards = shard_ids.stop
    shared = spark.sparkContext.broadcast(plans)
    totals_dfs = []
    if small_models:
        # Assign small models to tasks by cumulative cell count, so that tasks are roughly balanced.
        *offsets, n_cells = accumulate(small_models.values(), initial=0)
        n_tasks = task_count(spark, n_cells)
        assignments = [
            (*key, offset * n_tasks // n_cells)
            for key, offset in zip(small_models, offsets, strict=True)
        ]
        fit_partition = partial(
            shards.fit_in_place, shared=shared, iterations=iterations
        )
        partitioned = _pair_articles_with_models(corpus, assignments).repartitionById(
            n_tasks, "first_shard"
        )
        totals_dfs.append(partitioned.mapInArrow(fit_partition, shards.TOTALS_SCHEMA))
    if large_models:
        totals_dfs.append(
            _fit_by_exchange(
                _pair_articles_with_models(corpus, large_models),
                n_shards,
                shared,
                iterations,
            )
        )
    table = stored(reduce(DataFrame.union, totals_dfs), "topics")
    shared.unpersist()
    return table


def _pair_articles_with_models(corpus: Corpus, assignments: list[tuple]) -> DataFrame:
    """Return one row per article and ``model`` of its group. The join is skipped when there is only one group."""
    groups = {group for group, *_ in assignments}
    if len(groups) == 1:
        literals = inline(array(*(struct(*map(lit, ids)) for _, *ids in assignments)))
        group_articles = corpus.articles.filter(col("group") == groups.pop())
        joined = group_articles.select("*", literals.alias("model", "first_shard"))
    else:
        joined = corpus.articles.join(
            broadcast(
                create_local_df(corpus.spark, assignments, _SHARD_ASSIGNMENT_SCHEMA)
            ),
            "group",
        )
    init_columns = ["first_topic"] if "first_topic" in joined.columns else []
    return joined.select(
        "first_shard", "model", lower("body_text").alias("text"), *init_columns
    )


def _fit_by_exchange(
    articles: DataFrame, n_shards: int, shared: Broadcast, iterations: int
) -> DataFrame:
    """Fit multi-shard models, shuffling their term totals after each iteration.

    Totals and blocks are co-partitioned, so their union pairs them by shard without shuffling the blocks.
    Checkpoints truncate the lineage and allow the shuffle files of earlier iterations to be cleaned up.
    """
    packed = articles.mapInArrow(
        partial(shards.pack, shared=shared), "shard bigint, model bigint, block binary"
    )
    packed = materialize(packed.withColumn("number", monotonically_increasing_id()))
    blocks = (
        packed.rdd.map(shards.by_shard)
        .partitionBy(n_shards)
        .persist(StorageLevel.DISK_ONLY)
    )
    update_shard, route_totals = (
        partial(step, shared=shared) for step in (shards.split_shard, shards.addressed)
    )
    merged = blocks.context.emptyRDD()
    for iteration in range(iterations + 1):
        shard_totals = merged.flatMap(route_totals).partitionBy(n_shards)
        if iteration and iteration % EXCHANGES_PER_CHECKPOINT == 0:
            shard_totals.checkpoint()
            shard_totals.count()
            merged.cleanShuffleDependencies()
        merged = (
            shard_totals.union(blocks)
            .mapPartitions(update_shard)
            .reduceByKey(add, n_shards, itemgetter(0))
        )
    final_rdd = merged.flatMap(shards.final_totals)
    totals = materialize(
        articles.sparkSession.createDataFrame(
            final_rdd, "model bigint, shard bigint, totals binary"
        )
    )
    blocks.unpersist()
    merged.cleanShuffleDependencies()
    return totals.mapInArrow(
        partial(shards.unpack_totals, shared=shared), shards.TOTALS_SCHEMA
    )
