"""Sharded expectation maximisation: topics stay on the executors, and only shards of the same model exchange totals."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext

from broadsheet.kernels import lda

TOTALS_SCHEMA = "model bigint, term string, idf double, totals array<double>"

# A block and the initial topic of each of its documents, or None for random initialisation.
InitializedBlock = tuple[lda.SparseBlock, np.ndarray | None]


class ModelSpec(NamedTuple):
    """Model metadata needed by tasks. The ``shared`` broadcast contains a list of these as plain tuples."""

    terms: pa.Array
    idf: np.ndarray
    n_topics: int
    seed: int
    shards: range

    def slots(self, shard: int) -> slice:
        """Return the slice of terms whose totals the shard aggregates."""
        index = self.shards.index(shard)
        n_terms = len(self.terms)
        n_shards = len(self.shards)
        return slice(index * n_terms // n_shards, (index + 1) * n_terms // n_shards)


def fit_in_place(
    batches: lda.Batches, shared: Broadcast, iterations: int
) -> lda.Batches:
    """Fit single-shard models within one task and yield ``TOTALS_SCHEMA`` batches.

    All of a model's documents (``model``, ``text``) must be in this partition.
    """
    blocks_by_model = defaultdict(list)
    for model, block in _build_blocks(batches, shared):
        blocks_by_model[model].append(block)
    for model, blocks in blocks_by_model.items():
        spec = ModelSpec(*shared.value[model])
        term_totals = None
        doc_totals = {}
        for _ in range(iterations + 1):
            term_totals, doc_totals = _recompute_totals(
                spec, enumerate(blocks), term_totals, doc_totals
            )
        yield _build_term_batch(model, spec, slice(None), term_totals)


def pack(batches: lda.Batches, shared: Broadcast) -> lda.Batches:
    """Pack documents (``model``, ``text``) into blocks and assign them round-robin to their model's shards."""
    counters = defaultdict(lambda: count(TaskContext.get().partitionId()))
    for model, (block, initial_topics) in _build_blocks(batches, shared):
        shards = ModelSpec(*shared.value[model]).shards
        blob = pickle.dumps((*block, initial_topics))
        yield pa.record_batch(
            {
                "shard": [shards[next(counters[model]) % len(shards)]],
                "model": [model],
                "block": [blob],
            }
        )


def by_shard(row: tuple) -> tuple:
    """Convert a block row to the common shard message format: ``(shard, ((model, kind), id, value))``."""
    shard, model, block, block_id = row
    return shard, ((model, "blocks"), block_id, block)


def split_shard(rows: Iterable[tuple], shared: Broadcast) -> Iterator[tuple]:
    """Yield a shard's updated document totals and slices of term totals, keyed by the shard that aggregates them.

    The previous totals must precede the blocks in ``rows``, so the blocks can be streamed one at a time.
    """
    received = defaultdict(dict)
    for (shard, (model, kind)), group in groupby(rows, lambda row: (row[0], row[1][0])):
        payloads = (message[1:] for _, message in group)
        if kind != "blocks":
            received[kind].update(payloads)
            continue
        spec, slices = ModelSpec(*shared.value[model]), received.pop("terms", None)
        term_totals = (
            np.hstack([slices.pop(owner) for owner in spec.shards]) if slices else None
        )
        blocks = ((block_id, _deserialize_block(blob)) for block_id, blob in payloads)
        term_totals, doc_totals = _recompute_totals(
            spec, blocks, term_totals, received["articles"].get(shard)
        )
        yield (shard, model, "articles"), doc_totals
        for owner in spec.shards:
            yield (owner, model, "terms"), term_totals[:, spec.slots(owner)].copy()


def addressed(merged: tuple, shared: Broadcast) -> list[tuple]:
    """Route document totals back to their shard, and each merged slice of term totals to all shards of its model."""
    (shard, model, kind), totals = merged
    target_shards = (
        ModelSpec(*shared.value[model]).shards if kind == "terms" else [shard]
    )
    return [(target, ((model, kind), shard, totals)) for target in target_shards]


def final_totals(merged: tuple) -> list[tuple]:
    (shard, model, kind), totals = merged
    return [(model, shard, totals.tobytes())] if kind == "terms" else []


def unpack_totals(batches: lda.Batches, shared: Broadcast) -> lda.Batches:
    """Deserialise the output of ``final_totals`` into ``TOTALS_SCHEMA`` batches."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        spec = ModelSpec(*shared.value[row["model"]])
        totals = np.frombuffer(row["totals"]).reshape(spec.n_topics, -1)
        yield _build_term_batch(row["model"], spec, spec.slots(row["shard"]), totals)


def _build_blocks(
    batches: Iterable[pa.RecordBatch], shared: Broadcast
) -> Iterator[tuple[int, InitializedBlock]]:
    for model, batch in lda.group_batches(batches, "model"):
        spec = ModelSpec(*shared.value[model])
        has_initial_topics = "first_topic" in batch.schema.names
        lexicon = spec.terms, np.arange(len(spec.terms)), spec.idf
        for rows, block in lda.vectorise(
            batch["text"], np.zeros(len(batch)), lexicon, spec.n_topics
        ):
            yield model, (
                block,
                batch["first_topic"].to_numpy()[rows] if has_initial_topics else None,
            )


def _deserialize_block(blob: bytes) -> InitializedBlock:
    *vectors, initial_topics = pickle.loads(blob)
    return lda.SparseBlock(*vectors), initial_topics


def _recompute_totals(
    spec: ModelSpec,
    blocks: Iterable[tuple[int, InitializedBlock]],
    term_totals: np.ndarray | None,
    doc_totals: dict | None,
) -> tuple[np.ndarray, dict]:
    """Run one EM iteration and return the topic-term totals and each block's document-topic totals.

    If ``term_totals`` is ``None``, compute the initial totals instead.
    """
    is_initial = term_totals is None
    term_weights = (
        lda.init_topic_term_weights(spec.n_topics, len(spec.terms), spec.seed)
        if is_initial
        else lda.smooth_topic_terms(term_totals)
    )
    new_term_totals = np.zeros(term_weights.shape)
    new_doc_totals = {}
    smoothing = lda.article_smoothing(spec.n_topics)
    for block_id, (block, initial_topics) in blocks:
        if not is_initial:
            doc_weights = doc_totals[block_id] + smoothing
        elif initial_topics is None:
            doc_weights = np.ones((spec.n_topics, len(block.lengths)))
        else:
            doc_weights = np.eye(spec.n_topics)[:, initial_topics]
        topic_counts = block.split(
            block.tfidf(spec.idf), doc_weights, term_weights.take(block.slots, axis=1)
        )
        block.add_per_slot(topic_counts, new_term_totals)
        new_doc_totals[block_id] = block.per_article(topic_counts)
    return new_term_totals, new_doc_totals


def _build_term_batch(
    model: int, spec: ModelSpec, slots: slice, totals: np.ndarray
) -> pa.RecordBatch:
    vocabulary = {
        "model": np.full(totals.shape[1], model),
        "term": spec.terms[slots],
        "idf": spec.idf[slots],
    }
    return pa.record_batch({**vocabulary, "totals": lda.matrix_to_list_array(totals.T)})
