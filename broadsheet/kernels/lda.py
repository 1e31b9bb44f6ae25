"""Block-level kernels for latent Dirichlet allocation (LDA).

Matrices have one row per topic. A *slot* is a term's column index.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

Batches = Iterator[pa.RecordBatch]
# The distinct terms; each slot's code, ``model * len(terms) + term``, in ascending order; and each slot's IDF.
Lexicon = tuple[pa.Array, np.ndarray, np.ndarray]

# Each row contains either a serialised block of documents or one task's partial topic-term sums.
STATE_SCHEMA = "block binary, sums binary"
FOLD_IN_SCHEMA = "shares array<double>, n_known int, mass double, log_likelihood double"
# Sized so that a block's working matrices fit in the CPU cache.
BLOCK_CELLS = 200_000
# The topic-term Dirichlet prior (1.1), minus 1 for MAP estimation.
TERM_SMOOTHING = 0.1


class SparseBlock(NamedTuple):
    """Sparse count vectors, stored as the number of entries per document and flat arrays of slots and counts."""

    lengths: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    def tfidf(self, idf: np.ndarray) -> np.ndarray:
        return self.counts * idf.take(self.slots)

    def split(
        self, values: np.ndarray, doc_weights: np.ndarray, entry_weights: np.ndarray
    ) -> np.ndarray:
        """Distribute each entry's value across topics in proportion to document weight times entry weight (E-step)."""
        topic_counts = np.repeat(doc_weights, self.lengths, axis=1)
        topic_counts *= entry_weights
        topic_counts *= values / topic_counts.sum(axis=0)
        return topic_counts

    def per_article(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.lengths) - self.lengths, axis=-1)

    def add_per_slot(self, topic_counts: np.ndarray, sums: np.ndarray) -> None:
        slots = self.slots.astype(np.intp)
        # Unpickled arrays have a copied dtype, which makes add.at 10x slower; the view restores the built-in dtype.
        for topic, values in enumerate(topic_counts.view(np.float64)):
            np.add.at(sums[topic], slots, values)


def article_smoothing(n_topics: int) -> float:
    """Return the document-topic Dirichlet prior (``50 / k + 1``), minus 1 for MAP estimation."""
    return 50 / n_topics


def smooth_topic_terms(totals: np.ndarray) -> np.ndarray:
    """Return each topic's term distribution, smoothed by the prior so that no term has zero probability."""
    smoothed = totals + TERM_SMOOTHING
    return smoothed / smoothed.sum(axis=1, keepdims=True)


def vectorise(
    texts: pa.Array, model_ids: np.ndarray, lexicon: Lexicon, n_topics: int
) -> Iterator[tuple[np.ndarray, SparseBlock]]:
    """Vectorise lowercased texts into ``(row indices, block)`` pairs, skipping texts with no positive TF-IDF."""
    terms, codes, idf = lexicon
    keep_empty = len(terms) > 0 and terms[0].as_py() == ""
    tokens = (
        _split_on_whitespace(texts) if keep_empty else pc.ascii_split_whitespace(texts)
    )
    term_ids = pc.index_in(tokens.flatten(), terms).fill_null(-1).to_numpy()
    pair_keys = (tokens.value_parent_indices().to_numpy() * len(terms) + term_ids)[
        term_ids >= 0
    ]
    if not len(pair_keys):
        return
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    row_ids, term_ids = np.divmod(pair_keys, len(terms))
    entry_codes = model_ids[row_ids].astype(np.int64) * len(terms) + term_ids
    slots = (
        entry_codes
        if len(codes) == codes[-1] + 1 == len(terms)
        else np.searchsorted(codes[:-1], entry_codes)
    )
    is_valid = (codes[slots] == entry_codes) & (idf[slots] > 0)
    slots = _downcast(slots[is_valid])
    counts = _downcast(counts[is_valid])

    rows, offsets, lengths = np.unique(
        row_ids[is_valid], return_index=True, return_counts=True
    )
    for start, stop in pairwise(
        [*np.unique(offsets * n_topics // BLOCK_CELLS, return_index=True)[1], len(rows)]
    ):
        entries = slice(offsets[start], offsets[stop - 1] + lengths[stop - 1])
        yield rows[start:stop], SparseBlock(
            lengths[start:stop], slots[entries], counts[entries]
        )


def em_start(batches: Batches, shared: Broadcast) -> Batches:
    """Pack documents (``model``, ``n_topics``, ``text``) into blocks and compute the initial EM state.

    Topics are assigned using the initial topic-term weights, unless a ``first_topic`` column hard-assigns each
    document to one topic.
    """
    lexicon, initial_weights = shared.value
    sums = np.zeros(initial_weights.shape)
    for n_topics, batch in group_batches(batches, "n_topics"):
        for rows, block in vectorise(
            batch["text"], batch["model"].to_numpy(), lexicon, n_topics
        ):
            if "first_topic" in batch.schema.names:
                doc_weights = np.eye(n_topics)[:, batch["first_topic"].to_numpy()[rows]]
            else:
                doc_weights = np.ones((n_topics, len(rows)))
            yield _em_update(block, lexicon[-1], doc_weights, initial_weights, sums)
    yield _serialize_partial_sums(sums)


def em_iteration(batches: Batches, shared: Broadcast) -> Batches:
    """Run one EM iteration on each block, using its previous document-topic totals and the smoothed topics."""
    idf, term_weights = shared.value
    sums = np.zeros(term_weights.shape)
    for *vectors, totals in _deserialize(batches, "block"):
        yield _em_update(
            SparseBlock(*vectors),
            idf,
            totals + article_smoothing(len(totals)),
            term_weights,
            sums,
        )
    yield _serialize_partial_sums(sums)


def _em_update(
    block: SparseBlock,
    idf: np.ndarray,
    doc_weights: np.ndarray,
    term_weights: np.ndarray,
    sums: np.ndarray,
) -> pa.RecordBatch:
    topic_counts = block.split(
        block.tfidf(idf),
        doc_weights,
        term_weights[: len(doc_weights)].take(block.slots, axis=1),
    )
    block.add_per_slot(topic_counts, sums)
    return pa.record_batch(
        {
            "block": _serialize((*block, block.per_article(topic_counts))),
            "sums": _serialize(None),
        }
    )


def init_topic_term_weights(
    n_topics: int, n_terms: int, seed: int, slots: slice = slice(None)
) -> np.ndarray:
    """Sample near-uniform initial topic-term weights for all terms, or only for ``slots``.

    The variance is low because training would stay stuck near a strongly skewed initialisation.
    """
    rng = np.random.default_rng(seed)
    return np.array(
        [rng.gamma(20.0, 1 / 20, n_terms)[slots].copy() for _ in range(n_topics)]
    )


def leaning_rows(
    batches: Batches, n_topics: int, n_terms: int, seed: int, n_slots: int
) -> Batches:
    """Yield ``init_topic_term_weights`` as (``slot``, ``side``) rows, for ``n_slots`` slots starting at each ``id``."""
    for start in (start for batch in batches for start in batch["id"].to_pylist()):
        weights = init_topic_term_weights(
            n_topics, n_terms, seed, slice(start, start + n_slots)
        ).T
        yield pa.record_batch(
            {
                "slot": start + np.arange(len(weights)),
                "side": matrix_to_list_array(weights),
            }
        )


def pack_mini_batches(batches: Batches, shared: Broadcast, n_topics: int) -> Batches:
    """Pack documents (``mini_batch``, ``text``) into blocks that each belong to one mini-batch."""
    for batch in batches:
        sorted_batch = batch.sort_by("mini_batch")
        mini_batch_ids = sorted_batch["mini_batch"].to_numpy()
        for rows, block in vectorise(
            sorted_batch["text"], np.zeros(len(batch)), shared.value, n_topics
        ):
            unique_ids, starts = np.unique(mini_batch_ids[rows], return_index=True)
            offsets = np.cumsum(block.lengths)[starts[1:] - 1]
            parts = (
                np.split(block.lengths, starts[1:]),
                np.split(block.slots, offsets),
                np.split(block.counts, offsets),
            )
            serialized = pa.concat_arrays(
                [_serialize(part) for part in zip(*parts, strict=True)]
            )
            yield pa.record_batch(
                {"mini_batch": unique_ids.astype(np.int64), "block": serialized}
            )


def variational_step(
    batches: Batches, shared: Broadcast, prior: float, iterations: int
) -> Batches:
    """Compute a mini-batch's expected topic-term totals, inferring each document's topics from scratch."""
    idf, term_weights = shared.value
    sums = np.zeros(term_weights.shape)
    for block in map(SparseBlock._make, _deserialize(batches, "block")):
        tfidf = block.tfidf(idf)
        entry_weights = term_weights.take(block.slots, axis=1)
        topic_counts = block.split(
            tfidf, np.ones((len(sums), len(block.lengths))), entry_weights
        )
        for _ in range(iterations):
            topic_counts = block.split(
                tfidf,
                exp_digamma(block.per_article(topic_counts) + prior),
                entry_weights,
            )
        block.add_per_slot(topic_counts, sums)
    yield _serialize_partial_sums(sums)


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate ``exp(digamma(x))`` for positive ``x`` with three recurrence steps and the asymptotic series."""
    y = x + 3
    return y * np.exp(
        -1 / x
        - 1 / (x + 1)
        - 1 / (x + 2)
        - (0.5 + (1 / 12 - 1 / (120 * y * y)) / y) / y
    )


def fold_in(batches: Batches, shared: Broadcast, iterations: int) -> Batches:
    """Infer topic proportions with the topics held fixed, replacing ``text`` with the ``FOLD_IN_SCHEMA`` columns."""
    lexicon, term_weights = shared.value
    for batch in batches:
        blocks = (
            (
                rows,
                block,
                block.tfidf(lexicon[-1]),
                term_weights.take(block.slots, axis=1),
            )
            for rows, block in vectorise(
                batch["text"], np.zeros(len(batch)), lexicon, len(term_weights)
            )
        )
        yield _fold_in_batch(batch, "text", blocks, len(term_weights), iterations)


def fold_in_joined(batches: Batches, n_topics: int, iterations: int) -> Batches:
    """Like ``fold_in``, for documents already joined to the model as ``entries`` of ``tf``, ``idf`` and ``side``."""
    for batch in batches:
        lengths = pc.list_value_length(batch["entries"]).fill_null(0).to_numpy()
        rows, (counts, idf, weight_lists) = (
            np.flatnonzero(lengths),
            batch["entries"].flatten().flatten(),
        )
        block = SparseBlock(lengths[rows], np.arange(len(counts)), counts.to_numpy())
        entry_weights = weight_lists.flatten().to_numpy().reshape(-1, n_topics).T
        blocks = (
            [(rows, block, block.tfidf(idf.to_numpy()), entry_weights)]
            if len(rows)
            else []
        )
        yield _fold_in_batch(batch, "entries", blocks, n_topics, iterations)


def _fold_in_batch(
    batch: pa.RecordBatch,
    input_col: str,
    blocks: Iterable[tuple],
    n_topics: int,
    iterations: int,
) -> pa.RecordBatch:
    """Infer topic proportions for ``blocks``, given as (row indices, block, TF-IDF values, entry weights) tuples."""
    shares = np.full((len(batch), n_topics), 1 / n_topics)
    n_known, mass, log_likelihood = np.zeros((3, len(batch)))
    for rows, block, tfidf, entry_weights in blocks:
        totals = np.zeros((n_topics, len(rows)))
        for _ in range(iterations):
            totals = block.per_article(
                block.split(tfidf, totals + article_smoothing(n_topics), entry_weights)
            )
        n_known[rows], mass[rows] = block.per_article(block.counts), totals.sum(axis=0)
        shares[rows] = (totals / mass[rows]).T
        term_probs = (
            np.repeat(shares[rows].T, block.lengths, axis=1) * entry_weights
        ).sum(axis=0)
        log_likelihood[rows] = block.per_article(tfidf * np.log(term_probs))
    passthrough_cols = {
        name: batch[name] for name in batch.schema.names if name != input_col
    }
    metrics = {
        "n_known": n_known.astype(np.int32),
        "mass": mass,
        "log_likelihood": log_likelihood,
    }
    return pa.record_batch(
        {**passthrough_cols, "shares": matrix_to_list_array(shares), **metrics}
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
    )


def sum_term_totals(
    batches: Iterable[pa.RecordBatch], shape: tuple[int, int]
) -> np.ndarray:
    """Merge the per-task partial sums in ``batches`` into one topic-term matrix."""
    total = np.zeros(shape)
    for first_slot, sums in _deserialize(batches, "sums"):
        total[:, first_slot : first_slot + sums.shape[1]] += sums
    return total


def add_up(batches: Batches, shape: tuple[int, int]) -> Batches:
    yield _serialize_partial_sums(sum_term_totals(batches, shape))


def _serialize_partial_sums(sums: np.ndarray) -> pa.RecordBatch:
    """Serialise a task's partial sums, keeping only the range from the first to the last non-zero slot."""
    nonzero_slots = np.flatnonzero(sums.any(axis=0))
    span = (
        (nonzero_slots[0], sums[:, nonzero_slots[0] : nonzero_slots[-1] + 1])
        if len(nonzero_slots)
        else None
    )
    return pa.record_batch({"block": _serialize(None), "sums": _serialize(span)})


def _split_on_whitespace(texts: pa.Array) -> pa.Array:
    """Right-trim the texts and split on each whitespace character. Only an empty string ends in an empty token."""
    trimmed = pc.ascii_rtrim_whitespace(texts)
    is_blank = pc.and_(pc.equal(trimmed, ""), pc.not_equal(texts, ""))
    return pc.split_pattern_regex(pc.if_else(is_blank, None, trimmed), r"[ \t-\r]")


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _serialize(value: tuple | None) -> pa.Array:
    return pa.array(
        [None if value is None else pickle.dumps(value, pickle.HIGHEST_PROTOCOL)],
        pa.binary(),
    )


def _deserialize(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple]:
    return (
        pickle.loads(cell.as_buffer())
        for batch in batches
        for cell in batch[column]
        if cell.is_valid
    )


def group_batches(
    batches: Batches, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for value in pc.unique(batch[column]):
            yield value.as_py(), batch.filter(pc.equal(batch[column], value))
