"""Detect benchmark contamination by verifying that a text contains an item, verbatim or paraphrased."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from broadsheet.llm.kernels.arrays import (
    sizes_to_bounds,
    lookup_hashes,
    bounds_to_row_indices,
    concat_ranges,
    runs,
    iter_slices,
    hash_windows,
)
from broadsheet.llm.kernels.latent import (
    STRIDE,
    Passages,
    find_nearest_items,
    extract_passages,
    unit,
)

LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)


class LeakCriteria(NamedTuple):
    """Thresholds for deciding whether a text leaks a benchmark item.

    A text is a candidate if one of its passages reaches ``min_cosine`` with a passage of the item. The *overlap* is
    the length of their longest common subsequence, within a window of twice the item's length, as a fraction of the
    item's length. A candidate is a leak if its overlap reaches ``copy_overlap``, or reaches ``paraphrase_overlap``
    with ``answer_share`` of the answer's IDF weight nearby, in any order. When the end of the item serves as its
    answer, matching ``copy_overlap`` of the preceding *question* is also a leak. An exact match of ``min_run``
    consecutive item terms is a leak regardless of cosine and overlap.

    Items shorter than a passage use a lower cosine threshold so that they are still found within other text. However,
    fewer than ``min_terms`` terms can match by chance. Such matches never count as paraphrases, and an item or
    question that short only counts as leaked when it dominates a passage.
    """

    min_cosine: float = 0.7
    copy_overlap: float = 0.8
    paraphrase_overlap: float = 0.5
    answer_share: float = 0.6
    min_terms: int = 8
    # The standard n-gram size for contamination checks (Brown et al., 2020).
    min_run: int = 13


class BenchmarkIndex(NamedTuple):
    """Latent-space search index for a block of items, with questions and answers encoded as vocabulary columns."""

    vocabulary: np.ndarray
    idf: np.ndarray
    term_vectors: np.ndarray
    queries: np.ndarray
    query_items: np.ndarray
    query_sizes: np.ndarray
    item_ids: list
    items: list
    questions: list
    answers: list


def find_leaks(
    texts: pa.Array, index: BenchmarkIndex, criteria: LeakCriteria
) -> pa.Array:
    leaks = [[] for _ in range(len(texts))]
    item_ngrams = _hash_item_ngrams(index.items, criteria.min_run)
    for chunk in iter_slices(texts):
        passages = extract_passages(texts[chunk], index.vocabulary)
        candidates = _find_similar_items(passages, index, criteria)
        ngram_matches = _find_ngram_matches(passages, *item_ngrams, criteria.min_run)
        for text_idx, item_idx in sorted(candidates.keys() | ngram_matches.keys()):
            terms, (offsets, cosine) = passages.text(text_idx), candidates.get(
                (text_idx, item_idx), ([], -1.0)
            )
            if has_ngram_match := (text_idx, item_idx) in ngram_matches:
                offsets = [*offsets, *ngram_matches[text_idx, item_idx]]
                cosine = max(
                    cosine,
                    _compute_max_cosine(
                        terms, ngram_matches[text_idx, item_idx], item_idx, index
                    ),
                )
            if best := max(
                _verify_candidates(
                    terms, offsets, item_idx, cosine, has_ngram_match, index, criteria
                ),
                default=None,
            ):
                leaks[chunk.start + text_idx].append(
                    (index.item_ids[item_idx], min(cosine, 1.0), *best)
                )
    return pa.array(leaks, pa.list_(LEAK_TYPE))


def common_subsequence_length(first: Sequence[int], second: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit vector over ``first`` (Hyyro, 2004)."""
    match_masks: dict[int, int] = {}
    for position, element in enumerate(first):
        match_masks[element] = match_masks.get(element, 0) | 1 << position
    unmatched = full_mask = (1 << len(first)) - 1
    for element in second:
        matches = unmatched & match_masks.get(element, 0)
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(first) - unmatched.bit_count()


def _find_similar_items(
    passages: Passages, index: BenchmarkIndex, criteria: LeakCriteria
) -> dict[tuple[int, int], tuple[np.ndarray, float]]:
    """Return the offsets and highest cosine of similar passages, keyed by text and item index."""
    sizes = np.where(
        index.query_sizes >= criteria.min_terms, index.query_sizes, 2 * STRIDE
    )
    matches = find_nearest_items(
        passages,
        index.term_vectors,
        index.queries,
        index.query_items,
        sizes,
        criteria.min_cosine,
    )
    return {
        (text_idx, item_idx): (offsets, cosine)
        for text_idx, item_idx, offsets, cosine in matches
    }


def _hash_item_ngrams(items: list, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each item's distinct ``width``-term n-grams, and the item index of each hash."""
    item_indices = bounds_to_row_indices(sizes_to_bounds([len(item) for item in items]))
    hashes = hash_windows(np.concatenate(items), width)
    valid_starts = np.flatnonzero(
        item_indices[: len(hashes)] == item_indices[width - 1 :]
    )
    valid_starts = valid_starts[np.argsort(hashes[valid_starts], kind="stable")]
    distinct_starts = valid_starts[
        np.union1d(runs(hashes[valid_starts])[0], runs(item_indices[valid_starts])[0])
    ]
    return hashes[distinct_starts], item_indices[distinct_starts]


def _find_ngram_matches(
    passages: Passages, ngram_hashes: np.ndarray, ngram_items: np.ndarray, width: int
) -> dict[tuple[int, int], set[int]]:
    """Return the offsets of passages where an item's ``width``-term n-gram starts, keyed by text and item index."""
    hashes = hash_windows(passages.columns, width)
    starts, first_matches = lookup_hashes(ngram_hashes, hashes)
    text_indices = np.searchsorted(passages.bounds, starts, side="right") - 1
    n_items = (
        np.searchsorted(ngram_hashes, hashes[starts], side="right") - first_matches
    )
    n_items[starts + width > passages.bounds[text_indices + 1]] = 0
    offsets = (starts - passages.bounds[text_indices]) // STRIDE * STRIDE
    matches = {}
    item_indices = ngram_items[concat_ranges(first_matches, n_items)]
    for text_idx, item_idx, offset in zip(
        text_indices.repeat(n_items), item_indices, offsets.repeat(n_items), strict=True
    ):
        matches.setdefault((text_idx, item_idx), set()).add(offset)
    return matches


def _compute_max_cosine(
    terms: np.ndarray, offsets: Iterable[int], item_idx: int, index: BenchmarkIndex
) -> float:
    vectors = np.array(
        [
            index.term_vectors[terms[offset : offset + 2 * STRIDE]].sum(axis=0)
            for offset in offsets
        ]
    )
    return float((unit(vectors) @ index.queries[index.query_items == item_idx].T).max())


def _verify_candidates(
    terms: np.ndarray,
    offsets: Iterable[int],
    item_idx: int,
    cosine: float,
    has_ngram_match: bool,
    index: BenchmarkIndex,
    criteria: LeakCriteria,
) -> Iterator[tuple[float, bool]]:
    """Yield ``(overlap, has_answer)`` for each window around the candidate passages that meets the leak criteria."""
    item_terms = index.items[item_idx]
    question = index.questions[item_idx]
    answer = index.answers[item_idx]
    length = len(item_terms)
    item_term_set = set(item_terms)
    if length < criteria.min_terms or (
        len(question) < criteria.min_terms and cosine < criteria.min_cosine
    ):
        question = item_terms
    step = max(length // 2, 1)
    min_paraphrase_terms = max(criteria.paraphrase_overlap * length, criteria.min_terms)
    min_common = min(
        min_paraphrase_terms,
        criteria.copy_overlap * len(question),
        criteria.min_run if has_ngram_match else length,
    )
    window_ranges = [
        range(
            max(offset - 2 * length + step, 0) // step,
            (offset + 2 * STRIDE) // step + 1,
        )
        for offset in offsets
    ]
    for start in sorted(
        {
            step * window_idx
            for window_range in window_ranges
            for window_idx in window_range
        }
    ):
        shared_terms = [
            term
            for term in terms[start : start + 2 * length].tolist()
            if term in item_term_set
        ]
        if (
            len(shared_terms) < min_common
            or (n_common := common_subsequence_length(item_terms, shared_terms))
            < min_common
        ):
            continue
        is_nearby = np.isin(
            answer, terms[max(start - length, 0) : start + 3 * length + len(answer)]
        )
        has_answer = bool(
            index.idf[answer[is_nearby]].sum()
            >= criteria.answer_share * index.idf[answer].sum()
        )
        max_overlap = max(
            n_common / length,
            common_subsequence_length(question, shared_terms) / len(question),
        )
        if (
            has_ngram_match
            or max_overlap >= criteria.copy_overlap
            or (has_answer and n_common >= min_paraphrase_terms)
        ):
            yield n_common / length, has_answer
