"""Character, word, line and repetition counts for each text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from broadsheet.llm.kernels.arrays import (
    groups,
    mix64,
    bounds_to_row_indices,
    runs,
    iter_slices,
    hash_windows,
)
from broadsheet.llm.kernels.tokens import (
    Tokens,
    hash_spans,
    encode_with_newlines,
    words,
)

CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:",
    "n_exclamations": "!?",
}
COUNT_FIELDS = (
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_distinct_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
REPEAT_NGRAM_SIZE = 3


def count(texts: pa.Array) -> pa.StructArray:
    """Compute the ``COUNT_FIELDS`` statistics for each text."""
    chunk_counts = [_count(texts[chunk]) for chunk in iter_slices(texts)]
    columns = [
        np.concatenate([[], *(counts[name] for counts in chunk_counts)]).astype(
            np.int64
        )
        for name in COUNT_FIELDS
    ]
    return pa.StructArray.from_arrays(columns, COUNT_FIELDS)


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    tokens = words(texts)
    byte_bounds = encode_with_newlines(texts)[1]
    n_texts = len(texts)
    text_indices = bounds_to_row_indices(tokens.bounds)
    order, group_starts, _ = groups(tokens.hashes + mix64(text_indices))
    return {
        "n_words": np.diff(tokens.bounds),
        "n_distinct_words": np.bincount(
            text_indices[order[group_starts]], minlength=n_texts
        ),
        "n_repeat_words": np.bincount(
            text_indices[_flag_repeated_ngrams(tokens.hashes, text_indices)],
            minlength=n_texts,
        ),
        **_count_characters(tokens.data, byte_bounds),
        **_count_lines(tokens, byte_bounds),
    }


def _count_characters(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    other_class = len(CHARACTER_CLASSES)
    ignored_class = len(CHARACTER_CLASSES) + 1
    class_lookup = np.full(256, other_class, dtype=np.uint8)
    class_lookup[list(string.whitespace.encode())] = class_lookup[0x80:0xC0] = (
        ignored_class
    )
    for class_id, characters in enumerate(CHARACTER_CLASSES.values()):
        class_lookup[list(characters.encode())] = class_id
    bins = np.repeat(np.arange(len(bounds) - 1) * (ignored_class + 1), np.diff(bounds))
    bins += np.frombuffer(
        data.tobytes().translate(class_lookup.tobytes()), dtype=np.uint8
    )
    counts = (
        np.bincount(bins, minlength=(len(bounds) - 1) * (ignored_class + 1))
        .reshape(-1, ignored_class + 1)
        .T
    )
    return {
        "word_chars": counts[:ignored_class].sum(axis=0),
        **dict(zip(CHARACTER_CLASSES, counts[:other_class], strict=True)),
    }


def _count_lines(tokens: Tokens, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    ends = np.flatnonzero(tokens.data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    has_word = np.diff(np.searchsorted(tokens.starts, ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    text_indices = np.searchsorted(bounds, starts, side="right") - 1
    order, group_starts, _ = groups(
        hash_spans(tokens.data, starts, ends) + mix64(text_indices)
    )
    n_lines, n_distinct = (
        np.bincount(indices, minlength=len(bounds) - 1)
        for indices in (text_indices, text_indices[order[group_starts]])
    )
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _flag_repeated_ngrams(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(
        text_indices[: 1 - REPEAT_NGRAM_SIZE] == text_indices[REPEAT_NGRAM_SIZE - 1 :]
    )
    keys = hash_windows(hashes, REPEAT_NGRAM_SIZE)[starts] + mix64(text_indices[starts])
    order = np.argsort(keys)
    counts = runs(keys[order])[1]
    repeat_starts = starts[order[(counts > 1).repeat(counts)]]
    is_repeated = np.zeros(len(hashes), dtype=bool)
    for offset in range(REPEAT_NGRAM_SIZE):
        is_repeated[repeat_starts + offset] = True
    return is_repeated
