"""Split a text column into hashed tokens without materializing Python strings."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    read_uint64_windows,
    from_binary,
    mix64,
    concat_ranges,
)

BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64)


class Tokens(NamedTuple):
    """Token byte spans ``data[start:end]`` and their hashes. Text ``i`` has tokens ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace, without normalization."""
    data, bounds = encode_with_newlines(texts)
    return _build_tokens(data, bounds, (data != 32) & (data - 9 > 4))


def terms(texts: pa.Array) -> Tokens:
    """Split texts into lowercase alphanumeric tokens.

    Outside ASCII, only Latin-1 symbols and general punctuation act as delimiters.
    """
    data, bounds = encode_with_newlines(pc.utf8_lower(texts))
    is_token_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    symbol_starts = np.flatnonzero(data == 0xC2)
    lead_positions = np.flatnonzero(data == 0xE2)
    punct_starts = lead_positions[data[lead_positions + 1] == 0x80]
    is_token_byte[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return _build_tokens(data, bounds, is_token_byte)


def encode_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and bounds of the texts, appending a newline to each so no token spans two texts."""
    empty, newline = (pa.scalar(text, texts.type) for text in ("", "\n"))
    return from_binary(pc.binary_join_element_wise(texts, empty, newline))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span ``data[start:end]``."""
    chunks = read_uint64_windows(data)
    sizes = ends - starts
    hashes = (chunks[starts] & BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.view(
        np.uint64
    ) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(sizes > 8)
    n_extra = (sizes[long_spans] - 1) // 8
    chunk_indices = concat_ranges(np.ones_like(n_extra), n_extra)
    offsets = np.repeat(starts[long_spans], n_extra) + 8 * chunk_indices
    extra_chunks = (
        chunks[offsets]
        & BYTE_MASKS[np.minimum(np.repeat(ends[long_spans], n_extra) - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(extra_chunks + chunk_indices.view(np.uint64) * GOLDEN_RATIO_64),
        n_extra.cumsum() - n_extra,
    )
    return mix64(hashes)


def _build_tokens(
    data: np.ndarray, bounds: np.ndarray, is_token_byte: np.ndarray
) -> Tokens:
    boundaries = np.flatnonzero(np.diff(is_token_byte, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Tokens(
        data,
        starts,
        ends,
        hash_spans(data, starts, ends),
        np.searchsorted(starts, bounds),
    )
