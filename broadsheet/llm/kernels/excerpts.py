"""Extract candidate duplicate excerpts and use suffix arrays to find the spans that occur in earlier documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from broadsheet.llm.kernels.anchors import find_anchor_runs, merge_adjacent_runs
from broadsheet.llm.kernels.arrays import (
    read_uint64_windows,
    lookup_hashes,
    from_binary,
    bounds_to_row_indices,
    concat_ranges,
    runs,
)
from broadsheet.llm.kernels.census import FingerprintCounts, Fingerprints
from broadsheet.llm.kernels.suffix_array import build_suffix_arrays

EXCERPT_SCHEMA = "origin bigint, doc_id bigint, start bigint, n_bytes bigint, text binary, home bigint"
SPAN_SCHEMA = "text_id bigint, start bigint, end bigint"

# Size of a source region. Anchors that first occur in the same region share a grouping key (``home``).
SOURCE_REGION_BYTES = 256


def anchors(block: pa.Table, window: int, anchor: int, max_owners: int) -> Fingerprints:
    """Return a block's anchor fingerprints, counted once per text. Hot keys in the block are marked with location 0."""
    anchor_runs = find_anchor_runs(*from_binary(block["text"]), window, anchor)
    sorted_keys = np.sort(anchor_runs.keys)
    hot_keys = np.unique(
        sorted_keys[max_owners:][sorted_keys[max_owners:] == sorted_keys[:-max_owners]]
    )
    locations = 1 + anchor_runs.starts // SOURCE_REGION_BYTES % 0xFFFF
    locations[lookup_hashes(hot_keys, anchor_runs.keys)[0]] = 0
    return Fingerprints(anchor_runs.keys, anchor_runs.owners, locations, anchor_runs)


def shared_excerpts(
    block: pa.Table,
    prints: Fingerprints,
    census: FingerprintCounts,
    window: int,
    max_owners: int,
) -> pa.Table:
    """Extract windows whose anchor occurs in multiple texts, merging adjacent ones by source region (``home``).

    If an anchor is marked as a hot key or occurs in over ``max_owners`` texts, its runs stay unmerged with a null home.
    """
    data, bounds = from_binary(block["text"])
    is_hot_key = (census.totals > max_owners) | (census.homes == 0)
    labels = np.where(is_hot_key, -1 - np.arange(len(census.homes)), census.homes)
    regions, text_indices, starts, ends = merge_adjacent_runs(
        prints.detail, census.totals > 1, labels
    )
    sizes = ends - starts + window - 1
    content = data.tobytes()
    texts = [
        content[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist(), strict=True)
    ]
    return pa.table(
        {
            "origin": block["origin"].take(text_indices),
            "doc_id": block["doc_id"].take(text_indices),
            "start": (block["start"].to_numpy() - bounds[:-1])[text_indices] + starts,
            "n_bytes": sizes,
            "text": pa.array(texts, pa.binary()),
            "home": pa.array(regions, mask=regions < 0),
        }
    )


def find_earlier_matches(excerpts: pa.Table, window: int) -> pa.Table:
    """Return the spans whose windows also occur in an excerpt with the same ``home`` and a smaller ``doc_id``."""
    excerpts = excerpts.sort_by(
        [("home", "ascending"), ("text", "ascending"), ("doc_id", "ascending")]
    )
    regions = excerpts["home"].to_numpy()
    doc_ids = excerpts["doc_id"].to_numpy()
    texts = excerpts["text"]
    # Deduplicate excerpts before building the suffix arrays, keeping the smallest doc_id.
    is_first = np.append(
        True,
        (regions[1:] != regions[:-1]) | pc.not_equal(texts[1:], texts[:-1]).to_numpy(),
    )
    data, bounds = from_binary(texts.filter(is_first))
    suffixes = build_suffix_arrays(
        data, np.append(bounds[runs(regions[is_first])[0]], len(data))
    )
    min_doc_ids = _find_min_doc_ids(data, bounds, suffixes, doc_ids[is_first], window)

    # Include a sentinel position after the last window so every span ends within its excerpt.
    sizes = excerpts["n_bytes"].to_numpy() - window + 2
    is_duplicate = min_doc_ids[
        concat_ranges(bounds[is_first.cumsum() - 1], sizes)
    ] < doc_ids.repeat(sizes)
    span_bounds = np.flatnonzero(np.diff(is_duplicate, prepend=False))
    rows = np.searchsorted(sizes.cumsum(), span_bounds[0::2], side="right")
    offsets = (excerpts["start"].to_numpy() - sizes.cumsum() + sizes)[rows]
    starts = span_bounds[0::2] + offsets
    ends = span_bounds[1::2] + offsets + window - 1
    return pa.table(
        {"text_id": excerpts["origin"].take(rows), "start": starts, "end": ends}
    )


def _find_min_doc_ids(
    data: np.ndarray,
    bounds: np.ndarray,
    suffixes: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return the minimum doc id for the window at each position. Equal windows are adjacent in the suffix array."""
    row_indices = bounds_to_row_indices(bounds)[suffixes]
    has_full_window = suffixes + window <= bounds[1:][row_indices]
    suffixes = suffixes[has_full_window]
    row_indices = row_indices[has_full_window]
    chunks = read_uint64_windows(data)
    is_boundary = np.zeros(len(suffixes), dtype=bool)
    for offset in range(0, window, 8):
        chunk = chunks[suffixes + offset] << 8 * max(offset + 8 - window, 0)
        is_boundary[1:] |= chunk[1:] != chunk[:-1]
    group_starts, sizes = runs(is_boundary.cumsum())
    min_doc_ids = np.full(len(data) + 1, np.iinfo(np.int64).max)
    min_doc_ids[suffixes] = np.minimum.reduceat(
        doc_ids[row_indices], group_starts
    ).repeat(sizes)
    return min_doc_ids
