"""Convert text spans that may contain a duplicate window into walks through a de Bruijn graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from broadsheet.llm.kernels.anchors import find_anchor_runs, merge_adjacent_runs
from broadsheet.llm.kernels.arrays import sizes_to_bounds, concat_ranges, hash_windows
from broadsheet.llm.kernels.census import FingerprintCounts, Fingerprints
from broadsheet.llm.kernels.tokens import words

WALK_SCHEMA = "text_id bigint, position int, coordinate bigint, nodes array<bigint>"
BLOCK_SHIFT = 32


def anchors(block: pa.Table, window: int, k: int) -> Fingerprints:
    """Return anchor fingerprints, counting each run of windows separately to also detect duplicates within a text."""
    tokens = words(block["text"])
    anchor_runs = find_anchor_runs(tokens.hashes, tokens.bounds, window, k)
    return Fingerprints(
        anchor_runs.keys, np.arange(len(anchor_runs.keys)), detail=(tokens, anchor_runs)
    )


def walks(
    block: pa.Table,
    prints: Fingerprints,
    census: FingerprintCounts,
    window: int,
    k: int,
) -> pa.Table:
    """Return the ``nodes`` (hashes of ``k - 1`` words) along each span whose anchors occur more than once.

    ``position`` is the offset of the span's first word in its text, and ``coordinate`` is that word's corpus-wide ID.
    """
    tokens, anchor_runs = prints.detail
    nodes = hash_windows(tokens.hashes, k - 1)
    # Duplicate windows within one run are counted only once, so detect them by nodes that recur at a short period.
    repeat_positions = [
        np.flatnonzero(nodes[:-period] == nodes[period:])
        for period in range(1, window - k + 2)
    ]
    repeat_positions = np.sort(np.concatenate(repeat_positions))
    is_periodic = np.searchsorted(
        repeat_positions, anchor_runs.starts
    ) < np.searchsorted(repeat_positions, anchor_runs.ends)
    edge_runs = anchor_runs._replace(ends=anchor_runs.ends + window - k)
    _, text_indices, starts, ends = merge_adjacent_runs(
        edge_runs, (census.totals > 1) | is_periodic, anchor_runs.owners
    )
    sizes = ends - starts + 1
    return pa.table(
        {
            "text_id": block["text_id"].take(text_indices),
            "position": (starts - tokens.bounds[text_indices]).astype(np.int32),
            "coordinate": (block["block"][0].as_py() << BLOCK_SHIFT) + starts,
            "nodes": pa.ListArray.from_arrays(
                sizes_to_bounds(sizes),
                nodes[concat_ranges(starts, sizes)].view(np.int64),
            ),
        }
    )
