"""Count fingerprints in three stages: count per block, merge per hash bucket, then join totals back to each block."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from broadsheet.llm.kernels.arrays import (
    read_uint64_windows,
    from_binary,
    groups,
    bounds_to_row_indices,
    runs,
    to_binary,
)

PARTIAL_COUNTS_SCHEMA = "bucket bigint, block bigint, first bigint, keys binary, counts binary, places binary"
GLOBAL_COUNTS_SCHEMA = "block bigint, ranks binary, totals binary, homes binary"

# The top three bytes of a key determine its bucket, so only the remaining five are shuffled.
KEY_BYTES = 5
KEY_BITS = 8 * KEY_BYTES


class Fingerprints(NamedTuple):
    """A block's fingerprints: uniform 64-bit ``keys`` and their ``owners``. Each owner is counted once per key.

    ``places`` are optional 16-bit locations within the block; location 0 is shared by all blocks and sorts first.
    ``detail`` is passed through to the final stage unchanged.
    """

    keys: np.ndarray
    owners: np.ndarray
    places: np.ndarray | None = None
    detail: object = None


class FingerprintCounts(NamedTuple):
    """Each fingerprint's corpus-wide distinct owner count (``totals``) and first block and location (``homes``)."""

    totals: np.ndarray
    homes: np.ndarray


Fingerprinter = Callable[[pa.Table], Fingerprints]
BlockFinalizer = Callable[[pa.Table, Fingerprints, FingerprintCounts], pa.Table]


def report(block: pa.Table, fingerprinter: Fingerprinter, n_buckets: int) -> pa.Table:
    """Return a block's partial counts: one row per non-empty bucket, with its distinct keys and their counts."""
    fingerprints = fingerprinter(block.sort_by("text_id"))
    order, group_starts, group_ids = groups(fingerprints.keys)
    keys = fingerprints.keys[order[group_starts]]
    key_owner_pairs = np.sort(group_ids << 32 | fingerprints.owners)
    counts = np.bincount(key_owner_pairs[runs(key_owner_pairs)[0]] >> 32).astype(
        np.uint32
    )
    buckets = ((keys >> KEY_BITS) * n_buckets >> 64 - KEY_BITS).view(np.int64)
    bounds = np.append(runs(buckets)[0], len(keys))
    if fingerprints.places is None:
        locations = to_binary(counts[:0], np.zeros_like(bounds))
    else:
        locations = to_binary(
            np.minimum.reduceat(fingerprints.places[order], group_starts).astype(
                np.uint16
            ),
            bounds,
        )
    return pa.table(
        {
            "bucket": buckets[bounds[:-1]],
            "block": np.full(len(bounds) - 1, block["block"][0].as_py()),
            "first": bounds[:-1],
            "keys": to_binary(
                keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES], bounds * KEY_BYTES
            ),
            "counts": to_binary(counts, bounds),
            "places": locations,
        }
    )


def merge_partial_counts(partials: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return the totals for each block's keys, omitting keys with a single owner."""
    packed_keys, bounds = from_binary(partials["keys"])
    keys = read_uint64_windows(packed_keys)[:-1:KEY_BYTES] & (1 << KEY_BITS) - 1
    bounds = bounds // KEY_BYTES
    order, group_starts, group_ids = groups(keys)
    totals = np.add.reduceat(
        from_binary(partials["counts"], np.uint32)[0][order],
        group_starts,
        dtype=np.int64,
    )[group_ids]
    duplicates = np.flatnonzero(totals > 1)
    row_indices = bounds_to_row_indices(bounds)
    output_bounds = np.searchsorted(duplicates, bounds)
    block_locations = from_binary(partials["places"], np.uint16)[0]
    if len(block_locations):
        locations = np.where(
            block_locations > 0,
            partials["block"].to_numpy()[row_indices] << 16 | block_locations,
            0,
        )
        first_locations = to_binary(
            np.minimum.reduceat(locations[order], group_starts)[group_ids[duplicates]],
            output_bounds,
        )
    else:
        first_locations = partials["places"]
    block_group_ids = (
        duplicates
        + (partials["first"].to_numpy() - bounds[:-1])[row_indices[duplicates]]
    )
    global_counts = {
        "block": partials["block"],
        "ranks": to_binary(block_group_ids.astype(np.uint32), output_bounds),
        "totals": to_binary(totals[duplicates], output_bounds),
        "homes": first_locations,
    }
    return pa.table(global_counts).filter(np.diff(output_bounds) > 0)


def finalize_block(
    block: pa.Table,
    global_counts: pa.Table,
    fingerprinter: Fingerprinter,
    finalizer: BlockFinalizer,
) -> pa.Table:
    """Recompute the block's fingerprints (cheaper than storing them) and pass them to ``finalizer`` with totals."""
    block = block.sort_by("text_id")
    fingerprints = fingerprinter(block)
    _, group_starts, group_ids = groups(fingerprints.keys)
    duplicate_groups = from_binary(global_counts["ranks"], np.uint32)[0]
    totals = np.ones(len(group_starts), dtype=np.int64)
    first_locations = np.zeros(len(group_starts), dtype=np.int64)
    totals[duplicate_groups] = from_binary(global_counts["totals"], np.int64)[0]
    if fingerprints.places is not None:
        first_locations[duplicate_groups] = from_binary(
            global_counts["homes"], np.int64
        )[0]
    return finalizer(
        block,
        fingerprints,
        FingerprintCounts(totals[group_ids], first_locations[group_ids]),
    )
