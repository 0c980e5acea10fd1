"""Per-shard Burrows-Wheeler transforms (BWTs), merged by interleave refinement.

The merge follows Holt and McMillan (2014), with the longest common prefix (LCP) computation of
Egidi and Manzini (2017). It reads only the BWTs and never compares suffixes directly. Row order
within a shard is preserved, and each pass refines the interleaving of the shards by one more byte.

Shards are treated as cyclic strings, and rotations are sorted by their first `depth` bytes only.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Two ranks and a position must fit into one 64-bit key.
MAX_SHARD_BYTES = 2**21


class ShardBwt(NamedTuple):
    """The preceding byte and start offset of each rotation of a shard, in sorted order."""

    symbols: np.ndarray
    starts: np.ndarray


class MergedBwt(NamedTuple):
    """Row indices into the concatenated shards, in merged order, and each row's LCP length with
    the previous row, capped at the merge depth.
    """

    rows: np.ndarray
    common_prefixes: np.ndarray


def transform(shard: np.ndarray, depth: int) -> ShardBwt:
    """Compute a shard's BWT, sorting rotations by keys that pack as many prefix ranks as fit."""
    size = len(shard)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard has at most {MAX_SHARD_BYTES} bytes, not {size}")
    start_bits = max(1, (size - 1).bit_length())
    ranks = shard.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        ranks_per_key = (64 - start_bits) // rank_bits
        keys = ranks.copy()
        for step in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -step * sorted_depth)
        keys <<= start_bits
        keys |= np.arange(size, dtype=np.uint64)
        keys.sort()
        starts = (keys & (1 << start_bits) - 1).view(np.int64)
        keys >>= start_bits
        key_changed = keys[1:] != keys[:-1]
        rank_bits = start_bits
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth or key_changed.all():
            return ShardBwt(shard[starts - 1], starts)
        ranks[starts[0]] = 0
        ranks[starts[1:]] = np.cumsum(key_changed, dtype=np.uint64)


def merge(transforms: Sequence[np.ndarray], depth: int) -> MergedBwt:
    """Merge the `symbols` arrays of shards that were transformed to at least `depth`.

    After pass h, rows with the same h-byte prefix form a block. Stably sorting a block's rows by
    their preceding byte gives the order within the blocks whose prefix is one byte longer. A
    boundary that first appears in pass h + 1 separates rows with an LCP of h. A block can only
    split if its source block split in the previous pass, so each pass skips all other blocks.
    """
    symbols = np.concatenate(transforms)
    lf_mapping = _compute_lf_mapping(transforms)
    rows = np.arange(len(symbols))
    block_ids = np.zeros(len(symbols), np.int32)
    common_prefixes = np.full(len(symbols), depth, np.int32)
    common_prefixes[:1] = 0

    active_rows = rows.copy()
    for lcp in range(depth):
        if not len(active_rows):
            break
        active_symbols = symbols[active_rows]
        order = np.argsort(active_symbols, kind="stable")
        sources = active_rows[order]
        targets = lf_mapping[sources]
        blocks = block_ids[targets]
        was_boundary = _get_change_mask(blocks)
        is_boundary = was_boundary | _get_change_mask(
            block_ids[sources] if lcp else active_symbols[order]
        )

        block_starts = np.flatnonzero(is_boundary)
        sizes = np.diff(block_starts, append=len(targets))
        is_new = ~was_boundary[block_starts]
        shifts = blocks[block_starts] - np.maximum.accumulate(
            np.where(is_new, 0, block_starts)
        )
        common_prefixes[(block_starts + shifts)[is_new]] = lcp

        is_split = is_new | np.append(is_new[1:], False)
        moved = np.flatnonzero(np.repeat(is_split, sizes))
        active_rows = targets[moved]
        rows[moved + np.repeat(shifts[is_split], sizes[is_split])] = active_rows
        block_ids[active_rows] = np.repeat(
            (block_starts + shifts)[is_split], sizes[is_split]
        )
    return MergedBwt(rows, common_prefixes)


def _compute_lf_mapping(transforms: Sequence[np.ndarray]) -> np.ndarray:
    """Map each row to the row of the same shard whose rotation starts one byte earlier."""
    lf_mapping = np.empty(sum(map(len, transforms)), np.int64)
    start = 0
    for symbols in transforms:
        end = start + len(symbols)
        lf_mapping[start:end][np.argsort(symbols, kind="stable")] = np.arange(
            start, end
        )
        start = end
    return lf_mapping


def _get_change_mask(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed
