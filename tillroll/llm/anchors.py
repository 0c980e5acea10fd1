"""Co-locate identical byte windows without shuffling a key for every window.

Each window has an anchor: a substring selected by the window's content alone (the mod-minimizer of
Groot Koerkamp and Pibiri, 2024). Adjacent windows usually share an anchor. Identical windows have
identical anchors, so a window with a unique anchor occurs only once.

Every repeated anchor is assigned a `home`: the id of one text chunk (`stretch`) that contains it.
The anchors of a duplicated passage occur in the same chunks and so get the same `home`, which lets
the passage be shuffled as a single range. Hash collisions only cause extra text to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillroll.llm.blocks import iter_blocks, mix64, get_bytes_and_offsets
from tillroll.sources.scratch import materialize_and_clean_shuffles

_SEED_BYTES = 7
_CACHE_BLOCK_BYTES = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_ANCHOR_SCHEMA = "anchor long, stretch long, low int, high int"


def find_shared_ranges(
    chunks_df: DataFrame, length: int, whole: bool = False
) -> DataFrame:
    """Return the byte ranges [`low`, `high`) of each `stretch` to shuffle to each `home`.

    `chunks_df` has a `stretch` key and binary `content`. All occurrences of a repeated window of
    `length` bytes fall in ranges with the same `home`. If `whole` is set, the entire window is used
    as its anchor, which produces far more keys but separates all distinct windows.
    """
    compute_anchors = partial(_compute_anchor_runs, length=length, whole=whole)
    anchors_df = chunks_df.select("stretch", "content").mapInArrow(
        compute_anchors, _ANCHOR_SCHEMA
    )
    anchors_df = materialize_and_clean_shuffles(anchors_df)
    counts_df = anchors_df.groupBy("anchor").agg(
        F.min("stretch").alias("home"), count("*").alias("n")
    )
    repeated_df = materialize_and_clean_shuffles(
        counts_df.where(col("n") > 1).drop("n")
    )
    # Materialize the join on its own so that adaptive query execution can split skewed anchors.
    ranges_df = anchors_df.join(repeated_df.hint("shuffle_hash"), "anchor").drop(
        "anchor"
    )
    return materialize_and_clean_shuffles(
        merge_ranges(materialize_and_clean_shuffles(ranges_df), ["stretch", "home"])
    )


def merge_ranges(ranges_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent [`low`, `high`) ranges within each key."""
    window = Window.partitionBy(*key_cols).orderBy("low", "high")
    prev_max_high = F.max("high").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    runs_df = ranges_df.withColumn("opens", col("low") > prev_max_high).withColumn(
        "run", run_id
    )
    bounds = F.min("low").alias("low"), F.max("high").alias("high")
    return runs_df.groupBy(*key_cols, "run").agg(*bounds).drop("run")


def _compute_anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, whole: bool
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share an anchor at the same offset."""
    num_candidates = 1 if whole else max(1, (length - _SEED_BYTES + 1) // 2)
    for batch in batches:
        for block in iter_blocks(batch, batch["content"]):
            data, offsets = get_bytes_and_offsets(block["content"])
            padded = np.concatenate([data, np.zeros(length + 8, np.uint8)])
            u64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
            anchor_offsets = _find_anchor_offsets(
                u64_view, len(data), length, num_candidates
            )

            ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
            is_boundary = np.ones(len(data) + 1, bool)
            is_boundary[1:-1] = anchor_offsets[1:] != anchor_offsets[:-1]
            is_boundary[offsets] = is_boundary[ends] = True
            boundaries = np.flatnonzero(is_boundary)
            row_indices = np.repeat(
                np.arange(len(block)), np.diff(np.searchsorted(boundaries, offsets))
            )
            runs = np.flatnonzero(boundaries[:-1] < ends[row_indices])
            row_indices = row_indices[runs]
            run_anchor_offsets = anchor_offsets[boundaries[runs]]
            yield pa.record_batch(
                {
                    "anchor": _hash_anchors(
                        u64_view, run_anchor_offsets, length - num_candidates + 1
                    ),
                    "stretch": block["stretch"].take(row_indices),
                    "low": (boundaries[runs] - offsets[row_indices]).astype(np.int32),
                    "high": (
                        boundaries[runs + 1] - offsets[row_indices] + length - 1
                    ).astype(np.int32),
                }
            )


def _find_anchor_offsets(
    u64_view: np.ndarray, num_windows: int, length: int, num_candidates: int
) -> np.ndarray:
    """Return each window's anchor offset: its minimum-hash seed, or `num_candidates` bytes earlier."""
    anchor_offsets = np.arange(num_windows, dtype=np.int32)
    if num_candidates == 1:
        return anchor_offsets
    num_seeds = 2 * num_candidates
    for start in range(0, num_windows, _CACHE_BLOCK_BYTES):
        block = anchor_offsets[start : start + _CACHE_BLOCK_BYTES]
        end = start + len(block) + num_seeds - 1
        min_hashes = (
            u64_view[start:end] << np.uint64(64 - 8 * _SEED_BYTES)
        ) * _HASH_MULTIPLIER
        min_hashes &= ~_LOW_32_BITS_MASK
        min_hashes |= np.arange(start, end, dtype=np.uint64)
        covered = 1
        while covered < num_seeds:
            step = min(covered, num_seeds - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        seed_offsets = min_hashes.astype(np.int32)
        block[:] = seed_offsets - (seed_offsets - block >= num_candidates) * np.int32(
            num_candidates
        )
    return anchor_offsets


def _hash_anchors(
    u64_view: np.ndarray, offsets: np.ndarray, anchor_length: int
) -> np.ndarray:
    hashes = np.zeros(len(offsets), np.uint64)
    offsets = offsets.astype(np.int64)
    for step in range(0, anchor_length, 8):
        excess_bits = np.uint64(8 * max(0, step + 8 - anchor_length))
        hashes = mix64(hashes + (u64_view[offsets + step] << excess_bits))
    return hashes.view(np.int64)
