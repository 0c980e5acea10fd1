"""Collect bounded-size results to the driver, regardless of the number of tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr, floor, lit, log2, shiftright

_CHUNK_SIZE = 2**16
_BITMAP_BITS = 2**24


def get_bitmap_positions(hashes: np.ndarray) -> np.ndarray:
    """Return each hash's bit position in the bitmap from `build_hash_bitmap`."""
    return hashes & _BITMAP_BITS - 1


def build_hash_bitmap(df: DataFrame) -> np.ndarray:
    """Build a 2 MiB bitmap of 64-bit words, with the bit for each row's `hash` set."""
    slots_df = df.select(
        col("hash").bitwiseAND(_BITMAP_BITS - 1).cast("int").alias("slot")
    )
    bits = bit_or(expr("shiftleft(1L, slot % 64)")).alias("bits")
    nonzero_words = (
        slots_df.groupBy(shiftright("slot", 6).alias("word")).agg(bits).toArrow()
    )
    bitmap = np.zeros(_BITMAP_BITS // 64, "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitmap


def filter_most_frequent(df: DataFrame, count_col: str, most: int) -> DataFrame:
    """Keep up to `most` rows with the highest `count_col`, in whole log-scale buckets (~20% wide).

    A sort would make every partition send its own top `most` rows; this needs one small histogram.
    """
    bucket = floor(4 * log2(count_col))
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    num_buckets = np.searchsorted(
        np.cumsum([row_count for _, row_count in histogram]), most, "right"
    )
    return df.where(
        bucket >= histogram[num_buckets - 1][0] if num_buckets else lit(False)
    )


def sum_partition_arrays(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `partition_fn` to each partition and sum the resulting arrays of `shape` in float32."""
    result = np.zeros(shape, np.float32)
    for start, chunk in sum_partition_array_chunks(df, partition_fn).collect():
        result.ravel()[start:][:_CHUNK_SIZE] = np.frombuffer(chunk, np.float32)
    return result


def sum_partition_array_chunks(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> DataFrame:
    """Sum per-partition arrays into a DataFrame of chunks: a `start` offset and `part` bytes.

    The arrays are split into chunks, and each chunk is summed by one task in a deterministic order.
    """

    def compute_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partition_fn(batches).ravel()
        for start in range(0, len(values), _CHUNK_SIZE):
            chunk = values[start:][:_CHUNK_SIZE].astype(np.float32)
            yield pa.record_batch({"start": [start], "part": [chunk.tobytes()]})

    def sum_chunks(chunks: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(chunk, np.float32)
            for chunk in sorted(chunks["part"].to_pylist())
        )
        return pa.table({"start": chunks["start"][:1], "part": [total.tobytes()]})

    schema = "start long, part binary"
    return (
        df.mapInArrow(compute_chunks, schema)
        .groupBy("start")
        .applyInArrow(sum_chunks, schema)
    )
