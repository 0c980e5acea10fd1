"""Helpers for processing text on executors in blocks of about one megabyte."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

BLOCK_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 64
_TALLY_KEYS = 2**19
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_blocks(rows: pa.RecordBatch | pa.Array, texts: pa.Array) -> Iterator:
    """Yield slices of `rows` with about `BLOCK_BYTES` of `texts`. A longer text gets its own slice."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    )
    start = 0
    while start < len(cumulative_bytes):
        byte_limit = (cumulative_bytes[start - 1] if start else 0) + BLOCK_BYTES
        stop = max(
            start + 1, int(np.searchsorted(cumulative_bytes, byte_limit, "right"))
        )
        yield rows.slice(start, stop - start)
        start = stop


def make_block_udf(
    start: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes a text column block by block.

    Each task calls the factory `start` once and applies the returned function to every block.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_block = start()
        for texts in batches:
            yield from map(process_block, iter_blocks(texts, texts))

    return arrow_udf(process_batches, return_type)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts`, and each start offset plus the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes_array(texts: pa.Array) -> np.ndarray:
    """Convert `texts` to a NumPy array of `bytes` objects."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def normalize_texts(texts: pa.Array, keep: str) -> pa.Array:
    """Lowercase `texts` and replace non-ASCII characters outside the regex classes `keep` with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), rf"[^{keep}\x00-\x7f]", " ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        num_extra_words = (lengths[long_spans] - 1) // 8
        word_offsets = (positions_within_groups(num_extra_words) + 1) * 8
        positions = np.repeat(starts[long_spans], num_extra_words) + word_offsets
        words = (
            u64_view[positions]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(ends[long_spans], num_extra_words) - positions, 8)
            ]
        )
        word_hashes = mix64(words + mix64(word_offsets.astype(np.uint64)))
        hashes[long_spans] += np.add.reduceat(
            word_hashes, np.cumsum(num_extra_words) - num_extra_words
        )
    return mix64(hashes)


def hash_tokens(texts: pa.Array, byte_classes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes and the number of tokens in each text.

    `byte_classes` maps each byte to a class. A token is a run of one class; class 0 is a separator.
    """
    data, offsets = get_bytes_and_offsets(texts)
    classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_indices = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[token_indices]
    return hash_spans(data, starts, boundaries[token_indices + 1]), np.diff(
        np.searchsorted(starts, offsets)
    )


def positions_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, for consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def merge_counts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (keys, counts) pairs into sorted unique keys and their summed counts."""
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def preaggregate_counts(
    chunks: Iterable[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count integer keys map-side before a shuffle. Partial counts are flushed when the buffer
    fills up, so a key may be emitted more than once.
    """
    partial_counts: list[tuple[np.ndarray, np.ndarray]] = []
    for keys in _coalesce_chunks(chunks):
        partial_counts.append(np.unique(keys, return_counts=True))
        if sum(len(unique_keys) for unique_keys, _ in partial_counts) > 2 * _TALLY_KEYS:
            partial_counts = [merge_counts(partial_counts)]
            if len(partial_counts[0][0]) > _TALLY_KEYS:
                yield partial_counts.pop()
    if partial_counts:
        yield merge_counts(partial_counts)


def _coalesce_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk)
        if size >= _TALLY_KEYS:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)
