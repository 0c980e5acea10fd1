"""Exact substring deduplication using merged Burrows-Wheeler transforms.

1. Texts are split into overlapping chunks, and `anchors` routes every candidate range to the same
   group as its copies. This step only partitions the text; it does not identify duplicates.
2. Each group is transformed in shards. Interleave refinement merges the shards' transforms into the
   group's suffix order and common prefix lengths, without re-sorting the suffixes.
3. Suffixes with a common prefix of `length` bytes form an interval in that order. All but the
   earliest suffix in each interval are duplicates.

Text that is too frequent for one group is salted across several. The first occurrences from each of
those groups are searched again in further iterations, until all copies have been compared. Group
size does not grow with the corpus, and the result matches a single suffix array over all texts.
"""

from __future__ import annotations

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillroll.functions.keys import named
from tillroll.llm.anchors import find_shared_ranges, merge_ranges
from tillroll.llm.blocks import get_bytes_and_offsets
from tillroll.llm.burrows_wheeler import merge, transform
from tillroll.llm.columns import sanitize_text
from tillroll.operators.frames import union_all
from tillroll.operators.skew import lookup_join
from tillroll.sources.scratch import materialize_and_clean_shuffles

_WINDOWS_PER_CHUNK = 2**13
_SHARD_BYTES = 2**16
_PARTITIONS_PER_GROUP = 4

# This byte never occurs in valid UTF-8.
_SEPARATOR = 0xFF

# Composite key that identifies a document. Its sort order defines which document is earlier.
_DOCUMENT_KEY = ["lacks_id", "id", "digest"]
_RANGES_SCHEMA = (
    "lacks_id boolean, id long, digest long, low long, high long, content binary"
)


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, group_bytes: int = 2**20
) -> DataFrame:
    """Return `docs` with each text's `removed` UTF-8 byte spans and its remaining `kept` bytes.

    A byte is removed if it lies in a substring of `length` bytes that also starts earlier, either
    in the same document or in one with a smaller `doc_id`. Matches are evaluated on the original
    input, may overlap, and never cross document boundaries. Spans are maximal, sorted and half-open
    [`start`, `end`). They may split a multi-byte character, so `kept` is binary.

    Null text is treated as empty, and texts are never truncated. Null ids sort last, and different
    texts with the same id are ordered by hash. Rows with the same id and text count as one document
    and all receive its result. Existing `removed` and `kept` columns are replaced. `group_bytes`
    only controls task size; each task uses about 80 times that much memory.
    """
    if not 1 <= length <= _WINDOWS_PER_CHUNK:
        raise ValueError(f"length must be from 1 to {_WINDOWS_PER_CHUNK}, not {length}")
    content = sanitize_text("text").cast("binary")
    doc_id = col("doc_id").cast("long")
    passthrough_cols = [
        named(name) for name in docs.columns if name.lower() not in ("removed", "kept")
    ]
    keyed_docs = docs.select(
        doc_id.isNull().alias("lacks_id"),
        zeroifnull(doc_id).alias("id"),
        xxhash64(content).alias("digest"),
        struct(*passthrough_cols).alias("row"),
    )
    content = sanitize_text(col("row.text")).cast("binary")
    texts = keyed_docs.select(*_DOCUMENT_KEY, content.alias("content"))

    spans = merge_ranges(
        _find_duplicate_ranges(texts, length, group_bytes), _DOCUMENT_KEY
    )
    span = struct(col("low").alias("start"), col("high").alias("end"))
    spans_by_doc = spans.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list(span)).alias("removed")
    )
    removed = coalesce("removed", array())
    return keyed_docs.join(
        spans_by_doc.hint("shuffle_hash"), _DOCUMENT_KEY, "left"
    ).select(
        "row.*", removed.alias("removed"), _remove_spans(content, removed).alias("kept")
    )


def _find_duplicate_ranges(
    texts: DataFrame, length: int, group_bytes: int
) -> DataFrame:
    """Return byte ranges whose union covers exactly the duplicate substrings of each document."""
    # A partition must fit several copies of a chunk, or iterating would not shrink it.
    partition_bytes = max(group_bytes // _PARTITIONS_PER_GROUP, 16 * length)
    chunks = _split_into_chunks(
        texts, length, min(_WINDOWS_PER_CHUNK, partition_bytes // 16)
    )
    duplicate_dfs = []
    for iteration in count():
        ranges = _search_duplicates(chunks, length, partition_bytes, iteration)
        duplicate_dfs.append(ranges.where(col("content").isNull()).drop("content"))
        chunks = ranges.where(col("content").isNotNull())
        if chunks.isEmpty():
            return union_all(duplicate_dfs)


def _split_into_chunks(
    texts: DataFrame, length: int, windows_per_chunk: int
) -> DataFrame:
    """Split texts into overlapping chunks at offset `low`, with each window in exactly one."""
    last_start = (octet_length("content") - length).cast("long")
    chunk_starts = when(
        last_start >= 0, sequence(lit(0), last_start, lit(windows_per_chunk))
    )

    def build_chunk(start: Column) -> Column:
        content = substring(
            "content", (start + 1).cast("int"), windows_per_chunk + length - 1
        )
        return struct(start.alias("low"), content.alias("content"))

    return texts.select(*_DOCUMENT_KEY, inline(F.transform(chunk_starts, build_chunk)))


def _search_duplicates(
    chunks: DataFrame, length: int, partition_bytes: int, iteration: int
) -> DataFrame:
    """Return duplicate ranges (null `content`) and ranges to search again (non-null `content`)."""
    chunk_id = xxhash64(*_DOCUMENT_KEY, "low", lit(iteration)).alias("stretch")
    chunks = chunks.select(
        *_DOCUMENT_KEY, chunk_id, col("low").alias("offset"), "content"
    )
    ranges = find_shared_ranges(chunks, length, whole=iteration > 0)

    range_size = col("high") - col("low")
    [(total_bytes,)] = ranges.agg(zeroifnull(F.sum(range_size))).collect()
    num_groups = max(
        1, math.ceil(total_bytes / (partition_bytes * _PARTITIONS_PER_GROUP))
    )
    salt_counts = ranges.groupBy("home").agg(
        ceil(F.sum(range_size) / partition_bytes).alias("ways")
    )
    skewed_keys = materialize_and_clean_shuffles(salt_counts.where(col("ways") > 1))
    group_id = pmod(xxhash64("home", pmod("stretch", "ways")), lit(num_groups))
    routed_ranges = lookup_join(ranges, skewed_keys, "home", "left").withColumn(
        "group", group_id
    )
    pieces = chunks.join(routed_ranges.hint("shuffle_hash"), "stretch").select(
        "group",
        *_DOCUMENT_KEY,
        (col("offset") + col("low")).alias("low"),
        col("ways").isNotNull().alias("is_dealt"),
        substring("content", col("low") + 1, range_size).alias("content"),
    )

    def search_group(group: pa.Table) -> pa.Table:
        return _search_group(group, length)

    # Groups are small but CPU-heavy, so fix the partition count to prevent size-based coalescing.
    shuffle_partitions = int(
        pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    grouped = pieces.repartition(
        min(shuffle_partitions, 2 * num_groups), "group"
    ).groupBy("group")
    return materialize_and_clean_shuffles(
        grouped.applyInArrow(search_group, _RANGES_SCHEMA)
    )


def _search_group(pieces: pa.Table, length: int) -> pa.Table:
    pieces = pieces.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEY, "low")])
    data, offsets = get_bytes_and_offsets(pieces["content"].combine_chunks())
    data, offsets = np.insert(data, offsets[1:], _SEPARATOR), offsets + np.arange(
        len(offsets)
    )
    sizes = np.diff(offsets)
    doc_offsets = pieces["low"].to_numpy()

    # Pieces may overlap, so order each byte by its document and its offset within that document.
    keys = [pieces[name].to_numpy() for name in _DOCUMENT_KEY]
    doc_indices = np.cumsum(np.any([key != np.roll(key, 1) for key in keys], axis=0))
    positions = np.arange(len(data))
    order_keys = positions + np.repeat(
        (doc_indices << 32) + doc_offsets - offsets[:-1], sizes
    )
    is_window_start = positions + length < np.repeat(offsets[1:], sizes)
    is_duplicate = (
        _has_earlier_occurrence(data, _shard_bounds(offsets), order_keys, length)
        & is_window_start
    )
    is_unresolved = (
        is_window_start
        & ~is_duplicate
        & np.repeat(pieces["is_dealt"].to_numpy(), sizes)
    )

    def build_ranges(window_mask: np.ndarray, with_content: bool) -> pa.Table:
        starts, ends = (
            np.flatnonzero(np.diff(window_mask, prepend=False)).reshape(-1, 2).T
        )
        ends, piece_indices = (
            ends + length - 1,
            np.searchsorted(offsets, starts, "right") - 1,
        )
        shifts = doc_offsets[piece_indices] - offsets[piece_indices]
        contents = [
            data[start:end].tobytes() if with_content else None
            for start, end in zip(starts, ends)
        ]
        range_cols = {"low": starts + shifts, "high": ends + shifts}
        range_cols["content"] = pa.array(contents, pa.binary())
        return pa.table(
            {name: key[piece_indices] for name, key in zip(_DOCUMENT_KEY, keys)}
            | range_cols
        )

    return pa.concat_tables(
        [build_ranges(is_duplicate, False), build_ranges(is_unresolved, True)]
    )


def _has_earlier_occurrence(
    data: np.ndarray, bounds: list[int], order_keys: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the positions whose next `length` bytes also occur at a lower order key."""
    shards = [transform(data[start:end], length) for start, end in pairwise(bounds)]
    merged = merge([shard.symbols for shard in shards], length)
    suffix_array = np.concatenate(
        [shard.starts + offset for shard, offset in zip(shards, bounds)]
    )[merged.rows]

    interval_starts = np.flatnonzero(merged.common_prefixes < length)
    order_keys = order_keys[suffix_array]
    earliest = np.repeat(
        np.minimum.reduceat(order_keys, interval_starts),
        np.diff(interval_starts, append=len(data)),
    )
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_array[order_keys > earliest]] = True
    return is_duplicate


def _shard_bounds(offsets: np.ndarray) -> list[int]:
    """Return shard boundaries between pieces, keeping shards small enough to sort in CPU cache."""
    bounds = [0]
    while bounds[-1] < offsets[-1]:
        end_index = np.searchsorted(offsets, bounds[-1] + _SHARD_BYTES, "right")
        bounds.append(int(offsets[end_index - 1]))
    return bounds


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside `spans`. `array_join` requires strings; the casts preserve bytes."""
    starts = concat(array(lit(0)), spans["end"]).cast("array<int>")

    def concat_gaps(content: Column) -> Column:
        ends = concat(spans["start"], array(octet_length(content))).cast("array<int>")
        parts = zip_with(
            starts, ends, lambda start, end: substring(content, start + 1, end - start)
        )
        return array_join(parts.cast("array<string>"), "").cast("binary")

    # Bind the content as a lambda argument so it is evaluated once rather than once per span.
    return F.transform(array(content), concat_gaps)[0]
