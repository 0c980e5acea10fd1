"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonring (Qin and Xiao, 2018).

The 64 bits of a fingerprint are split into a ring of segments. If two fingerprints are within
Hamming distance d, there is a start segment from which every chain of consecutive segments differs
in no more than its proportional share of d. The prefix of such a chain is nearly identical in both,
which provides the shuffle keys; the rest prunes candidate pairs before the full Hamming check.

Large groups are never compared pairwise. Identical fingerprints are deduplicated, oversized buckets
are split on further bits until they are small, and each bucket emits a spanning forest instead of
all matching pairs. The forests are contracted on the executors until no edges remain, even when the
graph is small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice, repeat
from operator import and_, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    getbit,
    lit,
    posexplode,
    row_number,
    sequence,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillroll.llm.blocks import to_bytes_array, make_block_udf, positions_within_groups
from tillroll.llm.columns import content_hash, sanitize_text, unique_column_name
from tillroll.operators.components import connected_components
from tillroll.operators.frames import union_all
from tillroll.operators.skew import apply_per_key, salted_join
from tillroll.sources.scratch import materialize

BUCKET_ROWS = 1_024

_FINGERPRINT_BITS = 64
_BUCKET_KEY = ["start", "key"]
_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_MEMBERS_PER_BATCH = 2**15


def fingerprint(text: Column | str = "text", shingle_size: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    ASCII letters are lower-cased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than
    `shingle_size` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _simhash(text, shingle_size) for text in to_bytes_array(texts)
        )
        return pa.array(np.frombuffer(buffer, "<i8"))

    return make_block_udf(lambda: compute_fingerprints, "long")(sanitize_text(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 3,
    max_distance: int = 3,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its group.

    Fingerprints match if their Hamming distance is at most `max_distance`, and groups are the
    connected components of the matches. Null and empty texts are matched like any others, and
    duplicate rows are preserved. A row with a null id is grouped as usual, but `component_id` is
    null only if every id in the group is null. `bucket_rows` does not affect the result.
    """
    grouped_df = _assign_components(docs, shingle_size, max_distance, bucket_rows)
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest `doc_id`.

    Groups are those of `find_near_duplicate_groups`, and all columns are preserved. Ties on
    `doc_id` are broken by content hash.
    """
    grouped_df = _assign_components(docs, shingle_size, max_distance, BUCKET_ROWS)
    min_id_df = grouped_df.where(col("doc_id").eqNullSafe(col("component_id")))
    canonical_df = min_id_df.groupBy("component", "doc_id").agg(
        F.min("text_hash").alias("text_hash")
    )

    # Plain, non-null key columns let the window and the join share one shuffle of the texts.
    *join_keys, row_number_col = (
        unique_column_name(docs, name) for name in ("_id", "_hash", "_place")
    )
    canonical_df = canonical_df.select(sanitize_text("doc_id"), "text_hash").toDF(
        *join_keys
    )
    keyed_df = docs.withColumns(
        dict(zip(join_keys, (sanitize_text("doc_id"), _text_hash())))
    )
    numbered_df = keyed_df.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(*join_keys).orderBy(content_hash(docs))),
    )
    return (
        numbered_df.where(col(row_number_col) == 1)
        .join(canonical_df, join_keys, "left_semi")
        .drop(*join_keys, row_number_col)
    )


@dataclass(frozen=True)
class SegmentRing:
    """Pigeonring segment masks and thresholds for a maximum Hamming distance of `most_bits`."""

    most_bits: int

    def __post_init__(self) -> None:
        if not 0 <= self.most_bits <= 7:
            raise ValueError("fingerprints can be linked at 0 to 7 differing bits")

    @property
    def segments(self) -> int:
        return 2 * (self.most_bits + 1)

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `length` segments."""
        return length * self.most_bits // self.segments

    def chain(self, start: int, length: int) -> int:
        """Return the bit mask of `length` consecutive segments beginning at `start`."""
        return sum(
            self._segment((start + offset) % self.segments) for offset in range(length)
        )

    def probes(self) -> list[tuple[int, int]]:
        """Return (start, mask) pairs. Matching fingerprints agree under a mask of their chain.

        Each mask is the longest chain with a one-bit budget, minus a segment that may contain the
        differing bit. A distance of three gives 24 masks of 32 bits each.
        """
        if not self.most_bits:
            return [(0, self.chain(0, self.segments))]
        lengths = [n for n in range(1, self.segments + 1) if self.budget(n) == 1]
        return [
            (start, self.chain(start, lengths[-1]) - self.chain(start + length - 1, 1))
            for start in range(self.segments)
            for length in lengths
        ]

    def checks(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks, budget) for the longest chain of each budget, with masks indexed by start.

        The last entry covers the whole ring.
        """
        max_length_by_budget = {self.budget(n): n for n in range(1, self.segments + 1)}
        starts = range(self.segments)
        return [
            (
                np.array([self.chain(start, length) for start in starts], np.uint64),
                budget,
            )
            for budget, length in max_length_by_budget.items()
        ]

    def _segment(self, index: int) -> int:
        return (1 << _FINGERPRINT_BITS * (index + 1) // self.segments) - (
            1 << _FINGERPRINT_BITS * index // self.segments
        )


def _simhash(text: bytes, shingle_size: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_size, len(words))
    num_shingles = len(words) - width + 1 if words else 0
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", num_shingles
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _text_hash() -> Column:
    return xxhash64(sanitize_text("text")).alias("text_hash")


def _assign_components(
    docs: DataFrame, shingle_size: int, max_distance: int, bucket_rows: int
) -> DataFrame:
    ring = SegmentRing(max_distance)
    simhash = fingerprint("text", shingle_size).alias("fingerprint")
    hashed_df = materialize(docs.select("doc_id", _text_hash(), simhash))
    fingerprints_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    components_df = connected_components(
        _build_edges(fingerprints_df, ring, bucket_rows), few_edges=0
    )
    assigned_df = fingerprints_df.join(
        components_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    assigned_df = materialize(
        assigned_df.withColumn("component", coalesce("component", "fingerprint"))
    )
    component_ids_df = assigned_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return salted_join(
        hashed_df,
        salted_join(assigned_df, component_ids_df, "component"),
        "fingerprint",
    )


def _build_edges(
    fingerprints_df: DataFrame, ring: SegmentRing, bucket_rows: int
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all matches."""
    value = col("fingerprint")
    # Above this size, distinct members vary in enough bits for every part of a split to get one.
    is_small = col("size") <= max(bucket_rows, 2**ring.most_bits)

    small_bucket_dfs = []
    members_df = materialize(_find_bucket_members(fingerprints_df, ring))
    while True:
        small_bucket_dfs.append(
            members_df.where(is_small).groupBy(*_BUCKET_KEY).agg(collect_list(value))
        )
        if members_df.where(~is_small).isEmpty():
            break
        # Pigeonhole principle: matches agree on at least one of most_bits + 1 parts of the varying bits.
        part = explode(
            _split_mask_round_robin(col("varying"), ring.most_bits + 1)
        ).alias("part")
        oversized_df = members_df.where(~is_small).select(
            "fingerprint", *_BUCKET_KEY, part
        )
        entries_df = oversized_df.select(
            "fingerprint", "start", _key(value, col("part"), col("key"))
        )
        members_df = materialize(_bucket_members_by_join(entries_df))

    buckets = union_all(small_bucket_dfs).toDF(*_BUCKET_KEY, "members").drop("key")
    return buckets.mapInArrow(
        partial(_build_spanning_forests, checks=ring.checks()), "a long, b long"
    ).distinct()


def _find_bucket_members(fingerprints_df: DataFrame, ring: SegmentRing) -> DataFrame:
    """Return fingerprints that share a probe bucket, with the bucket's `size` and `varying` bits.

    All masks with the same start have some bits in common, the `stem`. Partitioning by the stem
    colocates their buckets, so each fingerprint is shuffled once per start instead of once per
    probe.
    """
    value = col("fingerprint")
    probes_by_start = groupby(ring.probes(), key=itemgetter(0))
    masks = [
        [_to_signed_int64(mask) for _, mask in probes] for _, probes in probes_by_start
    ]
    stems = array(
        *(value.bitwiseAND(reduce(and_, start_masks)) for start_masks in masks)
    )

    def explode_probes(chains_df: DataFrame) -> DataFrame:
        probes_df = chains_df.withColumn("mask", explode(lit(masks)[col("start")]))
        return probes_df.select(*chains_df.columns, _key(value, col("mask")))

    return apply_per_key(
        [
            fingerprints_df.select(
                "fingerprint", posexplode(stems).alias("start", "stem")
            )
        ],
        "stem",
        work=lambda chains_df: _bucket_members_colocated(explode_probes(chains_df)),
        hot_work=lambda chains_df: _bucket_members_by_join(
            explode_probes(chains_df).drop("stem")
        ),
    )


def _bucket_members_colocated(entries_df: DataFrame) -> DataFrame:
    """Return entries that share a bucket, without a shuffle if they are partitioned by `stem`."""
    value = col("fingerprint")
    window = Window.partitionBy("key", "start", "stem")
    varying_bits = bit_or(value).over(window).bitwiseXOR(bit_and(value).over(window))
    members_df = entries_df.withColumn("size", count("*").over(window)).where(
        col("size") > 1
    )
    return members_df.withColumn("varying", varying_bits).drop("stem")


def _bucket_members_by_join(entries_df: DataFrame) -> DataFrame:
    """Return entries that share a bucket, using a join as a bucket may not fit in one task."""
    value = col("fingerprint")
    varying_bits = bit_or(value).bitwiseXOR(bit_and(value)).alias("varying")
    bucket_stats_df = entries_df.groupBy(*_BUCKET_KEY).agg(
        count("*").alias("size"), varying_bits
    )
    return entries_df.join(
        materialize(bucket_stats_df.where(col("size") > 1)), _BUCKET_KEY
    )


def _key(value: Column, mask: Column, *parent_keys: Column) -> Column:
    return xxhash64(mask, value.bitwiseAND(mask), *parent_keys).alias("key")


def _to_signed_int64(mask: int) -> int:
    return mask - (mask >> _FINGERPRINT_BITS - 1 << _FINGERPRINT_BITS)


def _split_mask_round_robin(mask: Column, parts: int) -> Column:
    """Distribute the set bits of `mask` round-robin across `parts` masks."""
    positions = F.filter(
        sequence(lit(0), lit(_FINGERPRINT_BITS - 1)), lambda b: getbit(mask, b) == 1
    )
    bits = transform(
        positions, lambda b: call_function("shiftleft", lit(1).cast("long"), b)
    )

    def build_submask(part_index: int) -> Column:
        part_bits = F.filter(bits, lambda _, index: index % parts == part_index)
        return aggregate(
            part_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_submask, range(parts)))


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], checks: list[tuple[np.ndarray, int]]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        chunk_starts = np.unique(
            np.cumsum(sizes) // _MEMBERS_PER_BATCH, return_index=True
        )[1]
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            yield _build_spanning_forest(batch.slice(start, end - start), checks)


def _build_spanning_forest(
    buckets: pa.RecordBatch, checks: list[tuple[np.ndarray, int]]
) -> pa.RecordBatch:
    """Return an edge from each non-root member to the minimum of its component in `buckets`."""
    sizes = buckets["members"].value_lengths().to_numpy()
    members = buckets["members"].flatten().to_numpy()
    starts = np.repeat(buckets["start"].to_numpy(), sizes)
    remaining_in_bucket = np.repeat(sizes, sizes) - positions_within_groups(sizes) - 1
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))

    pending = np.arange(len(members))
    for offset in range(1, sizes.max()):
        left = pending = pending[remaining_in_bucket[pending] >= offset]
        diff_bits = (members[left] ^ members[left + offset]).view(np.uint64)
        for masks, budget in checks:
            within_budget = np.bitwise_count(diff_bits & masks[starts[left]]) <= budget
            left = left[within_budget]
            diff_bits = diff_bits[within_budget]
        roots = _union_roots(roots, node_ids[left], node_ids[left + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[non_roots], "b": nodes[roots[non_roots]]})


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
