"""Ranked keyword search, with integer BM25 scores computed by dense matrix multiplication.

The corpus is scanned once and indexed into tiles of a few hundred documents, storing frequencies
only for terms that may occur in a query item. Each task processes one band of tiles and one block
of items. For each batch of a few dozen items, it builds a dense weight matrix over the terms they
share with a tile and multiplies it by the tile's dense impact matrix.

BLAS uses doubles, which represent integers below 2**53 exactly. Terms are therefore processed in
slices small enough that no sum reaches that limit, and the partial results are summed as integers.
This makes ties exact, and each tile contributes every document tied with its k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tillroll.llm.blocks import (
    iter_blocks,
    positions_within_groups,
    get_bytes_and_offsets,
    hash_spans,
)
from tillroll.llm.columns import sanitize_text
from tillroll.llm.gathering import build_hash_bitmap, get_bitmap_positions
from tillroll.operators.skew import salted_join
from tillroll.sources.scratch import materialize, materialize_and_count

_MAX_EXACT_DOUBLE_INT = 2**53
_IMPACT_SCALE = 10**6

# Translation table: lowercase ASCII letters, keep digits and non-ASCII bytes, map the rest to 0.
_TERM_BYTES = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0 for b in range(256)
).lower()

_TILE_SCHEMA = """
    doc_ids array<long>, lengths array<long>, terms array<binary>, frequencies array<long>,
    holders binary, counts binary, documents long, tokens long, postings long"""


@dataclass(frozen=True)
class BM25Config:
    """Fixed-point BM25 parameters, with k1 in tenths and b in hundredths.

    Given N documents with L tokens in total, a term with document frequency df has weight
    floor(`weight_scale` * ln((2N + 2) / (2df + 1))). A document with n tokens has length norm
    m = 100 - b + (b * n * N) div L, and a term with frequency tf has impact
    (10**9 * tf) div (1000 * tf + k1 * m). The score sums weight * impact over an item's terms.
    """

    k1: int = 20
    b: int = 50
    weight_scale: int = 1_000


@dataclass(frozen=True)
class TilingConfig:
    """Matrix and task size settings. These do not affect the results."""

    tile_items: int = 32
    tile_documents: int = 512
    tile_terms: int = 1_024
    band_postings: int = 2**20
    block_terms: int = 2**20
    fewest_block_terms: int = 2**14

    def grid(self, postings: int, item_terms: int, tasks: int) -> tuple[int, int]:
        """Return the number of document bands and item blocks. Every band-block pair is searched.

        With few bands, items are split into more blocks than memory requires, to avoid idle tasks.
        """
        num_bands = max(1, math.ceil(postings / self.band_postings))
        blocks_for_parallelism = min(
            math.ceil(2 * tasks / num_bands), item_terms // self.fewest_block_terms
        )
        return num_bands, max(
            1, math.ceil(item_terms / self.block_terms), blocks_for_parallelism
        )


class _SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format, with one row per term and entries sorted by term."""

    terms: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    def only(self, term_mask: np.ndarray) -> _SparseMatrix:
        """Return the rows selected by `term_mask`, reindexed from 0."""
        entry_mask = term_mask[self.terms]
        terms = (np.cumsum(term_mask) - 1)[self.terms[entry_mask]]
        return _SparseMatrix(
            terms, self.columns[entry_mask], self.values[entry_mask], self.width
        )

    def dense(self, start: int, end: int) -> np.ndarray:
        entry_slice = slice(*np.searchsorted(self.terms, [start, end]))
        matrix = np.zeros((end - start, self.width))
        matrix[self.terms[entry_slice] - start, self.columns[entry_slice]] = (
            self.values[entry_slice]
        )
        return matrix


def search_top_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int,
    scoring: BM25Config = BM25Config(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the top `k` documents per item as `item_id`, 1-based `rank`, `doc_id` and `score` > 0.

    Both inputs need a `text` column, which is tokenized into runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. Null and empty texts have no terms and are excluded from the
    document count. Texts are never truncated. Ties are broken by `doc_id`, nulls last. Duplicate
    documents are counted and returned each time. Rows sharing an `item_id`, which may be a string
    or null, are merged into one item with the union of their terms. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    items = items.select("item_id", sanitize_text("text").alias("text"))
    item_id_schema = StructType().add("item_id", items.schema[0].dataType)
    item_tokens_df = items.mapInArrow(
        _extract_item_terms, _extend_schema(item_id_schema, "term binary, hash long")
    )
    item_terms_df, term_count = materialize_and_count(item_tokens_df.distinct())

    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text("text").alias("text")
    )
    build_tiles = partial(
        _build_tiles,
        wanted=build_hash_bitmap(item_terms_df),
        most=tiling.tile_documents,
    )
    tiles_df = materialize(texts_df.mapInArrow(build_tiles, _TILE_SCHEMA))
    sum_exprs = (
        zeroifnull(F.sum(name)) for name in ("documents", "tokens", "postings")
    )
    [(doc_count, token_count, posting_count)] = tiles_df.agg(*sum_exprs).collect()

    doc_freqs_df = tiles_df.select(inline(arrays_zip("terms", "frequencies"))).toDF(
        "term", "df"
    )
    idf = log(lit(2.0 * doc_count + 2) / (2 * F.sum("df") + 1))
    weights_df = doc_freqs_df.groupBy("term").agg(
        floor(scoring.weight_scale * idf).alias("weight")
    )
    weighted_items = salted_join(item_terms_df, weights_df, "term").groupBy("item_id")
    weighted_items = weighted_items.agg(
        collect_list(struct("term", "weight")).alias("terms")
    )

    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_bands, num_blocks = tiling.grid(
        posting_count + doc_count, term_count, num_partitions
    )

    def partition_and_replicate(
        df: DataFrame, key: str, hash_dim: tuple[str, int], replica_dim: tuple[str, int]
    ):
        """Hash each row to one bucket of `hash_dim` and replicate it across all of `replica_dim`."""
        bucketed_df = df.withColumn(
            hash_dim[0], pmod(xxhash64(key), lit(hash_dim[1])).cast("int")
        )
        replicated_df = bucketed_df.withColumn(
            replica_dim[0], explode(sequence(lit(0), lit(replica_dim[1] - 1)))
        )
        # Groups are small but compute-heavy, so fix the partition count to avoid size-based coalescing.
        return replicated_df.repartition(num_partitions, "band", "block").groupBy(
            "band", "block"
        )

    def search_band(band: pa.Table, block: pa.Table) -> pa.Table:
        band, block = _encode_terms(band, block)
        impact_tiles = [
            _ImpactTile(tile, scoring, doc_count, token_count)
            for tile in band.to_struct_array()
        ]
        offsets = range(0, max(1, len(block)), tiling.tile_items)
        item_batches = (block.slice(offset, tiling.tile_items) for offset in offsets)
        return pa.concat_tables(
            _top_k_documents(batch, impact_tiles, k, tiling.tile_terms)
            for batch in item_batches
        )

    grid_dims = ("band", num_bands), ("block", num_blocks)
    grouped_tiles = partition_and_replicate(
        tiles_df.where(col("postings") > 0), "doc_ids", *grid_dims
    )
    cogrouped = grouped_tiles.cogroup(
        partition_and_replicate(weighted_items, "item_id", *reversed(grid_dims))
    )
    matches_df = cogrouped.applyInArrow(
        search_band, _extend_schema(item_id_schema, "doc_id long, score long")
    )
    rank_window = Window.partitionBy("item_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    rank = row_number().over(rank_window).alias("rank")
    return matches_df.select("item_id", rank, "doc_id", "score").where(col("rank") <= k)


def _encode_terms(band: pa.Table, block: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Dictionary-encode the terms of both tables, so bytes are compared once rather than per tile.

    Item terms that do not occur in the band are encoded as -1.
    """

    def with_terms(table: pa.Table, values: pa.Array) -> pa.Table:
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(table["terms"]).to_numpy())
        )
        return table.drop("terms").append_column(
            "terms", pa.ListArray.from_arrays(offsets, values)
        )

    band_terms = pc.list_flatten(band["terms"]).combine_chunks().dictionary_encode()
    item_terms, weights = pc.list_flatten(block["terms"]).combine_chunks().flatten()
    term_ids = pc.index_in(item_terms, band_terms.dictionary).fill_null(-1)
    return with_terms(band, band_terms.indices), with_terms(
        block, pc.make_struct(term_ids, weights)
    )


def _exact_product(
    left: _SparseMatrix, right: _SparseMatrix, max_terms: int
) -> np.ndarray:
    """Compute `left.T @ right` exactly as integers. Entries must be non-negative."""
    max_product = int(left.values.max(initial=1)) * int(right.values.max(initial=1))
    max_column_nnz = int(np.bincount(left.columns).max(initial=0))
    if max_product >= _MAX_EXACT_DOUBLE_INT or max_product * max_column_nnz >= 2**63:
        raise OverflowError("scores could not be exact; lower the scale of the weights")
    step = min(max_terms, (_MAX_EXACT_DOUBLE_INT - 1) // max_product)
    num_terms = int(left.terms.max(initial=-1)) + 1
    total = np.zeros((left.width, right.width), np.int64)
    for start in range(0, num_terms, step):
        end = min(start + step, num_terms)
        total += (left.dense(start, end).T @ right.dense(start, end)).astype(np.int64)
    return total


class _ImpactTile:
    """Inverted index for a tile of documents, with a precomputed BM25 impact for each posting."""

    def __init__(
        self, tile: pa.Scalar, scoring: BM25Config, documents: int, tokens: int
    ) -> None:
        doc_ids = tile["doc_ids"].values
        terms = tile["terms"].values.to_numpy()
        self.lacks_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self.ids = doc_ids.fill_null(0).to_numpy()
        doc_freqs = tile["frequencies"].values.to_numpy()
        order = np.argsort(terms)
        self._terms = terms[order]
        self._sizes = doc_freqs[order]
        self._firsts = (np.cumsum(doc_freqs) - doc_freqs)[order]
        self._holders = np.frombuffer(tile["holders"].as_buffer(), np.uint16)
        term_freqs = np.frombuffer(tile["counts"].as_buffer(), np.uint32).astype(
            np.int64
        )
        # Use Python ints: on a large corpus this product overflows 64 bits before the division.
        relative_lengths = [
            scoring.b * n * documents // tokens for n in tile["lengths"].as_py()
        ]
        norms = scoring.k1 * (100 - scoring.b + np.array(relative_lengths, np.int64))
        self._values = (
            1000
            * _IMPACT_SCALE
            * term_freqs
            // (1000 * term_freqs + norms[self._holders])
        )

    def over(self, vocabulary: np.ndarray) -> _SparseMatrix:
        tile_idx = np.searchsorted(self._terms, vocabulary)
        vocab_idx = np.flatnonzero(
            self._terms.take(tile_idx, mode="clip") == vocabulary
        )
        doc_freqs = self._sizes[tile_idx[vocab_idx]]
        posting_idx = np.repeat(
            self._firsts[tile_idx[vocab_idx]], doc_freqs
        ) + positions_within_groups(doc_freqs)
        doc_idx = self._holders[posting_idx]
        impacts = self._values[posting_idx]
        return _SparseMatrix(
            np.repeat(vocab_idx, doc_freqs), doc_idx, impacts, len(self.ids)
        )


def _top_k_documents(
    items: pa.Table, tiles: Sequence[_ImpactTile], k: int, max_terms: int
) -> pa.Table:
    """Return the top `k` documents across all `tiles` for each item in a small batch."""
    term_lists = items["terms"].combine_chunks()
    terms, weights = term_lists.flatten().flatten()
    vocabulary, vocab_idx = np.unique(terms.to_numpy(), return_inverse=True)
    item_idx = pc.list_parent_indices(term_lists).to_numpy()
    order = np.argsort(vocab_idx, kind="stable")
    weight_matrix = _SparseMatrix(
        vocab_idx[order], item_idx[order], weights.to_numpy()[order], len(items)
    )

    # The rows of `top_k` are: item index, negated score, null doc_id flag and doc_id.
    top_k = np.empty((4, 0), np.int64)
    thresholds = np.ones(len(items), np.int64)
    for tile in tiles:
        impact_matrix = tile.over(vocabulary)
        term_mask = np.bincount(impact_matrix.terms, minlength=len(vocabulary)) > 0
        scores = _exact_product(
            weight_matrix.only(term_mask), impact_matrix.only(term_mask), max_terms
        )
        if len(tile.ids) > k:
            thresholds = np.maximum(thresholds, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(scores >= thresholds[:, None])
        matches = [
            rows,
            -scores[rows, columns],
            tile.lacks_id[columns],
            tile.ids[columns],
        ]
        top_k = np.hstack([top_k, matches])
        top_k = top_k[:, np.lexsort(top_k[::-1])]
        ranks = positions_within_groups(np.bincount(top_k[0]))
        thresholds[top_k[0, ranks == k - 1]] = -top_k[1, ranks == k - 1]
        top_k = top_k[:, ranks < k]
    item_ids = items["item_id"].take(top_k[0])
    doc_ids = pa.array(top_k[3], mask=top_k[2] > 0)
    return pa.table({"item_id": item_ids, "doc_id": doc_ids, "score": -top_k[1]})


def _terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize `texts` into a flat, dictionary-encoded term array and a token count per text."""
    data, offsets = get_bytes_and_offsets(texts)
    normalized = data.tobytes().translate(_TERM_BYTES)
    is_term_byte = np.frombuffer(normalized, np.uint8) > 0
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_term_byte[1:] != is_term_byte[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    term_runs = np.flatnonzero(is_term_byte[boundaries[:-1]])
    term_offsets = np.append(
        0, np.cumsum(boundaries[term_runs + 1] - boundaries[term_runs])
    ).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(term_offsets),
        pa.py_buffer(normalized.translate(None, b"\0")),
    ]
    terms = pa.Array.from_buffers(pa.binary(), len(term_runs), buffers)
    return terms.dictionary_encode(), np.diff(
        np.searchsorted(boundaries[term_runs], offsets)
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(terms)
    return hash_spans(data, offsets[:-1], offsets[1:]).view(np.int64)


def _extract_item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_blocks(batch, batch["text"]):
            encoded_terms, lengths = _terms(block["text"])
            item_ids = block[0].take(np.repeat(np.arange(len(block)), lengths))
            terms = encoded_terms.dictionary_decode()
            yield pa.record_batch(
                {"item_id": item_ids, "term": terms, "hash": _hash_terms(terms)}
            )


def _build_tiles(
    batches: Iterator[pa.RecordBatch], wanted: np.ndarray, most: int
) -> Iterator[pa.RecordBatch]:
    """Yield a row per tile of up to `most` documents, with postings for the `wanted` term bitmap."""
    for batch in batches:
        for block in iter_blocks(batch, batch["text"]):
            for start in range(0, len(block), most):
                yield _build_tile(block.slice(start, most), wanted)


def _build_tile(docs: pa.RecordBatch, wanted: np.ndarray) -> pa.RecordBatch:
    terms, lengths = _terms(docs["text"])
    bit_positions = get_bitmap_positions(_hash_terms(terms.dictionary))
    term_ids = terms.indices.to_numpy().astype(np.int64)
    in_bitmap = (wanted[bit_positions >> 6] >> (bit_positions & 63) & 1).astype(bool)
    term_doc_keys = (term_ids << 16 | np.repeat(np.arange(len(docs)), lengths))[
        in_bitmap[term_ids]
    ]
    postings, term_freqs = np.unique(term_doc_keys, return_counts=True)
    indexed_term_ids, doc_freqs = np.unique(postings >> 16, return_counts=True)
    list_fields = {
        "doc_ids": docs["doc_id"],
        "lengths": lengths,
        "terms": terms.dictionary.take(indexed_term_ids),
        "frequencies": doc_freqs,
    }
    scalar_fields = {
        "holders": postings.astype(np.uint16).tobytes(),
        "counts": term_freqs.astype(np.uint32).tobytes(),
        "documents": np.count_nonzero(lengths),
        "tokens": len(term_ids),
        "postings": len(postings),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_fields.items()
    }
    return pa.record_batch(
        row | {name: [value] for name, value in scalar_fields.items()}
    )


def _extend_schema(base_schema: StructType, extra_ddl: str) -> StructType:
    return StructType([*base_schema, *StructType.fromDDL(extra_ddl)])
