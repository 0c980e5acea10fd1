"""Exact top-k search by inner product, based on FEXIPRO (Li et al., 2017).

Candidates are scanned in descending order of norm. By Cauchy-Schwarz, a query can terminate early
once the product of the norms falls below its k-th best score. Until then, vectors are rotated into
the SVD basis, where the partial inner product over the leading dimensions plus the product of the
residual norms gives a tight upper bound. Only pairs that survive pruning are scored exactly, using
integer arithmetic.

Candidates are range-partitioned by norm into bands. The first band gives each query a score
threshold (`floor`), and the query is then sent only to bands that could meet it. Each task
processes a tile of one band and one query block, and a band is replicated only for the blocks that
need it. Pruning is lossless, so the result matches a brute-force search.
"""

from __future__ import annotations

import json
import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    format_string,
    from_json,
    isnotnull,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    spark_partition_id,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tillroll.llm.blocks import positions_within_groups
from tillroll.sources.scratch import materialize, materialize_and_count

# Scores saturate at the int64 limits, so these values also represent overflow.
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_NO_SCORE_THRESHOLD = _LOWEST
_INT64_SAFE_LIMIT = 2.0**62
_BOUND_TOLERANCE_FACTOR = 1 + 1e-9
_LEADING_SHARE = 0.8
_MAX_STEP_SIZE = 512
_PAIR_BATCH_SIZE = 2**12
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Compute floor(scale * x) per component, as a double so the result is exact at any magnitude.

    Null and non-finite components become null.
    """

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        floored = when(F.abs(scaled) < _INT64_SAFE_LIMIT, floor(scaled).cast("double"))
        return floored.when(F.abs(scaled) < math.inf, scaled)

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    band_rows: int = 16_384,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer-valued `vector`, stored as integers or doubles. Ties
    are broken by ascending id, and candidates with the same id as the query are excluded. Rows with
    a null id, vector or component are dropped. Intermediate sums never overflow; an error is raised
    only if a returned score does not fit in a long. Shorter vectors are zero-padded. Duplicate
    candidates are preserved, while queries are deduplicated by id, keeping the minimum vector.
    `band_rows` and `block_rows` only affect task size.
    """
    query_df = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    query_df, query_count = materialize_and_count(_with_norm(query_df))
    candidate_df, candidate_count = materialize_and_count(
        _with_norm(_filter_valid_vectors(candidates))
    )
    partitioned_df = candidate_df.repartitionByRange(
        max(1, math.ceil(candidate_count / band_rows)), desc("length"), "vec_id"
    )
    banded_df = materialize(partitioned_df.withColumn("band", spark_partition_id()))
    max_norms = dict(sorted(banded_df.groupBy("band").agg(F.max("length")).collect()))
    first_band, *other_bands = list(max_norms) or [0]

    num_blocks = max(1, math.ceil(query_count / block_rows))
    block = pmod(xxhash64("vec_id"), lit(num_blocks)).cast("int")
    initial_cols = {
        "block": block,
        "last_band": lit(first_band),
        "floor": lit(_NO_SCORE_THRESHOLD),
    }
    matches_df = materialize(
        _search_bands(query_df.withColumns(initial_cols), banded_df, [first_band], k)
    )

    if other_bands:
        threshold = when(count("*") == k, F.min("score")).alias("floor")
        thresholds_df = matches_df.groupBy(col("query_id").alias("vec_id")).agg(
            threshold
        )
        query_df = query_df.join(thresholds_df, "vec_id", "left")
        query_df = query_df.withColumn(
            "floor", coalesce("floor", lit(_NO_SCORE_THRESHOLD))
        )
        pending_df = _assign_query_blocks(
            query_df, {band: max_norms[band] for band in other_bands}, block_rows
        )
        matches_df = matches_df.unionByName(
            _search_bands(pending_df, banded_df, other_bands, k)
        )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    top_k_df = matches_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(col("rank") <= k)
    overflow_error = raise_error(
        format_string("a score of query %d exceeds a long", "query_id")
    )
    score = col("score")
    return top_k_df.withColumn(
        "score", when(score.isin(_LOWEST, _HIGHEST), overflow_error).otherwise(score)
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors_df = rows.select(col("vec_id").cast("long"), "vector")
    return vectors_df.where(col("vec_id").isNotNull() & forall("vector", isnotnull))


def _with_norm(rows: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.withColumn("length", sqrt(squared_norm))


def _assign_query_blocks(
    query_df: DataFrame, max_norms: dict[int, float], block_rows: int
) -> DataFrame:
    """Keep queries whose `floor` some band could meet, and add the last such band as `last_band`.

    Queries are assigned to a `block` by `last_band`, so the few that scan every band do not force
    every band to be replicated to every block.
    """
    bands = from_json(lit(json.dumps(list(max_norms.items()))), "array<array<double>>")
    eligible_bands = F.filter(
        bands,
        lambda band: band[1] * col("length") * _BOUND_TOLERANCE_FACTOR >= col("floor"),
    )
    pending_df = query_df.withColumn(
        "last_band", array_max(eligible_bands)[0].cast("int")
    )
    pending_df = materialize(pending_df.dropna(subset="last_band"))

    # Give each last_band, in order, a contiguous range of positions and hash its queries into it.
    counts = dict(sorted(pending_df.groupBy("last_band").count().collect()))
    spans_json = json.dumps(
        dict(zip(counts, zip(accumulate(counts.values(), initial=0), counts.values())))
    )
    span = from_json(lit(spans_json), "map<string, array<long>>")[
        col("last_band").cast("string")
    ]
    position = span[0] + pmod(xxhash64("vec_id"), span[1])
    return pending_df.withColumn("block", floor(position / block_rows).cast("int"))


def _search_bands(
    query_df: DataFrame, banded_df: DataFrame, bands: list[int], k: int
) -> DataFrame:
    """Return each query's top `k` candidates per band, for the `bands` up to its `last_band`."""
    tile_keys = ["band", "block"]
    band = explode(sequence(lit(bands[0]), "last_band")).alias("band")
    last_bands_df = query_df.groupBy("block").agg(F.max("last_band").alias("last_band"))
    tiles_df, tile_count = materialize_and_count(last_bands_df.select(band, "block"))
    candidate_df = banded_df.where(col("band").between(bands[0], bands[-1])).join(
        tiles_df, "band"
    )
    # Tiles are small but compute-heavy, so fix the partition count to avoid size-based coalescing.
    grouped_queries, grouped_candidates = (
        df.repartition(max(1, 2 * tile_count), *tile_keys).groupBy(*tile_keys)
        for df in (query_df.select("*", band), candidate_df)
    )

    def search_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _search_tile(queries, candidates, k)

    return grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search_tile, _RESULT_SCHEMA
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by([("length", "descending"), ("vec_id", "ascending")])
    query_matrix, candidate_matrix = _to_padded_matrices(
        queries["vector"], candidates["vector"]
    )
    query_ids = queries["vec_id"].to_numpy()
    query_norms = queries["length"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    candidate_norms = candidates["length"].to_numpy()
    thresholds = queries["floor"].to_numpy().copy()
    query_bounds, candidate_bounds = _compute_bounding_vectors(
        query_matrix, candidate_matrix
    )

    top_k = np.empty((3, 0), np.int64)
    start, step = 0, k + 1
    while start < len(candidate_ids):
        max_scores = query_norms * candidate_norms[start]
        active = np.flatnonzero(max_scores * _BOUND_TOLERANCE_FACTOR >= thresholds)
        if not len(active):
            break
        bounds = query_bounds[active] @ candidate_bounds[start : start + step].T
        rows, columns = np.nonzero(
            bounds
            >= (thresholds - max_scores * (_BOUND_TOLERANCE_FACTOR - 1))[active, None]
        )
        rows, columns = active[rows], columns + start
        scores = _exact_scores(query_matrix, candidate_matrix, rows, columns)
        is_match = (scores >= thresholds[rows]) & (
            candidate_ids[columns] != query_ids[rows]
        )

        top_k = np.hstack(
            [
                top_k,
                [rows[is_match], candidate_ids[columns[is_match]], scores[is_match]],
            ]
        )
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        ranks = positions_within_groups(np.bincount(top_k[0]))
        thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1]
        top_k = top_k[:, ranks < k]
        start = start + step
        step = min(2 * step, _MAX_STEP_SIZE)
    return pa.table(
        {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each column to a matrix with one vector per row, zero-padded to a common width."""
    list_arrays = [column.combine_chunks() for column in columns]
    sizes = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(size.max(initial=1) for size in sizes)
    flat_values = [vectors.flatten().to_numpy() for vectors in list_arrays]
    matrices = [
        np.zeros((len(size), width), values.dtype)
        for size, values in zip(sizes, flat_values)
    ]
    for matrix, values, size in zip(matrices, flat_values, sizes):
        matrix[np.arange(width) < size[:, None]] = values
    return matrices


def _compute_bounding_vectors(
    asking: np.ndarray, offered: np.ndarray
) -> list[np.ndarray]:
    """Reduce each vector to its leading components in the SVD basis, followed by its residual norm.

    `asking` holds the queries and `offered` the candidates. The inner product of two reduced
    vectors is the partial inner product plus an upper bound on the remainder.
    """
    candidate_matrix = offered.astype(np.float64)
    rotation, eigenvalues, _ = np.linalg.svd(
        candidate_matrix.T @ candidate_matrix, hermitian=True
    )
    singular_cumsum = np.sqrt(eigenvalues).cumsum()
    num_leading = (
        np.searchsorted(singular_cumsum, _LEADING_SHARE * singular_cumsum[-1]) + 1
    )
    rotated = (asking @ rotation, candidate_matrix @ rotation)
    return [
        np.column_stack(
            [matrix[:, :num_leading], np.linalg.norm(matrix[:, num_leading:], axis=1)]
        )
        for matrix in rotated
    ]


def _exact_scores(
    asking: np.ndarray, offered: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        operands = asking[rows[batch]], offered[columns[batch]]
        fits_int64 = (
            np.vecdot(*(np.abs(operand, dtype=np.float64) for operand in operands))
            < _INT64_SAFE_LIMIT
        )
        # If a pair fits in int64, any out-of-range component is multiplied by 0, so its cast is harmless.
        with np.errstate(invalid="ignore"):
            scores[batch] = np.vecdot(
                *(operand.astype(np.int64) for operand in operands)
            )
        for pair_idx in np.flatnonzero(~fits_int64):
            exact_score = sum(
                int(a) * int(b)
                for a, b in zip(*(operand[pair_idx] for operand in operands))
            )
            scores[start + pair_idx] = min(max(exact_score, _LOWEST), _HIGHEST)
    return scores
