"""Randomised singular value decomposition of a sparse matrix in Spark (Halko et al., 2011)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillroll.llm.gathering import sum_partition_arrays, sum_partition_array_chunks
from tillroll.sources.scratch import materialize

_OVERSAMPLING = 16
_EIGENVALUE_TOLERANCE = 1e-11
_ENTRIES_PER_BATCH = 256
_MATRIX_SCHEMA = "columns array<int>, values array<float>"

# With this many columns in A, the upper triangle of A'A uses 128 MB per task.
_MOST_GRAM_COLUMNS = 5_792

Batches = Iterator[pa.RecordBatch]


def right_singular_vectors(
    rows: DataFrame,
    width: int,
    rank: int,
    power_steps: int = 2,
    seed: int = 0,
    to_matrix: Callable[[Batches], Batches] = lambda batches: batches,
) -> np.ndarray:
    """Return up to `rank` leading right singular vectors of A, as columns of length `width`.

    Each row of A holds unique indices in `columns` and the corresponding `values`. A is given by
    `rows`, optionally transformed by `to_matrix` on the executors. A random basis is refined with
    `power_steps` power iterations (multiply by A'A, then re-orthonormalize), and the projected
    eigenproblem is then solved exactly.

    `rows` is scanned once. If the Gram matrix A'A fits in task memory, it is aggregated and
    materialized in the shared scratch directory. Otherwise A is materialized there and scanned for
    each multiplication. Both strategies give the same result up to rounding error.
    """
    sc = rows.sparkSession.sparkContext
    # Every task outputs a fixed-size array, so scale the partition count with cores, not row count.
    num_partitions = sc.defaultParallelism
    if width <= _MOST_GRAM_COLUMNS:
        gram_df = sum_partition_array_chunks(
            rows.coalesce(num_partitions),
            lambda partition: _gram_upper_triangle(to_matrix(partition), width),
        )
        matrix_df = materialize(gram_df)
        multiply = _symmetric_product
    else:
        matrix_df = materialize(rows.mapInArrow(to_matrix, _MATRIX_SCHEMA))
        multiply = _gram_product

    shape = width, min(width, rank + _OVERSAMPLING)
    product = np.random.default_rng(seed).standard_normal(shape, np.float32)
    for _ in range(power_steps + 1):
        basis = _orthonormalize(product)
        broadcast_basis = sc.broadcast(basis)
        product = sum_partition_arrays(
            matrix_df.coalesce(num_partitions),
            partial(multiply, shared=broadcast_basis),
            basis.shape,
        )
        broadcast_basis.destroy()
    return basis @ _leading_eigenpairs(basis.T @ product)[0][:, :rank]


def sparse_product(
    dense: np.ndarray,
    row_sizes: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray | None = None,
) -> np.ndarray:
    """Multiply a CSR-style sparse matrix with `row_sizes` entries per row by `dense`.

    `values` defaults to ones. Equal-sized rows are multiplied in batches that fit in the CPU cache.
    """
    values = np.ones(len(columns), dense.dtype) if values is None else values
    result = np.zeros((len(row_sizes), dense.shape[1]), dense.dtype)
    for rows, entry_idx in _group_rows_by_size(row_sizes):
        col_idx = columns[entry_idx]
        weights = values[entry_idx][:, None]
        batch_size = max(1, _ENTRIES_PER_BATCH // entry_idx.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            result[rows[batch]] = (weights[batch] @ dense.take(col_idx[batch], axis=0))[
                :, 0
            ]
    return result


def _group_rows_by_size(
    row_sizes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each nonzero row size, yield the row indices and a 2D array of their entry indices."""
    offsets = np.cumsum(row_sizes) - row_sizes
    for size in np.unique(row_sizes[row_sizes > 0]):
        rows = np.flatnonzero(row_sizes == size)
        yield rows, offsets[rows, None] + np.arange(size)


def _orthonormalize(columns: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis for `columns`, using their small Gram matrix to save memory."""
    columns_f64 = columns.astype(np.float64)
    eigenvectors, eigenvalues = _leading_eigenpairs(columns_f64.T @ columns_f64)
    return columns @ (eigenvectors / np.sqrt(eigenvalues)).astype(np.float32)


def _leading_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvectors and eigenvalues above tolerance, largest first."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    leading_idx = np.flatnonzero(eigenvalues > _EIGENVALUE_TOLERANCE * eigenvalues[-1])[
        ::-1
    ]
    return eigenvectors[:, leading_idx], eigenvalues[leading_idx]


def _listed(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    columns, values = (
        batch[name].flatten().to_numpy() for name in ("columns", "values")
    )
    return batch["columns"].value_lengths().to_numpy(), columns, values


def _diagonal_offsets(width: int) -> np.ndarray:
    """Return the row offsets of a packed upper triangular matrix, followed by its total length."""
    return np.append(0, np.cumsum(np.arange(width, 0, -1)))


def _gram_upper_triangle(batches: Batches, width: int) -> np.ndarray:
    """Compute the upper triangular U such that U + U' = A'A, in packed row-major format."""
    diag_offsets = _diagonal_offsets(width)
    # Accumulate in float64: a task sums millions of rows, and float32 would lose the small terms.
    packed = np.zeros(diag_offsets[-1])
    row_bases = diag_offsets[:-1] - np.arange(width)
    for row_sizes, columns, values in map(_listed, batches):
        for _, entry_idx in _group_rows_by_size(row_sizes):
            entry_idx = (
                entry_idx[:, :1] + columns[entry_idx].argsort(kind="stable")
            ).T.copy()
            col_idx = columns[entry_idx].astype(np.intp)
            weights = values[entry_idx].astype(np.float64)
            for i in range(len(col_idx)):
                packed_idx = row_bases[col_idx[i]] + col_idx[i:]
                np.add.at(
                    packed, packed_idx.ravel(), (weights[i] * weights[i:]).ravel()
                )
    packed[diag_offsets[:-1]] /= 2
    return packed


def _symmetric_product(batches: Batches, shared: Broadcast) -> np.ndarray:
    """Multiply (U + U') by the broadcast basis, for a partition of `_gram_upper_triangle` chunks."""
    basis = shared.value
    total = np.zeros_like(basis)
    diag_offsets = _diagonal_offsets(len(basis))
    for batch in batches:
        for start, chunk in zip(batch["start"].to_pylist(), batch["part"]):
            packed = np.frombuffer(chunk.as_buffer(), np.float32)
            start_row = np.searchsorted(diag_offsets, start, "right") - 1
            end_row = np.searchsorted(diag_offsets, start + len(packed))
            padding = start - diag_offsets[start_row], diag_offsets[
                end_row
            ] - start - len(packed)
            row_block = np.zeros(
                (end_row - start_row, len(basis) - start_row), np.float32
            )
            row_block[~np.tri(*row_block.shape, -1, bool)] = np.pad(packed, padding)
            total[start_row:end_row] += row_block @ basis[start_row:]
            total[start_row:] += row_block.T @ basis[start_row:end_row]
    return total


def _gram_product(batches: Batches, shared: Broadcast) -> np.ndarray:
    """Multiply A'A by the broadcast basis, for a partition of the rows of A."""
    basis = shared.value
    total = np.zeros(basis.shape)
    for row_sizes, columns, values in map(_listed, batches):
        projections = sparse_product(basis, row_sizes, columns, values)
        column_order = np.argsort(columns, kind="stable")
        rows = np.repeat(np.arange(len(row_sizes)), row_sizes)[column_order]
        column_sizes = np.bincount(columns, minlength=len(basis))
        total += sparse_product(projections, column_sizes, rows, values[column_order])
    return total
