"""Symmetric eigendecomposition in single precision, iteratively refined to double precision.

The refinement follows Ogita and Aishima (2018, and 2019 for clustered eigenvalues). It uses only
matrix products, and each iteration roughly doubles the number of correct digits.
"""

from __future__ import annotations

import numpy as np
from numpy.linalg import _umath_linalg as lapack

_EPSILON = np.finfo(np.float64).eps
_MAX_ITERATIONS = 12

# Refinement only separates eigenvectors whose eigenvalue gap exceeds this multiple of the error.
_CLUSTER_SEPARATION_FACTOR = 100


def compute_refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary
    orthonormal basis.
    """
    if not matrix.any():
        return np.zeros(len(matrix)), np.eye(len(matrix))
    vectors = _compute_eigenvectors(matrix, noise=_EPSILON * np.abs(matrix).max())
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def compute_float32_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ascending eigenvalues and their eigenvectors entirely in single precision.

    `numpy.linalg.eigh` would upcast the matrix to float64 and round the result, so this calls the
    underlying single-precision LAPACK routine directly.
    """
    values, vectors = lapack.eigh_lo(matrix.astype(np.float32), signature="f->ff")
    if not np.isfinite(values).all():
        raise np.linalg.LinAlgError("the eigenvalues did not converge")
    return values, vectors


def compute_correction_matrix(
    matrix: np.ndarray, vectors: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    """Return the correction E for one refinement step, which updates the eigenvectors X to X + XE.

    Vectors with the same label in `clusters` are only orthonormalized against each other.
    """
    ortho_error = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(ortho_error))
    is_cross_cluster = clusters[:, None] != clusters
    return np.divide(
        projected + values * ortho_error,
        values - values[:, None],
        out=ortho_error / 2,
        where=is_cross_cluster,
    )


def _compute_eigenvectors(matrix: np.ndarray, noise: float) -> np.ndarray:
    scale = np.abs(matrix).max()
    if scale <= noise:
        return np.eye(len(matrix))
    # Normalize to unit scale so that significant values stay within the float32 range.
    matrix, noise = (matrix + matrix.T) / (2 * scale), noise / scale
    values, vectors = (a.astype(np.float64) for a in compute_float32_eigenpairs(matrix))
    clusters = _cluster_eigenvalues(matrix, values, vectors)

    for _ in range(_MAX_ITERATIONS):
        correction = compute_correction_matrix(matrix, vectors, clusters)
        vectors += vectors @ correction
        if np.abs(correction).max() ** 2 <= _EPSILON / len(matrix) ** 2:
            break

    # Each cluster now spans the correct subspace. Shifting by its mean eigenvalue makes the
    # relative gaps large, so the cluster can be solved recursively as a smaller eigenproblem.
    for cluster in np.flatnonzero(np.bincount(clusters) > 1):
        basis = vectors[:, clusters == cluster]
        projected = basis.T @ matrix @ basis
        shifted = projected - np.diag(projected).mean() * np.eye(len(projected))
        vectors[:, clusters == cluster] = basis @ _compute_eigenvectors(shifted, noise)
    return vectors


def _cluster_eigenvalues(
    matrix: np.ndarray, values: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Label clusters of ascending eigenvalues that single precision cannot reliably separate."""
    norm = np.abs(values).max()
    residual = np.linalg.norm(vectors.T @ matrix @ vectors - np.diag(values))
    ortho_error = np.linalg.norm(np.eye(len(matrix)) - vectors.T @ vectors)
    # The cap keeps each cluster much narrower than the full spectrum, so the recursion terminates.
    gap_threshold = min(
        _CLUSTER_SEPARATION_FACTOR * 2 * (residual + norm * ortho_error),
        norm / (4 * len(matrix)),
    )
    return np.cumsum(np.diff(values, prepend=values[0]) > gap_threshold)
