"""PCA whitening: project embeddings onto their principal components, scaled to unit variance.

The first pass computes the mean and the second the covariance. Vectors are centred before they are
multiplied, so a large common offset causes no loss of precision. Each task aggregates its own
partition, and only a d x d matrix is collected to the driver, where `eigen` decomposes it.

Double precision only resolves variances down to a fraction of the largest one, which a few extreme
outliers can push far above the rest. In that case the vectors are projected onto the unresolved
directions, which are then solved from their own covariance matrix.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, forall, lit
from pyspark.sql.types import DataType, FloatType, IntegralType

from tillroll.functions.keys import named
from tillroll.llm.eigen import compute_refined_eigenpairs

_ROWS_PER_BATCH = 2_048

# A variance at this fraction of the largest eigenvalue is still accurate to about ten digits.
_MIN_VARIANCE_RATIO = 1e-6


@dataclass(frozen=True)
class Centroid:
    """The vector count and per-dimension sums. Sums are exact for integer vectors."""

    count: int
    sums: Sequence[int | float]

    def subtracted_from(self, vectors: pa.Array) -> Iterator[np.ndarray]:
        """Subtract the mean from finite vectors and yield them in batches, one vector per row."""
        means = [Fraction(total) / self.count for total in self.sums]
        is_integral = pa.types.is_integer(vectors.type.value_type)
        # Split the mean in two: the high part has the vectors' own type, so it cancels exactly.
        mean_high = np.array(
            [round(mean) if is_integral else float(mean) for mean in means]
        )
        mean_low = np.array(
            [float(a - Fraction(b)) for a, b in zip(means, mean_high.tolist())]
        )
        for matrix in _to_padded_matrices(vectors, len(means)):
            yield matrix[:, : len(means)] - mean_high - mean_low


@dataclass(frozen=True)
class WhiteningModel:
    """Principal `components` (one per column) and their `variances`, in descending order."""

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vector: Column | str) -> Column:
        """Return the whitened vector, or null if the input fails `is_finite_vector`.

        Vectors are zero-padded or truncated to the dimension the model was fitted on.
        """
        return _project_vector(
            vector, self.centre, self.components / np.sqrt(self.variances)
        )


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite numbers."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(is_finite, lit(False))


def fit_whitening(
    df: DataFrame, vector: Column | str, components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model with at most `components` principal components.

    Uses every integer or float vector that passes `is_finite_vector`. Duplicate rows are all
    counted, and shorter vectors are zero-padded. Directions whose variance does not exceed rounding
    noise cannot be whitened and are dropped, so empty or constant input yields no components.
    Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    centre, covariance = compute_covariance(df, vector)
    dim = len(covariance)
    total_variance = float(np.trace(covariance))
    max_components = dim if components is None else min(components, dim)
    noise_floor = _rounding_variance(
        df.select(vector).schema[0].dataType.elementType, centre, total_variance
    )
    axes, variances = np.eye(dim), np.empty(0)
    while True:
        eigenvalues, eigenvectors = compute_refined_eigenpairs(covariance)
        axes[:, len(variances) :] = axes[:, len(variances) :] @ eigenvectors
        resolved = eigenvalues[
            eigenvalues
            > max(noise_floor, _MIN_VARIANCE_RATIO * eigenvalues.max(initial=0))
        ]
        variances = np.append(variances, resolved)
        if not len(resolved) or len(variances) >= max_components:
            break
        # Rounding error rotates the unresolved directions towards the resolved ones, whose
        # variance then leaks into them.
        angle_error = dim * np.finfo(np.float64).eps * resolved[0] / resolved[-1]
        noise_floor = max(noise_floor, angle_error**2 * resolved[-1])
        _, covariance = compute_covariance(
            df, _project_vector(vector, centre, axes[:, len(variances) :].copy())
        )
    top_indices = np.argsort(-variances, kind="stable")[:max_components]
    return WhiteningModel(
        centre, axes[:, top_indices], variances[top_indices], total_variance
    )


def compute_covariance(
    df: DataFrame, vector: Column | str
) -> tuple[Centroid, np.ndarray]:
    """Return the centroid and population covariance of the vectors that pass `is_finite_vector`."""
    vector = named(vector) if isinstance(vector, str) else vector
    vectors = df.select(vector.alias("vector"))
    centre = _compute_centroid(vectors)
    products = vectors.mapInArrow(
        partial(_sum_outer_products, centre=centre), "cell int, product double"
    )
    cells = products.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    upper = np.zeros((len(centre.sums),) * 2)
    upper.ravel()[cells["cell"].to_numpy()] = cells["product"].to_numpy() / max(
        centre.count, 1
    )
    return centre, upper + np.triu(upper, 1).T


def identity_error(df: DataFrame, whitened: Column | str) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity."""
    _, covariance = compute_covariance(df, whitened)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _project_vector(
    vector: Column | str, centre: Centroid, directions: np.ndarray
) -> Column:
    vector = named(vector) if isinstance(vector, str) else vector

    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            is_finite = _finite_vector_mask(vectors)
            projected = [
                chunk @ directions
                for chunk in centre.subtracted_from(vectors.filter(is_finite))
            ]
            values = np.concatenate([np.empty(0), *map(np.ravel, projected)])
            offsets = np.append(0, np.cumsum(is_finite)) * directions.shape[1]
            yield pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_finite))

    return arrow_udf(project, "array<double>")(vector)


def _finite_vector_mask(vectors: pa.Array) -> np.ndarray:
    """Vectorised `is_finite_vector` for Arrow arrays. Spark would check one element at a time."""
    mask = vectors.is_valid().to_numpy(zero_copy_only=False)
    is_finite = (
        pc.is_finite(vectors.flatten()).fill_null(False).to_numpy(zero_copy_only=False)
    )
    end_offsets = np.cumsum(vectors.value_lengths().fill_null(0).to_numpy())
    mask[np.searchsorted(end_offsets, np.flatnonzero(~is_finite), "right")] = False
    return mask


def _to_padded_matrices(vectors: pa.Array, min_width: int = 0) -> Iterator[np.ndarray]:
    """Yield the vectors in batches as zero-padded 64-bit matrices, one vector per row."""
    dtype = np.int64 if pa.types.is_integer(vectors.type.value_type) else np.float64
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        chunk = vectors.slice(start, _ROWS_PER_BATCH)
        lengths = chunk.value_lengths().to_numpy()
        width = max(min_width, lengths.max())
        matrix = np.zeros((len(chunk), width), dtype)
        matrix[np.arange(width) < lengths[:, None]] = chunk.flatten().to_numpy()
        yield matrix


def _rounding_variance(
    element_type: DataType, centre: Centroid, total_variance: float
) -> float:
    """Return an upper bound on the variance that rounding to `element_type` adds to a direction."""
    if isinstance(element_type, IntegralType):
        return 0.0
    eps = float(
        np.finfo(np.float32 if isinstance(element_type, FloatType) else np.float64).eps
    )
    return eps**2 * (
        total_variance + sum((total / centre.count) ** 2 for total in centre.sums)
    )


def _compute_centroid(vectors: DataFrame) -> Centroid:
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    schema = f"dimension int, rows long, total {'decimal(38,0)' if is_integral else 'double'}"
    partial_sums = vectors.mapInArrow(partial(_sums, is_whole=is_integral), schema)
    totals = sorted(
        partial_sums.groupBy("dimension").agg(F.sum("rows"), F.sum("total")).collect()
    )
    sums = [int(total) if is_integral else total for _, _, total in totals[1:]]
    return Centroid(totals[0][1] if totals else 0, sums)


def _sums(
    batches: Iterator[pa.RecordBatch], is_whole: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's per-dimension sums, indexed from 1. Dimension 0 carries the row count."""
    row_count, totals = 0, []
    for batch in batches:
        for matrix in _to_padded_matrices(
            batch["vector"].filter(_finite_vector_mask(batch["vector"]))
        ):
            if is_whole:
                # Sum the high and low 32 bits separately; neither can overflow at this batch size.
                high, low = (
                    half.sum(axis=0).astype(object) for half in divmod(matrix, 2**32)
                )
                sums = high * 2**32 + low
            else:
                sums = matrix.sum(axis=0)
            row_count += len(matrix)
            totals = [a + b for a, b in zip_longest(totals, sums.tolist(), fillvalue=0)]
    python_type, arrow_type = (
        (Decimal, pa.decimal128(38)) if is_whole else (float, pa.float64())
    )
    totals = pa.array(map(python_type, [0, *totals]), arrow_type)
    dimensions = np.arange(len(totals), dtype=np.int32)
    yield pa.record_batch(
        {"dimension": dimensions, "rows": [row_count] * len(totals), "total": totals}
    )


def _sum_outer_products(
    batches: Iterator[pa.RecordBatch], centre: Centroid
) -> Iterator[pa.RecordBatch]:
    """Yield the upper triangle of the sum of outer products of a partition's centred vectors."""
    total = np.zeros((len(centre.sums),) * 2)
    for batch in batches:
        for matrix in centre.subtracted_from(
            batch["vector"].filter(_finite_vector_mask(batch["vector"]))
        ):
            total += matrix.T @ matrix
    cells = np.flatnonzero(np.triu(total))
    yield pa.record_batch(
        {"cell": cells.astype(np.int32), "product": total.ravel()[cells]}
    )
