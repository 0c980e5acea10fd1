import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillroll.llm.eigen import (
    compute_correction_matrix,
    compute_refined_eigenpairs,
    compute_float32_eigenpairs,
)
from tillroll.llm.queries import whitened_embeddings
from tillroll.llm.whitening import compute_covariance, fit_whitening, identity_error

SPECTRA = {
    "spread": np.linspace(1, 50, 40),
    "clustered": np.concatenate(
        [1 + 1e-9 * np.arange(10), 2 + 1e-6 * np.arange(10), [3, 9]]
    ),
    "nested": 5 + np.array([0, 1e-13, 2e-13, 1e-8, 1e-8 + 1e-13, 1e-4, 1]),
    "repeated": np.repeat([0.0, 1, 4], 8),
    "level": np.full(12, 7.0),
    "graded": 10.0 ** np.arange(-12, 4),
    "beyond single precision": 1e60 * np.arange(1, 9),
    "wide": np.random.default_rng(0).uniform(1, 2, 400),
}


def build_matrix_with_spectrum(eigenvalues):
    rotation, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2)
    )
    matrix = rotation * eigenvalues @ rotation.T
    return (matrix + matrix.T) / 2, rotation


def create_vectors_df(spark, vectors, element_type=pa.float64(), **columns):
    table = pa.table({"vector": pa.array(vectors, pa.list_(element_type)), **columns})
    return spark.createDataFrame(table).repartition(3)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_to_double_precision(name):
    matrix, _ = build_matrix_with_spectrum(SPECTRA[name])
    eigenvalues, eigenvectors = compute_refined_eigenpairs(matrix)
    assert (
        np.abs(eigenvalues - np.sort(SPECTRA[name])[::-1]).max()
        < 1e-14 * eigenvalues[0]
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-14 * eigenvalues[0]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-14


def test_one_refinement_step_doubles_float32_precision():
    matrix, exact = build_matrix_with_spectrum(SPECTRA["spread"])
    initial = exact.astype(np.float32).astype(np.float64)
    refined = initial + initial @ compute_correction_matrix(
        matrix, initial, np.arange(len(matrix))
    )
    assert (
        np.abs(initial - exact).max() > 1e-9 and np.abs(refined - exact).max() < 1e-13
    )


def test_initial_estimate_is_solved_in_float32_not_rounded_from_float64():
    matrix, _ = build_matrix_with_spectrum(SPECTRA["wide"])
    solved = compute_float32_eigenpairs(matrix)[1]
    rounded = np.linalg.eigh(matrix)[1].astype(np.float32)
    orthogonality_errors = [
        np.abs(x.T.astype(np.float64) @ x - np.eye(len(x))).max()
        for x in (solved, rounded)
    ]
    assert (
        solved.dtype == np.float32
        and orthogonality_errors[0] > 10 * orthogonality_errors[1]
    )


@pytest.mark.parametrize("seed", range(40))
def test_refinement_reaches_double_precision_for_random_eigengaps(seed):
    rng = np.random.default_rng(seed)
    matrix, _ = build_matrix_with_spectrum(
        np.cumsum(10 ** rng.uniform(-15, 0, rng.integers(2, 120)))
    )
    eigenvalues, eigenvectors = compute_refined_eigenpairs(matrix)
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        < 1e-14 * eigenvalues[0]
    )
    assert np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() < 1e-14


def test_resolves_eigenvectors_of_clustered_eigenvalues():
    matrix, exact = build_matrix_with_spectrum(SPECTRA["clustered"])
    overlaps = np.abs(
        np.einsum("ij,ij->j", compute_refined_eigenpairs(matrix)[1], exact[:, ::-1])
    )
    assert overlaps.min() > 1 - 1e-10


@pytest.mark.parametrize(
    ("kind", "offset"), [(pa.int64(), 2**60), (pa.float64(), 2**40)]
)
def test_large_offset_does_not_lose_precision(spark, kind, offset):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (5_000, 6)) @ rng.integers(-3, 4, (6, 6))
    vectors_df = create_vectors_df(
        spark, (vectors + offset).tolist(), kind, place=range(len(vectors))
    )
    model = fit_whitening(vectors_df, "vector", components=4)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(vectors.T, bias=True))
    assert model.explained == pytest.approx(
        eigenvalues[:1:-1] / eigenvalues.sum(), rel=1e-12
    )

    whitened_df = vectors_df.select("place", model.apply("vector").alias("whitened"))
    actual = np.array([row.whitened for row in whitened_df.orderBy("place").collect()])
    expected = ((vectors - vectors.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :1:-1
    ]
    assert np.abs(np.abs(actual) - np.abs(expected)).max() < 1e-11
    assert (
        identity_error(whitened_df, "whitened")
        < 1e-12
        < identity_error(vectors_df, "vector")
    )


@pytest.mark.parametrize("sizes", [[1e7], [1e10, 1e5]])
def test_large_outliers_do_not_drop_components(spark, tmp_path, sizes):
    embeddings = np.random.default_rng(3).normal(0, 0.125, (200, 40)).astype(np.float32)
    embeddings[: len(sizes)] *= np.array(sizes, np.float32)[:, None]
    table = pa.table({"vec_id": range(200), "embedding": list(embeddings)})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result = (
        whitened_embeddings(spark, tmp_path).orderBy("vec_id", "component").toArrow()
    )
    assert len(result) == 200 * 32 and result["identity_error"][0].as_py() < 1e-5

    # Use an SVD of the data matrix as the reference to avoid squaring the condition number.
    x = np.floor(64 * embeddings.astype(np.float64)).astype(np.int64)
    left_vectors, singular_values, _ = np.linalg.svd(
        200 * x - x.sum(axis=0), full_matrices=False
    )
    whitened = result["whitened"].to_numpy().reshape(200, 32)
    assert (
        np.abs(np.abs(whitened) - np.abs(left_vectors[:, :32]) * np.sqrt(200)).max()
        < 1e-3
    )
    variance_ratios = singular_values[:32] ** 2 / (singular_values**2).sum()
    assert result["explained"].to_numpy()[:32] == pytest.approx(
        variance_ratios, rel=1e-5, abs=0
    )


@pytest.mark.parametrize("kind", [pa.int64(), pa.float32(), pa.float64()])
def test_rounding_error_adds_no_components_to_low_rank_data(spark, kind):
    rng = np.random.default_rng(4)
    low_rank = rng.integers(-50, 50, (300, 3)) @ rng.integers(-9, 10, (3, 8)) + 1_000
    vectors_df = create_vectors_df(
        spark, (low_rank if kind == pa.int64() else low_rank / 7).tolist(), kind
    )
    assert len(fit_whitening(vectors_df, "vector").variances) == 3


def test_sums_are_exact_beyond_64_bits_and_skip_invalid_vectors(spark):
    valid = [[2**62 + n, -(2**62) - 3 * n][: 1 + n % 2] for n in range(9_000)]
    interleaved = [
        vector
        for valid_vector in valid
        for vector in (valid_vector, None, [1, None, 3])
    ]
    centre, _ = compute_covariance(
        create_vectors_df(spark, interleaved, pa.int64()), "vector"
    )
    assert centre.count == len(valid)
    assert centre.sums == [sum(v[0] for v in valid), sum(v[1] for v in valid[1::2])]


def test_handles_edge_case_vectors_duplicates_and_column_name_collisions(spark):
    valid = [
        [1.0, 0.0, 0.0],
        [1.0],
        [-1.0, 2.0, 0.0],
        [],
        [3.0, 1.0, 0.0],
        [3.0, 1.0, 0.0],
    ]
    invalid = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0, 1.0, 1.0]]
    vectors_df = create_vectors_df(
        spark,
        valid + invalid,
        place=range(10),
        entry=["clash"] * 10,
        cell=["clash"] * 10,
    )
    model = fit_whitening(vectors_df, "vector")
    assert (model.centre.count, model.centre.sums, len(model.variances)) == (
        6,
        [7, 4, 0],
        2,
    )
    whitened = [
        row[0]
        for row in vectors_df.orderBy("place").select(model.apply("vector")).collect()
    ]
    assert (
        whitened[0] == whitened[1]
        and whitened[4] == whitened[5]
        and whitened[6:] == [None] * 4
    )
    assert np.cov(np.array(whitened[:6]).T, bias=True) == pytest.approx(np.eye(2))


@pytest.mark.parametrize("embeddings", [[], [None], [[]], [[0.5, 1.0]] * 3])
def test_zero_variance_returns_no_components(spark, tmp_path, embeddings):
    ids = pa.array(range(len(embeddings)), pa.int64())
    table = pa.table(
        {"vec_id": ids, "embedding": pa.array(embeddings, pa.list_(pa.float32()))}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert whitened_embeddings(spark, tmp_path).collect() == []
