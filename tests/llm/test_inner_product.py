from operator import mul

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tillroll.llm import inner_product
from tillroll.llm.inner_product import quantize, top_inner_products


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.withColumn("score", lit("clash"))


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored_candidates = [
            (-sum(map(mul, query, v)), i) for i, v in candidates if i != query_id
        ]
        results += [
            (query_id, r, i, -s)
            for r, (s, i) in enumerate(sorted(scored_candidates)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize("band_rows", [10_000, 150])
def test_results_match_brute_force(spark, band_rows):
    rng = np.random.default_rng(0)
    scales = rng.lognormal(0, 1, (600, 1)) * np.linspace(6, 1, 8)
    rows = list(
        enumerate(np.rint(rng.normal(size=(600, 8)) * scales).astype(int).tolist())
    )
    rows += [(1_000 + i, rows[0][1]) for i in range(200)] + [(2_000, [0] * 8)]
    result_df = top_inner_products(
        create_vectors_df(spark, rows[::10]),
        create_vectors_df(spark, rows),
        5,
        band_rows,
        30,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows[::10], rows, 5
    )


def test_bounds_prune_most_exact_score_computations(spark, monkeypatch):
    pair_counts = []
    original_exact_scores = inner_product._exact_scores

    def spy_exact_scores(queries, candidates, rows, columns):
        pair_counts.append(len(rows))
        return original_exact_scores(queries, candidates, rows, columns)

    monkeypatch.setattr(inner_product, "_exact_scores", spy_exact_scores)
    values = np.random.default_rng(1).normal(size=(4_000, 16)) * np.geomspace(
        200, 5, 16
    )
    vectors = inner_product._with_norm(
        create_vectors_df(spark, list(enumerate(values.astype(int).tolist())))
    )
    vectors = vectors.withColumn("floor", lit(-(2**63))).toArrow()
    assert len(inner_product._search_tile(vectors[:50], vectors, 5)) == 250
    assert sum(pair_counts) < 0.02 * 50 * 4_000


def test_query_needing_all_bands_does_not_replicate_them_to_all_blocks(spark):
    query_rows = [(0, 1.0, -5), *((n, 1.0, 50) for n in range(1, 40)), (40, 1.0, 500)]
    queries_df = spark.createDataFrame(
        query_rows, "vec_id long, length double, floor long"
    )
    rows = inner_product._assign_query_blocks(
        queries_df, {1: 100.0, 2: 10.0, 3: 1.0}, 10
    ).collect()
    assert {row.vec_id: row.last_band for row in rows} == {0: 3} | dict.fromkeys(
        range(1, 40), 1
    )
    assert {row.block for row in rows} == {0, 1, 2, 3}
    assert {row.block for row in rows if row.last_band == 3} == {3}


def test_search_can_terminate_in_first_band(spark):
    rows = [(n, [1_000 - n if n < 20 else 1]) for n in range(100)]
    result_df = top_inner_products(
        create_vectors_df(spark, rows[::25]),
        create_vectors_df(spark, rows),
        3,
        band_rows=50,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        rows[::25], rows, 3
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [2, 1]),
        (2, [-3]),
        (3, []),
        (4, [2**30, 1]),
        (4, [2**30, 1]),
        (5, [2**30, 2]),
    ]
    invalid_rows = [(None, [1, 1]), (6, None), (7, [1, None])]
    vectors_df = create_vectors_df(spark, valid_rows + invalid_rows)
    actual = top_inner_products(vectors_df, vectors_df, 9).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        dict(valid_rows).items(), valid_rows, 9
    )


def test_large_norm_vectors_raise_only_if_returned_score_overflows(spark):
    large_value = 2_560_000_000
    rows = [
        (0, [256, 0]),
        (1, [large_value, 0]),
        (2, [128, 0]),
        (50, [large_value, 256]),
        (7, [-(2**100), 0]),
    ]
    rows += [(8, [2**70, -large_value * 2**62]), (9, [0, 0, 2**120])]
    double_rows = [(vec_id, list(map(float, vector))) for vec_id, vector in rows]
    vectors_df = spark.createDataFrame(double_rows, "vec_id long, vector array<double>")
    actual = top_inner_products(
        vectors_df.where("vec_id = 50"), vectors_df, 5
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k([rows[3]], rows, 5)
    with pytest.raises(Exception, match="a score of query 50 exceeds a long"):
        top_inner_products(vectors_df.where("vec_id = 50"), vectors_df, 6).collect()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = lit([0.5, -0.001, float("nan"), float("inf"), 2.0**120]).cast(
        "array<float>"
    )
    [(quantized,)] = spark.range(1).select(quantize(values, 256)).collect()
    assert quantized == [128, -1, None, None, 2**128]


def test_empty_tables(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1])])
    assert top_inner_products(empty_df, single_row_df, 3).collect() == []
    assert top_inner_products(single_row_df, empty_df, 3).collect() == []
