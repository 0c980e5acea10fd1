"""Test that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.support import query_with_duckdb
from tillroll.reports.estimates import (
    approx_hot_keys,
    approx_order_counts,
    approx_order_value_quantiles,
)

EXACT_COUNTS_SQL = """
    SELECT
        grain,
        CASE grain WHEN 'all' THEN DATE '1900-01-01'
            WHEN 'year' THEN date_trunc('year', o.created_at)
            ELSE date_trunc('month', o.created_at) END::DATE,
        product_name, count(*), count(DISTINCT order_id), count(DISTINCT user_id)
    FROM order_items JOIN shop_orders o USING (order_id) JOIN products USING (product_id),
        unnest(['month', 'year', 'all']) grains (grain)
    WHERE o.created_at IS NOT NULL AND product_name IS NOT NULL
    GROUP BY 1, 2, 3"""


@pytest.fixture(params=["generated_large", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact = {row[:3]: row[3:] for row in query_with_duckdb(folder, EXACT_COUNTS_SQL)[1]}
    estimated = {
        row[:3]: row[3:] for row in approx_order_counts(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (item_count, *distinct_counts) in exact.items():
        assert estimated[group][0] == item_count
        assert estimated[group][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    sql = """
        SELECT date_trunc('month', created_at)::DATE, list(price_usd ORDER BY price_usd)
        FROM shop_orders WHERE created_at IS NOT NULL AND price_usd IS NOT NULL GROUP BY 1"""
    prices_by_month = dict(query_with_duckdb(folder, sql)[1])
    rows = approx_order_value_quantiles(spark, folder).collect()
    assert {row.month: row.header_rows for row in rows} == {
        month: len(prices) for month, prices in prices_by_month.items()
    }
    for month, count, *estimates in rows:
        for quantile, value in zip((0.5, 0.9, 0.99), estimates):
            assert value in prices_by_month[month]
            assert (
                bisect_left(prices_by_month[month], value)
                <= (quantile + 0.001) * count + 1
            )
            assert (
                bisect_right(prices_by_month[month], value)
                >= (quantile - 0.001) * count - 1
            )


def test_approx_hot_keys_are_within_error_bounds(spark, folder):
    report = approx_hot_keys(spark, folder).collect()
    key_columns = [
        ("website_pageviews", "website_session_id"),
        ("shop_orders", "user_id"),
        ("order_items", "product_id"),
    ]
    for table, column in key_columns:
        sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1"
        exact = dict(query_with_duckdb(folder, sql)[1])
        total = sum(exact.values())
        hot_keys = {row.key_value: row for row in report if row[:2] == (table, column)}
        assert {
            key for key, count in exact.items() if count >= 0.02 * total
        } <= hot_keys.keys()
        for key, row in hot_keys.items():
            assert exact[key] >= 0.01 * total and row.total_rows == total
            assert abs(row.approx_rows - exact[key]) <= 0.002 * total
