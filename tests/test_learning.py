"""Test model accuracy against baselines on holdout periods, data leakage, and edge cases."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    area_under_roc,
    assert_same_rows,
    query_with_duckdb,
    make_records,
)
from tillroll.defaults import TRAINING_END
from tillroll.functions.dates import timestamp_ntz_literal
from tillroll.learning.anomalies import detect_sales_anomalies
from tillroll.learning.forecast import forecast_product_revenue
from tillroll.learning.propensity import (
    predict_refund_risk,
    predict_repeat_purchase,
    predict_session_conversion,
)
from tillroll.learning.recommend import recommend_products
from tillroll.learning.segments import customer_segments
from tillroll.sources.folder import ParquetFolder

OUTCOME_SQL = {
    predict_repeat_purchase: """
        SELECT user_id, count(DISTINCT order_id) FILTER (created_at < '2024-07-01') AS earlier,
            bool_or(created_at >= '2024-07-01' AND created_at < '2025-01-01')
        FROM shop_orders WHERE user_id IS NOT NULL GROUP BY 1 HAVING earlier > 0""",
    predict_session_conversion: """
        SELECT website_session_id, count(order_id) > 0
        FROM website_sessions s LEFT JOIN shop_orders USING (website_session_id)
        GROUP BY 1 HAVING min(s.created_at) >= '2024-07-01'""",
    predict_refund_risk: """
        SELECT order_item_id, count(order_item_refund_id) > 0
        FROM order_items i LEFT JOIN order_item_refunds USING (order_item_id)
        WHERE order_item_id IS NOT NULL GROUP BY 1 HAVING min(i.created_at) >= '2024-07-01'""",
}
PURCHASES_SQL = """
    SELECT user_id, product_id, min(o.created_at) < '2024-07-01'
    FROM order_items JOIN shop_orders o USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND o.created_at IS NOT NULL
    GROUP BY 1, 2"""
MONTHLY_REVENUE_SQL = """
    SELECT product_name, date_trunc('month', o.created_at)::DATE, coalesce(sum(i.price_usd), 0)
    FROM order_items i JOIN shop_orders o USING (order_id) JOIN products USING (product_id)
    WHERE product_name IS NOT NULL AND o.created_at >= '2022-01-01' GROUP BY 1, 2"""


def get_validated_scores(spark, folder, predict):
    predictions_df = predict(spark, folder)
    assert_same_rows(
        predictions_df.drop("score").collect(),
        query_with_duckdb(folder, OUTCOME_SQL[predict])[1],
    )
    scores, labels = np.array(
        predictions_df.select("score", predictions_df.columns[-1]).collect()
    ).T
    assert ((scores >= 0) & (scores <= 1)).all()
    return scores, labels


@pytest.mark.parametrize(
    ("predict", "least_area"),
    [
        (predict_repeat_purchase, 0.8),
        (predict_session_conversion, 0.67),
        (predict_refund_risk, 0.7),
    ],
)
def test_scores_meet_min_auc_and_are_calibrated(
    spark, generated_large, predict, least_area
):
    scores, labels = get_validated_scores(spark, generated_large, predict)
    assert area_under_roc(scores, labels) >= least_area
    assert scores.mean() == pytest.approx(labels.mean(), rel=0.3)


@pytest.mark.parametrize("predict", OUTCOME_SQL)
def test_scores_are_valid_on_edge_case_data(spark, odd, predict):
    get_validated_scores(spark, odd, predict)


@pytest.mark.parametrize(
    ("predict", "table", "outcome"),
    [
        (predict_repeat_purchase, "shop_orders", "bought_again"),
        (predict_refund_risk, "order_item_refunds", "refunded"),
        (forecast_product_revenue, "shop_orders", "actual_revenue"),
        (recommend_products, "shop_orders", ""),
    ],
)
def test_no_data_leakage_from_holdout_period(spark, generated, predict, table, outcome):
    folder = ParquetFolder(spark, str(generated))
    training_tables = {
        name: folder.read(name)
        for name in ("shop_orders", "order_items", "products", "order_item_refunds")
    }
    training_tables[table] = training_tables[table].where(
        col("created_at") < timestamp_ntz_literal(TRAINING_END)
    )
    assert_same_rows(
        *(
            predict(spark, source).drop(outcome).collect()
            for source in (training_tables, generated)
        )
    )


def test_forecast_beats_naive_last_month_baseline(spark, generated_large):
    revenue = defaultdict(
        int,
        {
            row[:2]: row[2]
            for row in query_with_duckdb(generated_large, MONTHLY_REVENUE_SQL)[1]
        },
    )
    training_products = {name for name, month in revenue if month < TRAINING_END}
    rows = forecast_product_revenue(spark, generated_large).collect()
    assert Counter(row.product_name for row in rows) == dict.fromkeys(
        training_products, 6
    )
    assert all(
        row.actual_revenue == revenue[row[:2]] and row.forecast_revenue >= 0
        for row in rows
    )
    forecast_error = sum(
        abs(row.forecast_revenue - float(row.actual_revenue)) for row in rows
    )
    baseline_error = sum(
        abs(revenue[row.product_name, date(2024, 6, 1)] - row.actual_revenue)
        for row in rows
    )
    assert forecast_error <= 0.7 * float(baseline_error)


def test_forecast_is_finite_and_non_negative_on_edge_case_data(spark, odd):
    forecasts = [
        row.forecast_revenue for row in forecast_product_revenue(spark, odd).collect()
    ]
    assert forecasts and all(0 <= value < float("inf") for value in forecasts)


def load_purchase_history(folder):
    """Return training purchases, holdout purchases, and products ranked by training popularity.

    Purchases are sets of products per customer, split by the date of first purchase.
    """
    train_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for customer, product, is_train in query_with_duckdb(folder, PURCHASES_SQL)[1]:
        (train_purchases if is_train else holdout_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    return (
        train_purchases,
        holdout_purchases,
        sorted(buyer_counts, key=lambda product: (-buyer_counts[product], product)),
    )


def collect_recommendations(spark, folder, **options):
    recommendations = defaultdict(list)
    for customer, rank, product in sorted(
        recommend_products(spark, folder, **options).collect()
    ):
        recommendations[customer].append(product)
        assert rank == len(recommendations[customer])
    return recommendations


@pytest.mark.parametrize("data", ["generated_large", "odd"])
def test_recommendations_are_new_complete_and_beat_popularity_baseline(
    spark, request, data
):
    folder = request.getfixturevalue(data)
    train_purchases, holdout_purchases, popular_products = load_purchase_history(folder)
    recommendations = collect_recommendations(spark, folder)
    assert recommendations.keys() <= train_purchases.keys()
    hits = baseline_hits = 0
    for customer, purchased in train_purchases.items():
        candidates = [
            product for product in popular_products if product not in purchased
        ]
        new_products = set(recommendations[customer]) & set(candidates)
        assert (
            len(new_products)
            == len(recommendations[customer])
            == min(5, len(candidates))
        )
        hits += bool(holdout_purchases[customer] & set(recommendations[customer]))
        baseline_hits += bool(holdout_purchases[customer] & set(candidates[:5]))
    assert data == "odd" or hits >= 1.4 * baseline_hits


@pytest.mark.usefixtures("hot_from_three_rows")
def test_recommendations_use_co_purchases_and_skip_pairs_for_outlier_account(
    spark, shop_with
):
    baskets = {buyer: [1, 2] for buyer in range(5)} | {
        buyer: [3] for buyer in range(5, 30)
    }
    baskets |= {100: [1], 101: range(1, 20_001)}
    folder = shop_with(
        shop_orders=[
            {"order_id": n, "user_id": n, "created_at": "2024-01-01"} for n in baskets
        ],
        order_items=make_records(
            "order_id product_id", *((n, p) for n in baskets for p in baskets[n])
        ),
    )
    recommendations = collect_recommendations(spark, folder)
    assert (
        recommendations[100][0] == 2
        and len(recommendations[100]) == 5
        and 101 not in recommendations
    )


@pytest.mark.parametrize("data", ["generated", "generated_large"])
def test_segments_are_compact(spark, request, data):
    segments_pdf = customer_segments(spark, request.getfixturevalue(data)).toPandas()
    features = np.log1p(
        segments_pdf[["recency_days", "order_count", "revenue"]]
        .astype(float)
        .clip(lower=0)
        .to_numpy()
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = segments_pdf["segment"].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(features)), segments].sum()
        <= 0.32 * (features**2).sum()
    )


def test_extreme_outlier_does_not_collapse_segments(spark, shop_with):
    orders = make_records(
        "order_id user_id created_at", *((n, n, "2024-05-05") for n in range(601))
    )
    prices = [*(f"{100 + n / 100:.2f}" for n in range(600)), "9999999999.00"]
    order_items = make_records("order_id price_usd", *enumerate(prices))
    rows = customer_segments(
        spark, shop_with(shop_orders=orders, order_items=order_items)
    ).collect()
    assert {row.segment for row in rows} == set(range(5))


def test_identical_customers_share_a_segment(spark, shop_with):
    orders = make_records(
        "order_id user_id created_at", *((n, n, "2024-05-05") for n in range(3))
    )
    order_items = make_records("order_id price_usd", *((n, "-1.00") for n in range(3)))
    rows = customer_segments(
        spark, shop_with(shop_orders=orders, order_items=order_items)
    ).collect()
    assert [row.segment for row in rows] == [0, 0, 0]


def test_detects_anomalies_and_ignores_seasonality(spark, shop_with):
    missing_date = date(2023, 3, 8)
    duplicated_date = date(2023, 9, 12)
    promo_date = date(2024, 6, 4)
    rng = np.random.default_rng(0)
    orders = [(-1, datetime(2020, 5, 5))]
    order_items = [(-1, 1)]
    for day_index in range(730):
        day = date(2023, 1, 1) + timedelta(days=day_index)
        weekday_factor = 0.5 if day.weekday() >= 5 else 1
        season_factor = 2 if day.month == 12 else 1
        base_volume = 40 * weekday_factor * season_factor * 1.2 ** (day_index / 365)
        num_copies = {missing_date: 0, duplicated_date: 2}.get(day, 1)
        orders += [(day_index, datetime(day.year, day.month, day.day))] * num_copies
        for product, weight in [
            (1, 3.0),
            (2, 1.0),
            (3, 0.1 * (8 if day == promo_date else 1)),
        ]:
            order_items += [(day_index, product)] * rng.poisson(base_volume * weight)
    folder = shop_with(
        shop_orders=make_records("order_id created_at", *orders),
        order_items=make_records("order_id product_id", *order_items),
        products=make_records(
            "product_id product_name", (1, "Alpha"), (2, "Beta"), (3, "Gamma")
        ),
    )
    anomalies = detect_sales_anomalies(spark, folder).collect()
    assert {(a.sales_date, a.finding) for a in anomalies if a.scope == "shop"} == {
        (missing_date, "no_sales"),
        (duplicated_date, "surge"),
        (date(2020, 5, 5), "stray_date"),
    }
    product_anomalies = {
        (a.sales_date, a.product_name) for a in anomalies if not a.shop_wide
    }
    assert product_anomalies == {(promo_date, "Gamma")}


def test_anomaly_scores_are_finite_on_edge_case_data(spark, odd):
    anomalies = detect_sales_anomalies(spark, odd).collect()
    for anomaly in anomalies:
        assert (
            anomaly.score is None
            if anomaly.finding == "stray_date"
            else np.isfinite(anomaly.score)
        )


def test_flags_incomplete_latest_month_stalled_load_and_unknown_product_spike(
    spark, shop_with
):
    days = [date(2016, 1, 1) + timedelta(days=day_index) for day_index in range(731)]
    rng = np.random.default_rng(0)
    promo_date = date(2017, 3, 3)
    order_items = []
    for day_index, day in enumerate(days):
        loaded_fraction = 0.02 if day >= date(2017, 12, 1) else 1
        order_items += [(day_index, 1)] * max(1, rng.poisson(100 * loaded_fraction))
        order_items += [(day_index, 99)] * rng.poisson(
            30 if day == promo_date else 2 * loaded_fraction
        )
    folder = shop_with(
        shop_orders=make_records("order_id created_at", *enumerate(map(str, days))),
        order_items=make_records("order_id product_id", *order_items),
    )
    anomalies = detect_sales_anomalies(spark, folder, as_of=date(2018, 1, 5)).collect()
    assert {a.sales_date: a.finding for a in anomalies if a.scope == "shop"} == {
        **dict.fromkeys(days[-31:], "drop"),
        **{date(2018, 1, day): "no_sales" for day in range(1, 6)},
    }
    assert [(a.sales_date, a.product_id) for a in anomalies if not a.shop_wide] == [
        (promo_date, 99)
    ]


def test_refund_delay_determines_training_rows(spark, shop_with):
    order_items = [
        (n, n % 2, "2024-06-20" if n < 40 else "2024-07-02") for n in range(42)
    ]
    refunds = [(n, n, "2024-06-25") for n in range(1, 40, 2)]
    folder = shop_with(
        order_items=make_records("order_item_id product_id created_at", *order_items),
        order_item_refunds=make_records(
            "order_item_refund_id order_item_id created_at", *refunds
        ),
    )

    def get_score_difference(**options):
        low_risk, high_risk = sorted(
            predict_refund_risk(spark, folder, **options).collect()
        )
        return high_risk.score - low_risk.score

    assert get_score_difference() == 0 < get_score_difference(refund_delay=timedelta(0))
