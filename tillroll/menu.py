"""Registry of queries runnable by name. Each takes a SparkSession and the shop's data location."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.jobs import (
    clean_fact,
    customers as customer_jobs,
    erasure,
    keyed_star,
    loads,
    monthly,
    quarters,
    replication,
    sampling,
    star,
    transform,
)
from tillroll.learning import anomalies, forecast, propensity, recommend, segments
from tillroll.plans import conformed, staging, summary
from tillroll.quality import drift, keys, profile, reconcile, rules
from tillroll.reports import (
    baskets,
    browsing,
    customers,
    estimates,
    identity,
    periods,
    products,
    regions,
    traffic,
)
from tillroll.streaming import carts, copies, matching, sales

Query = Callable[..., DataFrame]

SECTIONS: dict[str, tuple[Query, ...]] = {
    "Monthly summary": (
        summary.monthly_sales_summary,
        summary.summary_lookup,
        summary.summary_first_n,
        monthly.run_monthly_sales,
        monthly.ensure_tables,
        monthly.ingest_conformed,
        monthly.refresh_summary,
        transform.sql_transform,
        conformed.conform_orders,
        conformed.conform_order_lines,
        conformed.preview_rows,
    ),
    "Loads": (
        replication.table_inventory,
        replication.mirror_tables,
        replication.replicate_verified,
        loads.typed_load_reconcile,
        loads.staged_file_load,
        loads.enforce_constraints,
        sampling.customer_sample_extract,
        erasure.erase_closed_accounts,
    ),
    "Star schema": (
        star.source_to_marts,
        star.build_star_schema,
        staging.stg_orders,
        staging.stg_order_items,
        staging.stg_products,
        staging.stg_customers,
        star.fct_order_items,
        star.dim_customers,
        star.dim_products,
        star.fct_orders,
        star.fct_sessions,
        clean_fact.fct_order_items_clean,
        customer_jobs.dim_customers_upsert,
        customer_jobs.dim_customers_history,
        keyed_star.load_keyed_star,
        quarters.catalog_quarter_sales,
    ),
    "Data quality": (
        drift.check_incoming_columns,
        keys.check_unique,
        keys.check_not_null,
        keys.check_relationships,
        rules.check_value_rules,
        profile.profile_columns,
        reconcile.reconcile_summary_to_fact,
        reconcile.reconcile_order_totals,
        estimates.approx_hot_keys,
    ),
    "Sales": (
        periods.daily_sales_calendar,
        periods.weekday_sales_profile,
        periods.sales_rollup,
        periods.monthly_sales_by_channel,
        periods.late_line_restatements,
        products.product_margin_by_quarter,
        products.monthly_sales_growth,
        products.top_products_per_month,
        products.net_revenue_after_refunds,
        products.product_launch_ramp,
        regions.sales_by_region,
        regions.sales_by_region_as_of,
        baskets.cross_sell_pairs,
        baskets.frequent_product_sets,
        estimates.approx_order_counts,
        estimates.approx_order_value_quantiles,
    ),
    "Customers": (
        customers.customer_lifetime_value,
        customers.customer_cohort_retention,
        customers.new_vs_returning_sales,
        customers.customer_rfm_scores,
        identity.similar_customer_pairs,
        identity.customer_identity_clusters,
    ),
    "Web site": (
        traffic.channel_conversion,
        traffic.landing_page_conversion,
        traffic.order_attribution,
        browsing.checkout_funnel,
        browsing.pageview_visits,
        browsing.page_purchase_probability,
    ),
    "Streams": (
        copies.mirror_pageviews,
        copies.stream_dim_customers,
        sales.stream_monthly_summary,
        sales.stream_hourly_sales,
        matching.stream_fact_order_items,
        matching.stream_refund_matching,
        carts.stream_abandoned_carts,
    ),
    "Predictions": (
        forecast.forecast_product_revenue,
        propensity.predict_repeat_purchase,
        propensity.predict_session_conversion,
        propensity.predict_refund_risk,
        recommend.recommend_products,
        segments.customer_segments,
        anomalies.detect_sales_anomalies,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for section in SECTIONS.values() for query in section
}


def describe_query(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return query.__doc__.strip().partition("\n")[0]
