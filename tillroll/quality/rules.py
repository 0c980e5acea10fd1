"""Row-level validation rules, standing in for the CHECK constraints the source tables lack."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from tillroll.operators.frames import union_all
from tillroll.shop import Location, Shop

# Logical table name -> rule name -> SQL predicate that a valid row satisfies.
RULES = {
    "orders": {
        "time_is_no_placeholder": "year(created_at) > 1970",
        "has_items": "items_purchased > 0",
        "total_is_positive": "price_usd > 0",
    },
    "order_items": {
        "flag_is_0_or_1": "is_primary_item IN (0, 1)",
        "price_is_positive": "price_usd > 0",
        "price_covers_cost": "price_usd >= cogs_usd",
    },
    "order_item_refunds": {"amount_is_positive": "refund_amount_usd > 0"},
    "website_sessions": {
        "device_is_known": "device_type IN ('desktop', 'mobile', 'tablet')"
    },
    "wholesale_orders": {
        "status_is_known": "status IN ('completed', 'complete', 'shipped', 'pending', 'cancelled')",
    },
    "wholesale_order_items": {"quantity_is_positive": "quantity > 0"},
}


def check_value_rules(
    spark: SparkSession,
    source: Location,
    rules: Mapping[str, Mapping[str, str]] = RULES,
) -> DataFrame:
    """Count the rows that violate each validation rule, in one scan per table.

    As in a CHECK constraint, a null result is not a violation. Such rows count as `undecided_rows`.
    """
    shop = Shop.open(spark, source)

    def check_table(table: str) -> DataFrame:
        rule_results = [
            struct(
                lit(shop.physical_name(table)).alias("table_name"),
                lit(rule).alias("rule"),
                count("*").alias("row_count"),
                count_if(~expr(condition)).alias("failing_rows"),
                count_if(expr(condition).isNull()).alias("undecided_rows"),
            )
            for rule, condition in rules[table].items()
        ]
        return (
            shop.table(table)
            .agg(array(*rule_results).alias("findings"))
            .select(inline("findings"))
        )

    return union_all(map(check_table, rules)).withColumn(
        "passed", col("failing_rows") == 0
    )
