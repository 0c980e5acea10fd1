"""Market basket analysis: cross-sell pairs and frequent itemsets as candidates for bundles."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, get, lit

from tillroll.functions.money import safe_divide
from tillroll.operators.itemsets import find_frequent_itemsets
from tillroll.operators.skew import get_hot_key_threshold, many_to_many_join
from tillroll.plans.staging import staged
from tillroll.shop import Location, Shop
from tillroll.sources.scratch import materialize

_ITEMSET_COLUMNS = ("product_a", "product_b", "product_c", "product_d")


def cross_sell_pairs(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the order count and attach rate for each pair of primary product and add-on.

    Each order's lines are first deduplicated by product, so every pair the join produces
    contributes to the result. A large order is never collected into a single row or task: its
    products are distributed across all tasks before they are paired.
    """
    lines = staged(Shop.open(spark, source), "order_items")
    order_products = materialize(
        lines.select("order_id", "product_id", "is_primary_item").dropna().distinct()
    )
    is_primary = col("is_primary_item")
    product = col("product_id")
    primaries = order_products.where(is_primary).select(
        "order_id", product.alias("primary_product_id")
    )
    addons = order_products.where(~is_primary).select(
        "order_id", product.alias("addon_product_id")
    )
    # With this many products on each side, an order's pair count reaches the hot key threshold.
    large_order_threshold = math.isqrt(get_hot_key_threshold(spark))
    pairs = many_to_many_join(
        primaries, addons, "order_id", min_rows=large_order_threshold
    )
    pair_counts = pairs.groupBy("primary_product_id", "addon_product_id").agg(
        count("*").alias("order_count")
    )
    primary_counts = primaries.groupBy("primary_product_id").agg(
        count("*").alias("primary_orders")
    )
    return pair_counts.join(primary_counts, "primary_product_id").withColumn(
        "attach_rate", safe_divide("order_count", "primary_orders")
    )


def frequent_product_sets(
    spark: SparkSession,
    source: Location,
    min_support: Fraction = Fraction(1, 2000),
    min_orders: int = 3,
) -> DataFrame:
    """Find frequent itemsets of two to four products, with their support and lift.

    A lift above 1 means the itemset occurs more often than expected under independence.
    """
    lines = staged(Shop.open(spark, source), "order_items")
    basket_items = materialize(
        lines.select(col("order_id").alias("basket"), col("product_id").alias("item"))
        .dropna()
        .distinct()
    )
    total_orders = basket_items.select("basket").distinct().count()
    itemsets = find_frequent_itemsets(
        basket_items,
        max(min_orders, math.ceil(total_orders * min_support)),
        len(_ITEMSET_COLUMNS),
    )

    size = F.size("items")
    support = safe_divide("count", lit(total_orders))
    item_support = itemsets.where(size == 1).select(
        col("items")[0].alias("item"), support.alias("alone")
    )
    return (
        itemsets.where(size > 1)
        .withColumn("item", explode("items"))
        .join(item_support, "item")
        .groupBy("items", "count")
        .agg(F.product("alone").alias("by_chance"))
        .select(
            *(
                get("items", index).alias(name)
                for index, name in enumerate(_ITEMSET_COLUMNS)
            ),
            size.alias("set_size"),
            col("count").alias("order_count"),
            support.alias("support"),
            (support / col("by_chance")).alias("lift"),
        )
    )
