"""Product recommendations based on the purchases of similar customers.

Purchases are modeled as a mixture of a few components ("tastes"), each with its own distribution
over products, fitted by expectation-maximization (EM). Customers are recommended the top products
of their most likely component. No product pairs are generated, so every step is linear in the
number of purchases, even for an account that has bought the whole catalog.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count_if,
    desc,
    exp,
    explode,
    floor,
    greatest,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    sqrt,
    transform,
    zeroifnull,
    zip_with,
)

from tillroll.defaults import TRAINING_END
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import find_hot_keys, lookup_join, salted_join
from tillroll.plans.sales import dated_headers, aggregate_sales
from tillroll.plans.staging import staged
from tillroll.shop import Location, Shop
from tillroll.sources.scratch import materialize

# Pseudo-count that smooths each component towards overall popularity, so small ones do not overfit.
_PRIOR_PURCHASES = 5
# Sum fixed-point integers so that results do not depend on row order.
_FIXED_POINT_SCALE = 10**6


def recommend_products(
    spark: SparkSession,
    source: Location,
    cutoff: date = TRAINING_END,
    count: int = 5,
    tastes: int = 32,
    rounds: int = 2,
) -> DataFrame:
    """Rank the top `count` products that each customer had not bought before `cutoff`.

    `tastes` is the number of mixture components, each initialized from the buyers of one best
    seller, and `rounds` is the number of EM iterations. Every component ranks all products sold,
    so a customer gets fewer than `count` only if no other products remain.
    """
    if min(tastes, rounds) < 1:
        raise ValueError("there must be at least one taste and one round")
    shop = Shop.open(spark, source)
    headers_df = (
        dated_headers(shop)
        .where(col("order_date") < cutoff)
        .select("order_id", "customer_id")
    )
    sales_df = aggregate_sales(
        headers_df.dropna(), staged(shop, "order_items"), by=["product_id"]
    )
    purchases_df = materialize(
        sales_df.select("customer_id", "product_id").dropna().distinct()
    )

    memberships_df = _initialize_memberships(purchases_df, tastes)
    hot_keys = find_hot_keys(purchases_df, "customer_id")
    for _ in range(rounds):
        shares_df, sizes = _estimate_product_shares(
            salted_join(purchases_df, memberships_df, "customer_id", hot=hot_keys),
            tastes,
        )
        memberships_df = materialize(
            _estimate_memberships(
                lookup_join(purchases_df, shares_df, "product_id"), sizes
            )
        )

    candidates_df = _get_top_candidates(shares_df, memberships_df, count).join(
        purchases_df, purchases_df.columns, "left_anti"
    )
    rank = row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    ranked_df = candidates_df.select(
        "customer_id", rank.alias("recommendation_rank"), "product_id"
    )
    return ranked_df.where(col("recommendation_rank") <= count)


def _initialize_memberships(purchases_df: DataFrame, tastes: int) -> DataFrame:
    """Count each customer's `products` and initialize `membership` from the best sellers they bought."""
    popularity_df = (
        purchases_df.groupBy("product_id").count().orderBy(desc("count"), "product_id")
    )
    seed_counts = [
        count_if(col("product_id") == product_id)
        for product_id, _ in popularity_df.head(tastes)
    ]
    seeds = array(*seed_counts, *[lit(0)] * (tastes - len(seed_counts))).alias("seeds")
    counts_df = purchases_df.groupBy("customer_id").agg(
        F.count("*").alias("products"), seeds
    )
    return counts_df.select(
        "customer_id", "products", _normalize_weights("seeds").alias("membership")
    )


def _estimate_product_shares(
    purchases_df: DataFrame, tastes: int
) -> tuple[DataFrame, list[float]]:
    """M-step: return each product's `log_shares` per component, and the component sizes.

    A customer's total weight is the square root of their product count, so that shared accounts
    do not dominate.
    """
    purchase_weight = _FIXED_POINT_SCALE / sqrt("products")
    weighted_counts = array(
        *(F.sum(floor(col("membership")[k] * purchase_weight)) for k in range(tastes))
    )
    counts_df = materialize(
        purchases_df.groupBy("product_id").agg(
            F.count("*").alias("buyers"), weighted_counts.alias("votes")
        )
    )
    totals = (zeroifnull(F.sum(col("votes")[k])) for k in range(tastes))
    num_purchases, *totals = counts_df.agg(zeroifnull(F.sum("buyers")), *totals).first()

    sizes = [total / _FIXED_POINT_SCALE + _PRIOR_PURCHASES for total in totals]
    prior = _PRIOR_PURCHASES * col("buyers") / max(num_purchases, 1)
    shares = zip_with(
        "votes",
        lit(sizes),
        lambda count, size: (count / _FIXED_POINT_SCALE + prior) / size,
    )
    log_shares = transform(shares, lambda share: floor(_FIXED_POINT_SCALE * log(share)))
    return counts_df.select("product_id", log_shares.alias("log_shares")), sizes


def _estimate_memberships(purchases_df: DataFrame, sizes: list[float]) -> DataFrame:
    """E-step: compute each customer's component probabilities from their products' `log_shares`."""
    logits = (
        F.sum(col("log_shares")[k]) / _FIXED_POINT_SCALE + math.log(size)
        for k, size in enumerate(sizes)
    )
    scored_df = purchases_df.groupBy("customer_id").agg(
        F.count("*").alias("products"), array(*logits).alias("logs")
    )
    scored_df = scored_df.withColumn("best", array_max("logs"))
    odds_df = scored_df.withColumn(
        "odds", transform("logs", lambda logit: exp(logit - col("best")))
    )
    return odds_df.select(
        "customer_id", "products", _normalize_weights("odds").alias("membership")
    )


def _normalize_weights(weights_col: str) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(weights_col, lambda weight: weight / greatest(total, lit(1.0)))

    return aggregate(
        weights_col, lit(0.0), lambda acc, weight: acc + weight, divide_by_total
    )


def _get_top_candidates(
    shares_df: DataFrame, memberships_df: DataFrame, count: int
) -> DataFrame:
    """Return the top n + `count` products of each customer's most likely component.

    Here n is the number of products the customer has bought. `place` is the zero-based rank.
    """
    exploded_df = shares_df.select(
        "product_id", posexplode("log_shares").alias("taste", "log_share")
    )
    ranking = OrderedGroups.of(
        exploded_df.select("taste", (-col("log_share")).alias("less"), "product_id"),
        key="taste",
        order=["less", "product_id"],
    ).with_sum_before("place", lit(1))
    top_component = (array_position("membership", array_max("membership")) - 1).cast(
        "int"
    )
    ranks = sequence(lit(0).cast("long"), col("products") + (count - 1))
    customer_ranks_df = memberships_df.select(
        "customer_id", top_component.alias("taste"), explode(ranks).alias("place")
    )
    join_keys = ["taste", "place"]
    return salted_join(
        customer_ranks_df, ranking.rows().select(*join_keys, "product_id"), join_keys
    )
