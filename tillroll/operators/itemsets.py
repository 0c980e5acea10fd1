"""Level-wise (Apriori) frequent itemset mining up to a maximum size (Agrawal and Srikant, 1994).

MLlib's FP-growth has no limit on itemset size: three very large baskets that share forty items
would make it enumerate a trillion itemsets. Here each basket only extends frequent itemsets, and
only with items that formed a frequent itemset at the previous level. The pruned baskets are
materialized once per level, and rows that generate many candidates are split across several tasks
by their next item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    col,
    collect_list,
    explode,
    least,
    lit,
    sequence,
    sort_array,
)

from tillroll.operators.frames import union_all
from tillroll.operators.skew import get_hot_key_threshold, lookup_join
from tillroll.sources.scratch import materialize, materialize_and_count


def find_frequent_itemsets(
    basket_items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return the sorted `items` and `count` of each itemset found in at least `min_count` baskets.

    `basket_items` must be unique on (`basket`, `item`). Single-item sets are included.
    """
    frequent_items = materialize(
        basket_items.groupBy("item").count().where(col("count") >= min_count)
    )
    levels = [frequent_items.select(array("item").alias("items"), "count")]
    occurrences = lookup_join(
        basket_items, frequent_items.select("item"), "item", "left_semi"
    ).select(
        "basket",
        F.slice(array("item"), 1, 0).alias("stem"),
        "item",
        lit(1).alias("baskets"),
    )
    for size in range(2, max_size + 1):
        candidates = extend_itemsets(materialize(_find_prefix_extensions(occurrences)))
        support_counts = candidates.groupBy("items").agg(
            F.sum("baskets").alias("count")
        )
        frequent, num_frequent = materialize_and_count(
            support_counts.where(col("count") >= min_count)
        )
        levels.append(frequent)
        if not num_frequent or size == max_size:
            break
        occurrences = lookup_join(
            candidates, frequent.select("items"), "items", "left_semi"
        )
    return union_all(levels)


def _find_prefix_extensions(occurrences: DataFrame) -> DataFrame:
    """Collect, per basket, the items (`choices`) that extend a prefix (`stem`) to a frequent set.

    Only frequent items are listed, and prefixes with fewer than two extensions are dropped. Baskets
    with the same prefix and extensions are aggregated into one row.
    """
    return (
        occurrences.groupBy("basket", "stem", "baskets")
        .agg(sort_array(collect_list("item")).alias("choices"))
        .where(F.size("choices") > 1)
        .groupBy("stem", "choices")
        .agg(F.min("basket").alias("basket"), F.sum("baskets").alias("baskets"))
    )


def extend_itemsets(df: DataFrame) -> DataFrame:
    """Generate candidate `items` by extending each prefix (`stem`) with every pair of `choices`.

    The first item of the pair is appended to `stem` to form the prefix for the next level.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = F.size("choices").cast("long")
    num_splits = least(
        ceil(size * (size - 1) / 2 / get_hot_key_threshold(spark)), lit(num_partitions)
    ).cast("int")
    skewed_df = df.where(num_splits > 1).withColumn(
        "share", explode(sequence(lit(0), num_splits - 1))
    )
    balanced_df = skewed_df.repartition(
        num_partitions, "basket", "stem", "share"
    ).unionByName(df.where(num_splits <= 1).withColumn("share", lit(0)))
    first_indices = sequence("share", F.size("choices") - 1, num_splits)
    remaining_items = F.slice("choices", col("first") + 2, F.size("choices"))
    return (
        balanced_df.where(col("share") < size)
        .select("*", explode(first_indices).alias("first"))
        .select(
            "basket",
            array_append("stem", col("choices")[col("first")]).alias("stem"),
            "baskets",
            explode(remaining_items).alias("item"),
        )
        .withColumn("items", array_append("stem", col("item")))
    )
