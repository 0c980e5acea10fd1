"""Test that salted joins and chunked windows match standard Spark results and reduce data skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    floor,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tests.support import (
    SQL_DEFINITIONS,
    assert_matches_sql,
    collect_multiset,
    make_records,
    settings,
)
from tillroll.operators import ordered, skew
from tillroll.operators.ordered import OrderedGroups
from tillroll.operators.skew import (
    find_hot_keys,
    lookup_join,
    many_to_many_join,
    apply_per_key,
    salted_join,
)
from tillroll.reports.baskets import cross_sell_pairs

pytestmark = pytest.mark.usefixtures("hot_from_three_rows")

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        row[1] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def left(spark):
    keys = [1] * 9 + [2] * 4 + [None] * 4 + [3, 4, 5, 5, 5]
    return spark.createDataFrame(
        [(key, n % 3) for n, key in enumerate(keys)], "key int, a int"
    )


@pytest.fixture
def right(spark):
    keys = [1] * 4 + [3] * 5 + [None] * 3 + [2, 6, 6, 6]
    return spark.createDataFrame(
        [(key, n % 2) for n, key in enumerate(keys)], "key bigint, b int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(left, right, how):
    assert collect_multiset(salted_join(left, right, "key", how)) == collect_multiset(
        left.join(right, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_matches_standard_join(left, right, how):
    assert collect_multiset(
        many_to_many_join(left, right, "key", how)
    ) == collect_multiset(left.join(right, "key", how))


@pytest.mark.parametrize(
    ("broadcast_bytes", "operator"),
    [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")],
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, left, right, capsys, broadcast_bytes, operator
):
    with settings(spark, CLUSTER_LIKE_CONF):
        joined_df = lookup_join(left, right, "key", "left", broadcast_bytes)
        joined_df.explain()
        assert operator in capsys.readouterr().out
        assert collect_multiset(joined_df) == collect_multiset(
            left.join(right, "key", "left")
        )


def test_apply_per_key_matches_direct_transform(left, right):
    def transform(left, right):
        counts_df = right.distinct().groupBy("key").agg(count("*").alias("values"))
        return left.groupBy("key", "a").count().join(counts_df, "key", "left")

    assert collect_multiset(
        apply_per_key([left, right], "key", transform)
    ) == collect_multiset(transform(left, right))


def test_apply_per_key_reduces_hot_key_skew(spark):
    row_id = col("id")
    df = spark.range(9_000).select(
        when(row_id % 3 > 0, row_id).otherwise(0).alias("key")
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        assert (
            get_max_partition_share(
                apply_per_key([df], "key", lambda subset_df: subset_df, hot=[])
            )
            > 1 / 3
        )
        assert (
            get_max_partition_share(
                apply_per_key([df], "key", lambda subset_df: subset_df)
            )
            < 1 / 3
        )


def test_apply_per_key_avoids_skew_when_hot_key_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(skew, "_MOST_HOT_KEYS", 1)
    df = spark.range(9_000, numPartitions=8).select((col("id") % 2).alias("key"))
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: "100"}):
        assert (
            get_max_partition_share(
                apply_per_key([df], "key", lambda subset_df: subset_df)
            )
            < 1 / 4
        )


def test_default_threshold_detects_only_the_hot_key(spark):
    df = spark.range(900_000).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key")
    )
    with settings(spark, {"spark.tillroll.hotKeyRows": "100000"}):
        assert len(find_hot_keys(df, "key")) == 1


def test_hot_key_with_identical_rows_is_salted_on_either_join_side(spark):
    skewed_df = spark.range(64_000, numPartitions=64).select(lit(1).alias("key"))
    single_row_df = spark.range(1, 2).toDF("key")
    # Prevent constant folding of the join key, or Spark would not shuffle by it.
    non_foldable_df = skewed_df.withColumn(
        "key", expr("key + 0 * spark_partition_id()")
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        assert get_max_partition_share(non_foldable_df.join(single_row_df, "key")) == 1
        assert (
            get_max_partition_share(salted_join(skewed_df, single_row_df, "key")) < 0.5
        )
        assert (
            get_max_partition_share(
                many_to_many_join(single_row_df, skewed_df, "key", "left")
            )
            < 0.5
        )


def test_chunked_windows_match_standard_windows(spark):
    row_id = col("id")
    df = spark.range(400).select(
        when(row_id % 4 == 1, 1).when(row_id % 4 > 1, row_id).alias("key"),
        when(row_id > 1, xxhash64("id")).alias("at"),
        when(row_id % 37 < 2, row_id).alias("value"),
    )
    value = col("value")
    with settings(spark, CLUSTER_LIKE_CONF):
        groups = OrderedGroups.of(df.union(df), "key", ["at"])
        assert groups.chunked.select("_chunk").distinct().count() > 4
        result = (
            groups.with_previous("previous", value)
            .with_next("next", value)
            .with_sum_before("sum", value)
        )

    window = Window.partitionBy("key").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = df.select(
        "*",
        last(value, True).over(preceding_window),
        first(value, True).over(following_window),
        zeroifnull(F.sum(value).over(preceding_window)),
    )
    assert collect_multiset(result.rows()) == collect_multiset(expected_df)


def test_all_windows_are_chunked_when_hot_key_limit_is_reached(spark, monkeypatch):
    monkeypatch.setattr(skew, "_MOST_HOT_KEYS", 1)
    row_id = col("id")
    key = when(row_id % 5 < 2, 0).when(row_id % 5 < 4, 1).when(row_id > 50, row_id)
    df = spark.range(2_000, numPartitions=8).select(
        key.alias("key"), row_id.alias("at")
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        groups = OrderedGroups.of(df, "key", ["at"])
        result_df = groups.with_sum_before("sum", col("at")).rows()
        assert groups.ordinary.isEmpty()
        assert (
            max(size for _, size in groups.chunked.groupBy("_chunk").count().collect())
            < 500
        )

    preceding_window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert collect_multiset(result_df) == collect_multiset(
        df.select("*", zeroifnull(F.sum("at").over(preceding_window)))
    )


@pytest.mark.parametrize("hot_rows", [0, 12_000])
def test_window_parallelism_scales_with_row_count_despite_small_byte_size(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(ordered, "_ROWS_PER_TASK", 1_000, raising=False)
    row_id, order_col = col("id"), col("at")
    key = when(row_id >= hot_rows, floor(row_id / 4))
    df = spark.range(24_000, numPartitions=4).select(
        key.alias("key"), row_id.alias("at")
    )
    with settings(spark, {skew.HOT_KEY_ROWS_SETTING: "1000"}):
        groups = OrderedGroups.of(df, "key", ["at"]).with_previous(
            "previous", order_col
        )
        result_df = groups.where(order_col % 7 > 0).with_next("next", order_col).rows()
        result_pdf = result_df.withColumn("task", spark_partition_id()).toPandas()
    assert result_pdf["task"].value_counts().max() < 1_500

    window = Window.partitionBy("key").orderBy("at")
    expected_df = df.withColumn("previous", lag(order_col).over(window)).where(
        order_col % 7 > 0
    )
    assert collect_multiset(result_df) == collect_multiset(
        expected_df.withColumn("next", lead(order_col).over(window))
    )


def test_large_order_is_counted_once_per_product_pair(spark, shop_with):
    large_order_items = [(1, product, product % 2) for product in range(60)] * 2
    other_items = [
        (2, 1, 1),
        (2, 2, 0),
        (3, 1, 1),
        (4, 2, 0),
        (5, 1, 1),
        (5, 1, 0),
        (5, None, 0),
    ]
    folder = shop_with(
        order_items=make_records(
            "order_id product_id is_primary_item", *large_order_items, *other_items
        )
    )
    with settings(spark, CLUSTER_LIKE_CONF):
        pairs_df = cross_sell_pairs(spark, folder)
        assert_matches_sql(
            pairs_df, folder, SQL_DEFINITIONS["cross_sell_pairs"].read_text()
        )
