"""Test that bucketed and partitioned catalog tables avoid shuffles and full scans on read."""

import re
from datetime import date, timedelta

import pytest

from tests.support import make_records, settings
from tests.test_cli import run_cli
from tillroll.jobs.quarters import quarter_sales
from tillroll.sources.catalog import CatalogDatabase


@pytest.fixture
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


def get_shuffle_keys(df):
    keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", get_executed_plan(df).toString()
    )
    return [re.sub(r"#\d+L?", "", columns) for columns in keys]


def test_quarter_sales_uses_dynamic_partition_pruning(spark, shop_with, tmp_path):
    order_dates = [date(2024, 1, 3) + timedelta(days=20 * i) for i in range(20)]
    source_dir = shop_with(
        shop_orders=make_records(
            "order_id created_at", *enumerate(map(str, order_dates))
        ),
        order_items=make_records(
            "order_item_id order_id", *((n, n % 21) for n in range(42))
        ),
    )
    marts_args = ("marts", "--source", source_dir, "--fact-by-day", "--target")
    assert (
        run_cli(*marts_args, "catalog:by_day") == 0
        and run_cli(*marts_args, tmp_path) == 1
    )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        report_df = quarter_sales(CatalogDatabase(spark, "by_day"), 2024, 2)
        items_sold = sum(row.items_sold for row in report_df.collect())
    expected_partitions = sum(day.month in (4, 5, 6) for day in order_dates)
    scan = get_executed_plan(report_df).collectLeaves().head()
    assert "dynamicpruning" in scan.toString() and items_sold == 2 * expected_partitions
    assert scan.metrics().apply("numPartitions").value() == expected_partitions
    assert scan.metrics().apply("numOutputRows").value() == items_sold
