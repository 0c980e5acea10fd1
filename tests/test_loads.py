"""Test CSV staging, typed loads, constraint enforcement, and sample extracts."""

import csv
import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import collect_multiset, with_failing_task, make_records
from tillroll.errors import TableWriteError
from tillroll.jobs import loads
from tillroll.jobs.clean_fact import fct_order_items_clean
from tillroll.jobs.sampling import customer_sample_extract
from tillroll.shop import Shop
from tillroll.sources.delimited import CsvStagingArea, read_csv

# Synthetic strings that are known to break CSV parsers.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    '",',
    "\\",
    '\\"',
    "\n",
    "\r",
    "a\r\nb",
    "#",
    "\0",
    "﻿x",
    "null",
    "😀",
]


def test_csv_round_trip_preserves_text_for_spark_and_python_readers(spark, tmp_path):
    df = spark.createDataFrame(
        [(t, n, t) for n, t in enumerate(EDGE_CASE_TEXTS)], "a string, n int, b string"
    )
    stage = CsvStagingArea(spark, str(tmp_path))
    stage.put(df.coalesce(1))
    assert collect_multiset(stage.read(df.schema)) == collect_multiset(df)
    [csv_path] = Path(stage.current_folder()).glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["b"] for row in csv.DictReader(csv_file)] == [
            t or "" for t in EDGE_CASE_TEXTS
        ]


def test_staging_replaces_previous_data_only_on_success(spark, tmp_path):
    stage = CsvStagingArea(spark, str(tmp_path))
    stage.put(spark.range(5))
    stage.put(spark.range(2))
    with pytest.raises(Exception, match="made-up fault"):
        stage.put(with_failing_task(spark.range(9)))
    assert stage.read("id bigint").count() == 2


# These CSV inputs are intentionally malformed.
@pytest.mark.parametrize(
    "text", ["id,n\n1,x\n", "id,n\n1\n", "id,n\n1,2,3\n", "n,id\n1,2\n"]
)
def test_malformed_file_fails_the_load(spark, store, tmp_path, text):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part.csv").write_text(text)
    table = store.table("loaded", "numbers")
    with pytest.raises(TableWriteError):
        table.replace(read_csv(spark, str(tmp_path / "in"), "id int, n int"))
    assert not table.exists()


def test_unparseable_dates_are_quarantined_unchanged_and_reported(
    spark, shop_with, store, caplog
):
    orders = make_records(
        "order_id order_date",
        (1, "2024-01-05 10:00:00"),
        (2, None),
        (3, " 2024-01-05"),
        (4, ""),
    )
    folder = shop_with(wholesale_orders=orders)
    [report] = loads.typed_load_reconcile(spark, folder, store.path).collect()
    assert (report.rows_sent, report.rows_landed, report.rows_rejected) == (4, 2, 2)
    assert report.verified is False
    rejected_df = store.layer(loads.QUARANTINE_LAYER).read("wholesale_orders")
    assert sorted(row.order_date for row in rejected_df.collect()) == [
        "",
        " 2024-01-05",
    ]
    assert "wholesale_orders: 4 rows were sent but 2 landed" in caplog.text


def test_constraint_violations_block_publishing(spark, shop_with, store):
    columns = "order_item_id order_id product_id quantity price_usd"
    valid_items = make_records(columns, (1, 1, 1, 1, "1.00"), (2, 1, 2, 1, "1.00"))
    for order_items, expected_violations in [
        (valid_items, 0),
        (valid_items + make_records(columns, (3, 1, 2, 1, "1.00")), 2),
    ]:
        violations_df = loads.enforce_constraints(
            spark, shop_with(wholesale_order_items=order_items), store.path
        )
        assert violations_df.count() == expected_violations
        assert store.layer(loads.LOADED_LAYER).read(
            "wholesale_order_items"
        ).count() == len(valid_items)


def test_clean_fact_quarantines_duplicates_and_null_keys(spark, shop_with, store):
    order_items = make_records(
        "order_item_id created_at price_usd",
        (1, "2024-01-01", "5.00"),
        (1, "2024-01-02", "4.00"),
        (1, "2024-01-02", "4.00"),
        (2, None, "1.00"),
        (None, None, "2.00"),
        (None, None, "2.00"),
    )
    fact_df = fct_order_items_clean(
        spark, shop_with(order_items=order_items), store.path
    )
    assert collect_multiset(fact_df.select("order_item_id", "unit_price_usd")) == {
        (1, 4): 1,
        (2, 1): 1,
    }
    rejected_df = store.layer(loads.QUARANTINE_LAYER).read("order_items")
    assert set(
        collect_multiset(rejected_df.select("reason", "price_usd", "rejected_rows"))
    ) == {
        ("superseded", 5, 1),
        ("superseded", 4, 1),
        ("keyless", 2, 2),
    }


@pytest.mark.parametrize(("data", "fraction"), [("generated", 0.1), ("odd", 0.6)])
def test_sample_keeps_all_rows_per_customer_and_source_schema(
    spark, store, request, data, fraction
):
    shop = Shop.open(spark, request.getfixturevalue(data))
    report = customer_sample_extract(spark, shop, store.path, fraction).collect()
    num_customers = shop.raw("customers").count()
    assert abs(len(report) - num_customers * fraction) <= 4 * math.sqrt(
        num_customers * fraction * (1 - fraction)
    )

    orders, order_items = (
        shop.raw(name).collect() for name in ("orders", "order_items")
    )
    for customer_id, order_count, item_count in report:
        order_ids = [order.order_id for order in orders if order.user_id == customer_id]
        assert (order_count, item_count) == (
            len(order_ids),
            sum(item.order_id in order_ids for item in order_items),
        )
    sample_layer = store.layer("sample")
    assert all(
        sample_layer.read(name).dtypes == shop.source.read(name).dtypes
        for name in sample_layer.tables()
    )


def test_sample_does_not_depend_on_row_order(spark, generated):
    shop = Shop.open(spark, generated)
    shuffled_tables = {
        shop.physical_name(name): shop.raw(name).repartition(3, F.hash("created_at"))
        for name in ("customers", "orders", "order_items")
    }
    assert collect_multiset(
        customer_sample_extract(spark, shuffled_tables)
    ) == collect_multiset(customer_sample_extract(spark, shop))
