"""Test that late-arriving customers and products get placeholders with stable surrogate keys."""

from decimal import Decimal
from itertools import count

import pytest

from tests.support import assert_same_rows, query_with_duckdb
from tillroll.errors import TableError
from tillroll.jobs.keyed_star import KeyedStar, load_keyed_star
from tillroll.operators.frames import create_small_df
from tillroll.sources.table import Table

FACT_SCHEMA = "customer_id long, product_id long, line_total_usd decimal(14,2)"
MEMBERS_SQL = """
    WITH fact AS (
        SELECT user_id, product_id, i.price_usd
        FROM order_items i LEFT JOIN shop_orders USING (order_id)
    ),
    uses AS (
        SELECT 'customer' AS dimension, user_id AS id, price_usd, true AS is_sale FROM fact
        UNION ALL SELECT 'product', product_id, price_usd, true FROM fact
        UNION ALL SELECT 'customer', user_id, 0, false FROM shop_users
        UNION ALL SELECT 'product', product_id, 0, false FROM products
        UNION ALL VALUES ('customer', NULL, 0, false), ('product', NULL, 0, false)
    )
    SELECT
        dimension,
        id,
        CASE WHEN id IS NULL THEN 'unknown' WHEN min(is_sale) THEN 'placeholder' ELSE 'known' END,
        count(*) FILTER (is_sale),
        coalesce(sum(price_usd), 0)
    FROM uses
    GROUP BY dimension, id"""


def load(spark, star, load_number, customers=(), sales=None):
    customers_df = create_small_df(spark, customers, "customer_id long, email string")
    products_df = create_small_df(
        spark, [(1, "Tray")], "product_id long, product_name string"
    )
    sales_df = sales and create_small_df(
        spark, [(customer_id, 1, Decimal(5)) for customer_id in sales], FACT_SCHEMA
    )
    star.load(load_number, customers_df, products_df, sales_df)


def collect_customer_members(star):
    return {
        row.customer_id: row
        for row in star.dimensions["customer"].table.read().collect()
    }


@pytest.mark.usefixtures("hot_from_three_rows")
def test_dimension_members_and_sales_match_reference_sql(spark, odd):
    report = load_keyed_star(spark, odd).collect()
    assert len({(row.dimension, row.member_key) for row in report}) == len(report)
    assert_same_rows(
        (row[:2] + row[3:] for row in report), query_with_duckdb(odd, MEMBERS_SQL)[1]
    )


def test_placeholders_are_backfilled_without_changing_fact_table_or_surrogate_keys(
    spark, store
):
    # The email addresses are synthetic.
    star = KeyedStar(store.layer("marts"))
    load(spark, star, 1, [(7, "a@example.org")], sales=[7, 8, 8, -(2**63), None])
    members_before = collect_customer_members(star)
    fact_files = star.fact.read().inputFiles()
    load(spark, star, 2, [(7, "b@example.org"), (8, "c@example.org"), (9, None)])

    members_after = collect_customer_members(star)
    assert {
        customer_id: (row.state, row.email)
        for customer_id, row in members_after.items()
    } == {
        None: ("unknown", None),
        -(2**63): ("placeholder", None),
        7: ("known", "b@example.org"),
        8: ("filled", "c@example.org"),
        9: ("known", None),
    }
    assert all(
        members_after[customer_id].member_key == row.member_key
        for customer_id, row in members_before.items()
    )
    assert len({row.member_key for row in members_after.values()}) == 5
    assert star.fact.read().inputFiles() == fact_files

    customer_dim = star.dimensions["customer"]
    customer_dim.table.refresh(customer_dim.table.read().where("state <> 'filled'"))
    with pytest.raises(TableError, match="dim_customers: 2 fact rows"):
        customer_dim.verify(star.fact.read())


def test_load_is_idempotent_when_interrupted_after_each_publish(
    spark, store, monkeypatch
):
    original_publish = Table._publish

    def publish_and_interrupt(table, version):
        original_publish(table, version)
        if version.parts:
            raise InterruptedError

    monkeypatch.setattr(Table, "_publish", publish_and_interrupt)
    for retries in count():
        try:
            load(
                spark,
                star := KeyedStar(store.layer("marts")),
                1,
                [(7, None)],
                sales=[7, 8],
            )
            break
        except InterruptedError:
            continue
    assert retries >= 2 and star.fact.read().count() == 2
    assert star.dimensions["customer"].table.read().count() == 3
