"""Test that erasure removes only closed accounts from stored tables. All accounts are synthetic."""

import pytest

from tests.support import query_with_duckdb, make_records
from tests.test_cli import run_cli
from tillroll.jobs.erasure import erase_closed_accounts
from tillroll.sources.table import Table

CLOSED, REOPENED, UNLISTED, OPEN = 1, 2, 3, 4
SHOP_TABLES = {
    "user_updates": make_records(
        "update_id updated_at is_deleted user_id",
        (1, "2024-01-01", 0, CLOSED),
        (2, "2024-01-01", 2, CLOSED),
        (4, "2024-02-01", 1, REOPENED),
        (3, "2024-03-01", 0, REOPENED),
        (5, "2024-01-01", 1, UNLISTED),
    ),
    "shop_users": make_records(
        "user_id email", (CLOSED, "same"), (REOPENED, None), (OPEN, "same")
    ),
    "shop_orders": make_records(
        "order_id user_id", (1, CLOSED), (1, CLOSED), (2, OPEN), (3, None)
    ),
    "website_sessions": make_records(
        "website_session_id user_id", (1, UNLISTED), (2, REOPENED)
    ),
    "wholesale_orders": make_records("order_id customer_id", (1, CLOSED), (2, OPEN)),
}
EXPECTED_AFTER_ERASURE = {
    "user_updates": {(3, REOPENED): 1, (4, REOPENED): 1},
    "shop_users": {(REOPENED, None): 1, (OPEN, "same"): 1},
    "shop_orders": {(1, None): 2, (2, OPEN): 1, (3, None): 1},
    "website_sessions": {(1, None): 1, (2, REOPENED): 1},
    "wholesale_orders": {(1, None): 1, (2, OPEN): 1},
}


def test_report_has_per_column_counts_before_and_after_erasure(spark, odd):
    closed_accounts_sql = """SELECT user_id FROM user_updates GROUP BY 1
        HAVING arg_max(is_deleted, (updated_at, update_id)) <> 0"""
    report = erase_closed_accounts(spark, odd).collect()
    assert len(report) == 15 + 18 + 8 + 8 + 4
    for table, column, *counts in report:
        account_column = "customer_id" if table == "wholesale_orders" else "user_id"
        not_closed = f"coalesce({account_column} NOT IN ({closed_accounts_sql}), true)"
        row_retained = not_closed if table in ("shop_users", "user_updates") else "true"
        value_retained = not_closed if column == account_column else row_retained
        sql = f"""SELECT count(*), count(*) FILTER ({row_retained}), count({column}),
            count({column}) FILTER ({value_retained}), count(DISTINCT {column}) FILTER ({value_retained})
            FROM {table}"""
        assert [tuple(counts)] == query_with_duckdb(odd, sql)[1]
