"""Test that physical query plans avoid operators and shuffles that scale poorly on a cluster."""

import re

import pytest

from tests.support import settings
from tillroll.menu import QUERIES, SECTIONS

REPORTS = [
    query.__name__
    for title in ("Sales", "Customers", "Web site", "Data quality")
    for query in SECTIONS[title]
]


@pytest.fixture
def plan_of(spark, odd, capsys):
    def get_plan(name):
        QUERIES[name](spark, odd).explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan_of(name)
    )


@pytest.mark.parametrize(
    ("name", "key", "tables"),
    [
        ("daily_sales_calendar", "order_id", 2),
        ("reconcile_summary_to_fact", "order_id", 2),
        ("pageview_visits", "website_session_id", 1),
        ("channel_conversion", "website_session_id", 2),
        ("landing_page_conversion", "website_session_id", 3),
    ],
)
def test_each_large_table_is_shuffled_once(spark, plan_of, name, key, tables):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffles = re.findall(r"Arguments: hashpartitioning\((.*)", plan_of(name))
    assert sum(key in columns for columns in shuffles) == tables
