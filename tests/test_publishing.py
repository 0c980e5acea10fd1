"""Test atomic multi-table publishing, and that slow loads never revert or corrupt faster ones."""

import pytest

from tests.support import with_failing_task
from tests.test_monthly import SHOP_TABLES
from tillroll.errors import TableWriteError
from tillroll.jobs import star
from tillroll.shop import Shop
from tillroll.sources.base import load_together
from tillroll.sources.catalog import Catalog


def get_row_counts(target):
    return {name: target.read(name).count() for name in target.tables()}


def test_dimensions_are_not_published_when_fact_write_fails(
    spark, shop_with, monkeypatch
):
    marts = Catalog.for_trial(spark).layer("marts")
    monkeypatch.setitem(
        star.MART_MODELS,
        star.FACT_TABLE,
        lambda shop: with_failing_task(spark.range(1)),
    )
    with pytest.raises(TableWriteError, match=star.FACT_TABLE):
        star.build_marts(Shop.open(spark, shop_with(**SHOP_TABLES)), marts)
    assert (
        not spark.sql(f"SHOW TABLES IN {marts.name}").where("NOT isTemporary").collect()
    )
