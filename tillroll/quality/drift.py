"""Schema drift detection: validate incoming tables against their column contracts before a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.conform import ColumnContract
from tillroll.operators.frames import create_small_df
from tillroll.plans.conformed import CHANNELS, CONTRACTS
from tillroll.shop import Location, Shop

DriftCases = Mapping[str, tuple[DataFrame, ColumnContract]]
"""Maps each case name in the report to a table and the contract it must satisfy."""


def incoming_tables(shop: Shop) -> DriftCases:
    """Return every sales channel's source tables and contracts, keyed by physical table name."""
    return {
        shop.physical_name(table): (shop.raw(table), CONTRACTS[name])
        for tables in CHANNELS.values()
        for name, table in tables.items()
    }


def drift_report(spark: SparkSession, cases: DriftCases) -> DataFrame:
    """Report how each table's required columns resolve, or if they are missing. Reads only schemas."""
    results = []
    for name, (df, contract) in cases.items():
        states = contract.states(df.columns)
        passed = "missing" not in states.values()
        results += [(name, column, state, passed) for column, state in states.items()]
    return create_small_df(
        spark,
        results,
        "case_name string, column_name string, state string, case_passed boolean",
    )


def check_incoming_columns(spark: SparkSession, source: Location) -> DataFrame:
    """Check the source tables of all sales channels against their column contracts."""
    return drift_report(spark, incoming_tables(Shop.open(spark, source)))
