"""Reload externally created catalog tables and report schema changes to their consumers."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillroll.concurrency import run_concurrently
from tillroll.operators.frames import create_small_df
from tillroll.quality.columns import column_report
from tillroll.sources.base import Frames, Source, discover_tables
from tillroll.sources.catalog import CatalogDatabase

log = logging.getLogger(__name__)

CHANGES_PROPERTY = "tillroll.column_changes"

_REPORT_SCHEMA = """
    table_name string, column_name string, change string, old_type string, new_type string,
    column_position int, null_count bigint, row_count bigint, kind string"""


class ColumnChange(NamedTuple):
    """A column's schema change in a load: 'added', 'dropped', 'retyped' or 'kept'."""

    column: str
    change: str
    old_type: str | None
    new_type: str | None


def column_changes(
    old_columns: Sequence[tuple[str, str]], new_columns: Sequence[tuple[str, str]]
) -> list[ColumnChange]:
    """Diff two schemas given as (name, type) pairs. As in SQL, names are case-insensitive."""
    unmatched = {name.lower(): (name, dtype) for name, dtype in old_columns}
    changes = []
    for name, dtype in new_columns:
        _, old_type = unmatched.pop(name.lower(), (name, None))
        change = (
            "added" if old_type is None else "kept" if old_type == dtype else "retyped"
        )
        changes.append(ColumnChange(name, change, old_type, dtype))
    return changes + [
        ColumnChange(name, "dropped", dtype, None) for name, dtype in unmatched.values()
    ]


def reload_tables(source: Source, database: CatalogDatabase) -> DataFrame:
    """Overwrite the data and schema of each table found in the source, and report on every column.

    The report has one row per old or new column, profiled with plain SQL from a new session. Schema
    changes are also logged and saved in the table property `tillroll.column_changes`. A failed load
    names the table in its error and leaves it unchanged. Other tables are not modified.
    """
    reader_session = database.spark.newSession()

    def reload_table(name: str) -> list[tuple]:
        table = database.table(name)
        old_definition = table.settle()
        database.load(name, source.read(name))
        new_definition = table.definition()
        changes = column_changes(
            old_definition.columns if old_definition else [], new_definition.columns
        )
        change_summary = ", ".join(
            f"{c.column} {c.change}" for c in changes if c.change != "kept"
        )
        if old_definition and change_summary:
            log.warning("%s: %s", name, change_summary)
            table.set_properties({CHANGES_PROPERTY: change_summary})

        published = Frames(
            {name: reader_session.sql(f"SELECT * FROM {table.identifier}")}
        )
        profile = column_report(published, [name]).collect()
        column_stats = {
            row.column_name: (row.column_position, row.null_count) for row in profile
        }
        table_stats = profile[0].row_count, new_definition.kind
        return [
            (name.lower(), *c, *column_stats.get(c.column, (None, None)), *table_stats)
            for c in changes
        ]

    reports = run_concurrently(
        database.spark, discover_tables(source), reload_table
    ).values()
    return create_small_df(
        database.spark, (row for report in reports for row in report), _REPORT_SCHEMA
    )
