"""Deduplication operators that select one row per key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tillroll.functions.keys import named


def get_latest_rows(
    rows: DataFrame,
    key: Sequence[str],
    version_columns: Sequence[str],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row per key by `version_columns`, breaking ties on the other columns.

    Nulls sort lowest. The ordering is total, so the result does not depend on input order. This
    uses an aggregation instead of a window, so hot keys are partially aggregated before the
    shuffle. Any `aggregates` are computed over all rows of the key and replace same-named columns.
    """
    other_columns = [
        name
        for name in rows.columns
        if name not in {*key, *version_columns, *aggregates}
    ]
    latest_row = F.max(struct(*map(named, [*version_columns, *other_columns]))).alias(
        "_winner"
    )
    latest_df = rows.groupBy(*map(named, key)).agg(
        latest_row, *(value.alias(name) for name, value in aggregates.items())
    )
    output_columns = dict.fromkeys([*rows.columns, *aggregates])
    return latest_df.select(
        *(
            (
                named(name)
                if name in {*key, *aggregates}
                else col("_winner")[name].alias(name)
            )
            for name in output_columns
        )
    )


def get_earliest_attributes(
    rows: DataFrame, key: str, time_column: str, attributes: Mapping[str, Column]
) -> DataFrame:
    """Return the `time_column` and `attributes` of the earliest row for each key.

    A row with a null time is only selected if the key has no row with a time. Ties are broken by
    the smallest attribute values, with nulls sorting lowest.
    """
    attribute_columns = (value.alias(name) for name, value in attributes.items())
    earliest_row = F.min(
        struct(named(time_column).isNull(), named(time_column), *attribute_columns)
    ).alias("_first")
    earliest_df = rows.groupBy(named(key)).agg(earliest_row)
    return earliest_df.select(
        named(key),
        *(col("_first")[name].alias(name) for name in (time_column, *attributes)),
    )
