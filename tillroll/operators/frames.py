"""Helpers for creating and combining DataFrames and normalising their column names."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as configuration or results.

    The rows are passed as Arrow data, which needs no Python workers and gives the optimizer a size
    estimate.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def upper_case_columns(df: DataFrame) -> DataFrame:
    """Convert column names to upper case so that unquoted identifiers resolve in a warehouse."""
    return df.toDF(*(name.upper() for name in df.columns))


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Convert column names to lower case."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)
