"""Exact column profiles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    stack,
    trim,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField

from tillroll.functions.keys import named
from tillroll.operators.frames import create_small_df, union_all
from tillroll.plans.staging import STAGING_MODELS
from tillroll.shop import Location, Shop


def profile(df: DataFrame) -> DataFrame:
    """Return null and distinct counts per column, plus blank count and max length for strings.

    The table is scanned once. Each cell is unpivoted to a row holding its column position and its
    value, with one value column per data type. Equal cells are pre-aggregated before the shuffle.
    """
    fields = df.schema.fields
    types = list(dict.fromkeys(field.dataType for field in fields))
    value_cols = [f"value_{index}" for index in range(len(types))]

    def build_stack_row(position: int, field: StructField) -> list[Column]:
        values = (
            (
                named(field.name)
                if data_type == field.dataType
                else lit(None).cast(data_type)
            )
            for data_type in types
        )
        return [lit(position), *values]

    stack_args = [
        arg
        for position, field in enumerate(fields)
        for arg in build_stack_row(position, field)
    ]
    unpivoted = df.select(
        stack(lit(len(fields)), *stack_args).alias("position", *value_cols)
    )
    value_counts = unpivoted.groupBy("position", *value_cols).agg(
        count("*").alias("rows")
    )

    is_null = coalesce(
        *(when(col(name).isNotNull(), False) for name in value_cols), lit(True)
    )
    has_text = StringType() in types
    text = (
        col(value_cols[types.index(StringType())])
        if has_text
        else lit(None).cast("string")
    )
    column_stats = value_counts.groupBy("position").agg(
        F.sum("rows").alias("row_count"),
        F.sum(when(is_null, col("rows"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.sum(when(trim(text) == "", col("rows"))).alias("blank_count"),
        F.max(length(text)).alias("max_length"),
    )
    column_metadata = create_small_df(
        df.sparkSession,
        [
            (position, f.name, f.dataType == StringType())
            for position, f in enumerate(fields)
        ],
        "position int, column_name string, is_text boolean",
    )
    return column_metadata.join(column_stats, "position", "left").select(
        "column_name",
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(col("is_text"), zeroifnull("blank_count")).alias("blank_count"),
        "max_length",
    )


def profile_columns(
    spark: SparkSession, source: Location, tables: Iterable[str] = tuple(STAGING_MODELS)
) -> DataFrame:
    """Profile every column of the given source tables, by default the staging models' inputs."""
    shop = Shop.open(spark, source)
    return union_all(
        profile(shop.raw(name)).select(
            lit(shop.physical_name(name)).alias("table_name"), "*"
        )
        for name in tables
    )
