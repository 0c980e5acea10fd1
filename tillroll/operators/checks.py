"""Data quality checks for uniqueness, nulls, referential integrity and replica consistency."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.errors import ConstraintViolationError
from tillroll.functions.keys import any_null, named
from tillroll.operators.skew import salted_join


def find_rows_with_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows that have a null in any of the given columns."""
    return df.where(any_null(columns))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in `key_rows`. Keys with a null are ignored."""
    grouped = df.where(~any_null(key)).groupBy(*map(named, key))
    return grouped.agg(F.count("*").alias("key_rows")).where(col("key_rows") > 1)


def count_key_violations(df: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """Count the duplicate keys and the rows with a null in the key, in a single pass."""
    key_counts = df.groupBy(*map(named, key)).agg(F.count("*").alias("_rows"))
    duplicate_keys = count_if(~any_null(key) & (col("_rows") > 1))
    null_key_rows = zeroifnull(F.sum(when(any_null(key), col("_rows"))))
    return tuple(key_counts.agg(duplicate_keys, null_key_rows).first())


def count_orphans(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return one row counting the child rows whose foreign key is null or not in the parent.

    Uses a union and a single aggregation instead of a join, so hot keys and duplicate parent keys
    add no extra cost.
    """
    value = named(column).alias("value")
    value_counts = (
        child.select(value, lit(1).alias("rows"), lit(False).alias("known"))
        .unionByName(
            parent.select(value, lit(0).alias("rows"), lit(True).alias("known"))
        )
        .groupBy("value")
        .agg(F.sum("rows").alias("rows"), bool_or("known").alias("known"))
    )
    is_null = col("value").isNull()
    is_orphan = ~is_null & ~col("known")
    return value_counts.agg(
        zeroifnull(F.sum("rows")).alias("child_rows"),
        zeroifnull(F.sum(when(is_null, col("rows")))).alias("null_rows"),
        zeroifnull(F.sum(when(is_orphan, col("rows")))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_values"),
    )


def diff_rows(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between two tables, comparing all columns null-safely.

    Each distinct row appears once, with its `source_rows` and `replica_rows` counts. The result is
    empty if the tables are equal.
    """
    in_source = col("_in_source")
    return (
        source.withColumn("_in_source", lit(True))
        .unionByName(replica.withColumn("_in_source", lit(False)))
        .groupBy(*map(named, source.columns))
        .agg(
            count_if(in_source).alias("source_rows"),
            count_if(~in_source).alias("replica_rows"),
        )
        .where(col("source_rows") != col("replica_rows"))
    )


def checksum(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the sum of row hashes, both independent of row order.

    This takes one scan and no shuffle, so it is a cheap way to tell whether `diff_rows` is needed.
    """
    # The hash skips nulls, so include null flags to distinguish which column is null.
    hash_inputs = [
        expr for name in df.columns for expr in (named(name).isNull(), named(name))
    ]
    [(count, hash_sum)] = df.agg(
        F.count("*"), F.sum(xxhash64(*hash_inputs).cast("decimal(20,0)"))
    ).collect()
    return count, int(hash_sum or 0)


@dataclass(frozen=True)
class Constraints:
    """NOT NULL and UNIQUE constraints, which Parquet does not enforce."""

    not_null: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    allow_empty: bool = True

    def enforce(self, table: str, df: DataFrame) -> None:
        """Check all constraints in one pass and raise `ConstraintViolationError` if any fails."""
        null_count_exprs = [
            count_if(named(column).isNull()) for column in self.not_null
        ]
        key_counts = df.groupBy(*map(named, self.key)).agg(
            F.count("*").alias("_rows"),
            *(
                expr.alias(f"_nulls_{index}")
                for index, expr in enumerate(null_count_exprs)
            ),
        )
        is_duplicate = lit(bool(self.key)) & ~any_null(self.key) & (col("_rows") > 1)
        [(row_count, duplicate_count, *null_counts)] = key_counts.agg(
            F.sum("_rows"),
            count_if(is_duplicate),
            *(F.sum(f"_nulls_{index}") for index in range(len(null_count_exprs))),
        ).collect()

        if not row_count and not self.allow_empty:
            raise ConstraintViolationError(table, "empty", "there are no rows", df)
        if null_columns := [
            column for column, count in zip(self.not_null, null_counts) if count
        ]:
            raise ConstraintViolationError(
                table, "null_value", f"there are nulls in {', '.join(null_columns)}", df
            )
        if duplicate_count:
            detail = (
                f"{duplicate_count:,} values of ({', '.join(self.key)}) are repeated"
            )
            raise ConstraintViolationError(table, "repeated_key", detail, df)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return every row that violates a constraint, including duplicates.

        `null_columns` lists the row's NOT NULL violations in schema order. `key_rows` is the number
        of rows that share its key, or null if the key contains a null.
        """
        required = [column for column in df.columns if column in self.not_null]
        null_columns = concat_ws(",", *(when(named(c).isNull(), c) for c in required))
        if self.key:
            counted_df = salted_join(
                df, find_duplicate_keys(df, self.key), self.key, "left"
            )
            key_rows = when(~any_null(self.key), coalesce("key_rows", lit(1)))
        else:
            counted_df = df
            key_rows = lit(None).cast("long")
        return counted_df.select(
            *map(named, df.columns),
            null_columns.alias("null_columns"),
            key_rows.alias("key_rows"),
        ).where((col("null_columns") != "") | (col("key_rows") > 1))
