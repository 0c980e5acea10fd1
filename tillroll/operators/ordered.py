"""Skew-tolerant window functions for groups of any size.

A window sorts each group in a single task, which does not scale to a crawler's session or a shared
account. Regular groups use a plain window, while hot groups are range-partitioned into consecutive
chunks. Each chunk gets its own window, and one aggregate per chunk carries over to its neighbours.

Partition counts are derived from row counts. Adaptive query execution uses compressed size, and
would coalesce millions of narrow rows, or all chunks of a group, into a single task to sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tillroll.operators.skew import find_hot_keys, is_hot_key_list_full, is_hot_key
from tillroll.sources.scratch import materialize

_CHUNK_COLUMN = "_chunk"
_ROWS_PER_TASK = 250_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `key` and sorted by `order` within each group, ascending with nulls first."""

    key: str
    order: tuple[str, ...]
    ordinary: DataFrame
    chunked: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: str,
        order: Sequence[str],
        collapse: Transform = DataFrame.distinct,
        hot: Sequence[int] | None = None,
    ) -> OrderedGroups:
        """Build ordered groups from `rows`, using `collapse` to merge ties on key and order.

        `collapse` must include the key in its grouping columns. Regular groups then need only one
        shuffle in total, and hot groups are deduplicated before they are shuffled. If the hot key
        list may be truncated, all groups are split into chunks.
        """
        hot = find_hot_keys(rows, key) if hot is None else hot
        if not hot:
            return cls(
                key,
                tuple(order),
                collapse(_repartition_by_key(rows, rows.count(), key)),
                None,
            )
        is_hot = lit(True) if is_hot_key_list_full(hot) else is_hot_key(key, hot)
        [(regular_count, hot_count)] = rows.agg(
            count_if(~is_hot), count_if(is_hot)
        ).collect()
        regular_df = collapse(
            _repartition_by_key(rows.where(~is_hot), regular_count, key)
        )
        chunked_df = _assign_chunks(
            collapse(rows.where(is_hot)), hot_count, [key, *order]
        )
        return cls(key, tuple(order), regular_df, chunked_df)

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.chunked is None:
            return self.ordinary
        return self.ordinary.unionByName(self.chunked.drop(_CHUNK_COLUMN))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows by `condition`. Later window operations only see the remaining rows."""
        return self._both(lambda rows: rows.where(condition))

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        """Add a column computed from the current row only."""
        return self._both(lambda rows: rows.withColumn(name, value))

    def with_previous(self, name: str, value: Column) -> OrderedGroups:
        """Add the last non-null `value` from the preceding rows of the group."""
        chunk_aggregate = max_by(value, self._position_if_given(value))
        return self._scan(name, value, _nearest, chunk_aggregate, coalesce, asc)

    def with_next(self, name: str, value: Column) -> OrderedGroups:
        """Add the first non-null `value` from the following rows of the group."""
        chunk_aggregate = min_by(value, self._position_if_given(value))
        return self._scan(name, value, _nearest, chunk_aggregate, coalesce, desc)

    def with_sum_before(self, name: str, value: Column) -> OrderedGroups:
        """Add the running sum of `value` over the group's preceding rows, or 0 if there are none."""
        summed = self._scan(name, value, F.sum, F.sum(value), _null_safe_add, asc)
        return summed.with_column(name, zeroifnull(name))

    def _both(self, transform: Transform) -> OrderedGroups:
        chunked_df = None if self.chunked is None else transform(self.chunked)
        return replace(self, ordinary=transform(self.ordinary), chunked=chunked_df)

    def _position_if_given(self, value: Column) -> Column:
        return when(value.isNotNull(), struct(*self.order))

    def _scan(
        self,
        name: str,
        value: Column,
        window_func: Callable[[Column], Column],
        chunk_aggregate: Column,
        combine: Callable[[Column, Column], Column],
        direction: Callable[[str], Column],
    ) -> OrderedGroups:
        """Aggregate `value` over the rows preceding each row in the given sort direction."""

        def build_preceding_window(
            partition_columns: Sequence[str], order: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_columns).orderBy(
                *map(direction, order)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        regular_df = self.ordinary.withColumn(
            name,
            window_func(value).over(build_preceding_window([self.key], self.order)),
        )
        if self.chunked is None:
            return replace(self, ordinary=regular_df)

        carryover_df = (
            self.chunked.groupBy(self.key, _CHUNK_COLUMN)
            .agg(chunk_aggregate.alias("_own"))
            .select(
                struct(self.key, _CHUNK_COLUMN).alias("_place"),
                window_func(col("_own"))
                .over(build_preceding_window([self.key], [_CHUNK_COLUMN]))
                .alias("_carried"),
            )
            .where(col("_carried").isNotNull())
        )
        # Only a chunk's first group can start in an earlier chunk, so at most one row per chunk is broadcast.
        within_chunk = window_func(value).over(
            build_preceding_window([self.key, _CHUNK_COLUMN], self.order)
        )
        chunked_df = (
            self.chunked.withColumn("_place", struct(self.key, _CHUNK_COLUMN))
            .join(broadcast(materialize(carryover_df)), "_place", "left")
            .withColumn(name, combine(within_chunk, col("_carried")))
            .drop("_place", "_carried")
        )
        return replace(self, ordinary=regular_df, chunked=chunked_df)


def _choose_num_partitions(rows: DataFrame, count: int) -> int | None:
    """Return the number of partitions for `count` rows, or None if they fit in a single task."""
    if count <= _ROWS_PER_TASK:
        return None
    return max(
        math.ceil(count / _ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _repartition_by_key(rows: DataFrame, count: int, key: str) -> DataFrame:
    num_partitions = _choose_num_partitions(rows, count)
    return (
        rows.repartition(num_partitions, key)
        if num_partitions
        else rows.repartition(key)
    )


def _assign_chunks(rows: DataFrame, count: int, order: Sequence[str]) -> DataFrame:
    """Range-partition up to `count` rows into consecutive chunks, one per task for large inputs."""
    num_partitions = _choose_num_partitions(rows, count)
    partitioned_df = (
        rows.repartitionByRange(num_partitions, *order)
        if num_partitions
        else rows.repartitionByRange(*order)
    )
    # Range boundaries are sampled, so materialize the chunks to keep their assignment stable.
    chunked_df = materialize(
        partitioned_df.withColumn(_CHUNK_COLUMN, spark_partition_id())
    )
    return (
        chunked_df.repartitionById(num_partitions, _CHUNK_COLUMN)
        if num_partitions
        else chunked_df
    )


def _nearest(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _null_safe_add(first: Column, second: Column) -> Column:
    return zeroifnull(first) + zeroifnull(second)
