"""Prune a large table to the rows that a batch may affect."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit

from tillroll.functions.keys import named

# Broadcasting this many IDs takes 32 MB.
MAX_BROADCAST_IDS = 2_000_000
_NUM_BUCKETS = 1_024
_MAX_RANGES = 16


class BatchIdFilter:
    """Splits stored rows into those a batch may affect and those it definitely does not.

    `near` is a predicate made of a few ranges that cover the batch's integer IDs. It is pushed down
    to the scan, where Parquet statistics skip unrelated files, provided IDs increase over time.
    For small batches the IDs are also broadcast, which filters the remaining rows before any
    shuffle. With random IDs the results are the same; only the file skipping is lost.
    """

    def __init__(self, batch: DataFrame, key: str) -> None:
        self._key = key
        ids = batch.select(key).dropna()
        count, min_id, max_id = ids.agg(F.count("*"), F.min(key), F.max(key)).first()
        predicates = (
            [
                col(key).between(*bounds)
                for bounds in _covering_ranges(ids, min_id, max_id)
            ]
            if count
            else []
        )
        self.near: Column = reduce(operator.or_, predicates, lit(False))
        self._ids = broadcast(ids) if count <= MAX_BROADCAST_IDS else None

    def touched(self, stored_df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows whose ID is in the batch."""
        pruned_df = stored_df.where(self.near)
        return pruned_df if self._ids is None else self._matched(pruned_df, "left_semi")

    def untouched(self, stored_df: DataFrame) -> DataFrame:
        """Return exactly the stored rows that `touched` excludes."""
        if self._ids is None:
            return stored_df.where(~self.near.eqNullSafe(True))
        return self._matched(stored_df, "left_anti")

    def _matched(self, stored_df: DataFrame, how: str) -> DataFrame:
        return stored_df.join(self._ids, self._key, how).select(
            *map(named, stored_df.columns)
        )


def _covering_ranges(ids: DataFrame, min_id: int, max_id: int) -> list[tuple[int, int]]:
    """Split the ID range at its widest gaps, so a late-arriving ID adds little to the scan."""
    id_col = ids[0]
    bucket = floor(
        (id_col.cast("double") - float(min_id))
        / (float(max_id - min_id + 1) / _NUM_BUCKETS)
    )
    bounds_df = ids.groupBy(bucket).agg(F.min(id_col), F.max(id_col))
    bounds = sorted(row[1:] for row in bounds_df.collect())
    gap_indices = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    splits = [0, *sorted(gap_indices[: _MAX_RANGES - 1]), len(bounds)]
    return [
        (bounds[start][0], bounds[end - 1][1]) for start, end in zip(splits, splits[1:])
    ]
