"""Column expressions for keys and column names."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod, xxhash64

_SAMPLE_RESOLUTION = 1_000_000


def named(column: str) -> Column:
    """Reference a column by its exact name, quoted so that it may contain dots or backticks."""
    return col("`" + column.replace("`", "``") + "`")


def any_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(
        operator.or_, (named(column).isNull() for column in columns), lit(False)
    )


def is_sampled(key: Column, fraction: float, seed: int) -> Column:
    """Sample a fraction of keys by hash, deterministically across tables and row orders."""
    hash_bucket = pmod(xxhash64(lit(seed), key.cast("long")), lit(_SAMPLE_RESOLUTION))
    return key.isNotNull() & (hash_bucket < round(fraction * _SAMPLE_RESOLUTION))
