"""Operations on tables that are co-bucketed by a key and can be joined without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tillroll.functions.keys import named
from tillroll.operators.frames import union_all
from tillroll.operators.skew import find_hot_keys_across, is_hot_key
from tillroll.sources.scratch import materialize


def apply_per_bucket(
    tables: Sequence[DataFrame],
    key: str,
    bucketed_fn: Callable[..., DataFrame],
    skewed_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Apply `bucketed_fn` to regular keys and the equivalent `skewed_fn` to hot keys.

    Each bucket is processed by one task, which a hot key would overload. Rows with hot or null keys
    are therefore materialized separately first, using a scan that Spark splits by size. The bucket
    tasks receive the hot values as a filter and skip those sorted rows without reading them.
    """
    hot_keys = find_hot_keys_across(tables, key)
    if not hot_keys:
        return bucketed_fn(*tables)
    key_col = named(key)
    keys_df = union_all(df.select(key_col) for df in tables)
    hot_values = [
        value
        for (value,) in keys_df.where(is_hot_key(key, hot_keys))
        .dropna()
        .distinct()
        .collect()
    ]
    regular_dfs = (
        df.where(key_col.isNotNull() & ~key_col.isin(hot_values)) for df in tables
    )
    skewed_dfs = (
        materialize(df.where(key_col.isNull() | key_col.isin(hot_values)))
        for df in tables
    )
    return bucketed_fn(*regular_dfs).unionByName(skewed_fn(*skewed_dfs))
