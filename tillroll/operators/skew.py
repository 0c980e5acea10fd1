"""Skew-tolerant joins and aggregations for data in which one key holds a large share of the rows.

In a plain join, all rows of a guest account, a crawler or a best seller go to a single task. These
functions detect such hot keys from a sample, then either pre-aggregate their rows before the
shuffle or salt them across all tasks. All other keys use the cheaper standard plan. Sampling only
affects where rows are processed, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillroll.concurrency import run_concurrently
from tillroll.functions.keys import any_null, named
from tillroll.operators.frames import union_all

HOT_KEY_ROWS_SETTING = "spark.tillroll.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
_MOST_HOT_KEYS = 1_000
_SAMPLED_ROWS_PER_HOT_KEY = 200
_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_FIELD = 16
_SALT_COLUMN = "_salt"

Key = str | Sequence[str]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """The number of rows from which on a key is hot: the setting `spark.tillroll.hotKeyRows`."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(rows: DataFrame, key: Key, min_rows: int | None = None) -> list[int]:
    """Return the hashes of the keys, including null, that have roughly `min_rows` rows or more.

    `min_rows` can only lower the threshold from `get_hot_key_threshold`. The list is capped at the
    1,000 most frequent keys, so any unlisted key holds less than 0.1% of the rows.
    """
    threshold = get_hot_key_threshold(rows.sparkSession)
    min_rows = min(min_rows or threshold, threshold)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample_df = rows.select(*map(named, _names(key))).sample(fraction, seed=0)
    top_k = call_function("approx_top_k", _key_hash(key), lit(_MOST_HOT_KEYS))
    [(key_counts,)] = sample_df.agg(top_k).collect()
    return sorted(
        key_hash for key_hash, count in key_counts if count >= min_rows * fraction
    )


def find_hot_keys_across(tables: Sequence[DataFrame], key: Key) -> list[int]:
    """Find the hot keys in the union of several tables in a single pass."""
    return find_hot_keys(
        union_all(df.select(*map(named, _names(key))) for df in tables), key
    )


def is_hot_key_list_full(hot: Sequence[int]) -> bool:
    """Return whether `find_hot_keys` reached its limit, meaning unlisted keys may also be hot."""
    return len(hot) >= _MOST_HOT_KEYS


def is_hot_key(key: Key, hot: Sequence[int]) -> Column:
    """Return a non-null predicate for whether a row's key is in the `find_hot_keys` result."""
    return _key_hash(key).isin(list(hot))


def apply_per_key(
    tables: Sequence[DataFrame],
    key: str,
    work: Callable[..., DataFrame],
    hot_work: Callable[..., DataFrame] | None = None,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Run `work(*tables)` with one shuffle per table. Every step must group or join by `key`.

    By default, Spark reshuffles for each step that groups by other columns in addition to the key.
    Here regular keys are repartitioned once by the key alone, and all steps reuse that partitioning.
    Hot keys would overload a single task, so they skip the repartition and run through `work`, or
    `hot_work` if given, where partial aggregation reduces them before each shuffle. If the hot key
    list may be truncated, all keys are treated as hot.
    """
    tables = _align_key_types(tables, [key])
    hot = find_hot_keys_across(tables, key) if hot is None else hot
    if not hot:
        return work(*(df.repartition(key) for df in tables))
    if is_hot_key_list_full(hot):
        return (hot_work or work)(*tables)
    is_hot = is_hot_key(key, hot)
    regular_df = work(*(df.where(~is_hot).repartition(key) for df in tables))
    return regular_df.unionByName(
        (hot_work or work)(*(df.where(is_hot) for df in tables))
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: str = "inner",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join potentially skewed `rows` to a `lookup_df` that has few rows per join key.

    Rows with a hot key are salted across all tasks, and that key's lookup rows are replicated for
    each salt value. If `rows` is expensive to compute, pass the `hot` keys of its upstream table to
    avoid recomputing it for hot key detection.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of the kind {how!r}")
    on = _names(on)
    rows, lookup_df = _align_key_types([rows, lookup_df], on)
    hot = find_hot_keys(rows, on) if hot is None else hot
    if not hot:
        return rows.join(lookup_df, on, how)

    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The salt must not depend on row order, or a retried task could assign different salts.
    # Hashing the input partition ID spreads out identical rows from different partitions.
    row_hash = xxhash64(spark_partition_id(), *map(named, rows.columns))
    is_hot = is_hot_key(on, hot)
    salted_df = rows.withColumn(
        _SALT_COLUMN,
        when(is_hot, pmod(row_hash, lit(num_salts))).otherwise(0).cast("int"),
    )
    salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return salted_df.join(
        lookup_df.withColumn(_SALT_COLUMN, explode(salts)), [*on, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Key,
    how: str = "inner",
    broadcast_bytes: int = _BROADCAST_BYTES,
) -> DataFrame:
    """Join to a lookup table that is usually small, such as the product catalog.

    Its size is computed from the data instead of file statistics. If it fits in `broadcast_bytes`,
    it is broadcast to avoid shuffling `rows`. Otherwise this falls back to a salted join.
    """
    row_bytes = sum(
        _estimate_bytes(named(field.name), field.dataType) for field in lookup_df.schema
    )
    [(total_bytes,)] = lookup_df.agg(zeroifnull(F.sum(row_bytes))).collect()
    if total_bytes <= broadcast_bytes:
        return rows.join(broadcast(lookup_df), _names(on), how)
    return salted_join(rows, lookup_df, on, how)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Key,
    how: str = "inner",
    min_rows: int | None = None,
) -> DataFrame:
    """Perform an inner or left join where either or both sides may be skewed on the join key.

    Keys duplicated on both sides cause fan-out. Use `min_rows` to lower the hot key threshold then.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a many-to-many join cannot be of the kind {how!r}")
    on = _names(on)
    left, right = _align_key_types([left, right.where(~any_null(on))], on)
    sides = {"left": left, "right": right}
    hot_by_side = run_concurrently(
        left.sparkSession, sides, lambda side: find_hot_keys(sides[side], on, min_rows)
    )
    hot_left = hot_by_side["left"]
    hot_right = hot_by_side["right"]
    if not hot_right:
        return salted_join(left, right, on, how, hot_left)

    # A key that is hot on the right always has a match, so an inner join with swapped sides is safe.
    is_hot_right = is_hot_key(on, hot_right)
    regular_df = salted_join(
        left.where(~is_hot_right), right.where(~is_hot_right), on, how, hot_left
    )
    swapped_df = salted_join(
        right.where(is_hot_right), left.where(is_hot_right), on, "inner", hot_right
    )
    return regular_df.unionByName(swapped_df)


def _names(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _key_hash(key: Key) -> Column:
    return xxhash64(*map(named, _names(key)))


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value in bytes."""
    is_variable_length = isinstance(
        kind, StringType | BinaryType | ArrayType | MapType | StructType
    )
    content_bytes = (
        zeroifnull(octet_length(value.cast("string"))) if is_variable_length else lit(0)
    )
    return _BYTES_PER_FIELD + content_bytes


def _align_key_types(
    tables: Sequence[DataFrame], on: Sequence[str]
) -> Sequence[DataFrame]:
    """Cast join keys to common types, since equal values of different types hash differently."""
    key_dfs = [df.select(*map(named, on)) for df in tables]
    if all(key_df.dtypes == key_dfs[0].dtypes for key_df in key_dfs):
        return tables
    casts = {
        name: named(name).cast(field.dataType)
        for name, field in zip(on, union_all(key_dfs).schema)
    }
    return [df.withColumns(casts) for df in tables]
