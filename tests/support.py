"""Helpers for building small test datasets and comparing results against reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

import tillroll

SQL_DEFINITIONS = {
    path.stem: path
    for path in sorted(Path(tillroll.__file__).parent.glob("*/sql/*.sql"))
    if not path.name.endswith(".spark.sql")
}

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(12, 2)
ACCOUNT_TEXT_COLUMNS = (
    "first_name",
    "last_name",
    "email",
    "billing_street_address",
    "billing_city",
    "billing_state",
    "billing_postal_code",
    "billing_country",
    "shipping_street_ddress",
    "shipping_city",
    "shipping_state",
    "shipping_postal_code",
    "shipping_country",
)
_ACCOUNT_SCHEMA = {
    "user_id": ID,
    **dict.fromkeys(ACCOUNT_TEXT_COLUMNS, TEXT),
    "created_at": TIME,
}
SOURCE_SCHEMAS = {
    "shop_orders": {
        "order_id": ID,
        "created_at": TIME,
        "website_session_id": ID,
        "user_id": ID,
        "primary_product_id": ID,
        "items_purchased": INT,
        "price_usd": MONEY,
        "cogs_usd": MONEY,
    },
    "order_items": {
        "order_item_id": ID,
        "created_at": TIME,
        "order_id": ID,
        "product_id": ID,
        "is_primary_item": INT,
        "price_usd": MONEY,
        "cogs_usd": MONEY,
    },
    "products": {
        "product_id": ID,
        "created_at": TIME,
        "product_name": TEXT,
        "description": TEXT,
    },
    "shop_users": _ACCOUNT_SCHEMA,
    "website_sessions": {
        "website_session_id": ID,
        "created_at": TIME,
        "user_id": ID,
        "is_repeat_session": INT,
        "utm_source": TEXT,
        "utm_campaign": TEXT,
        "device_type": TEXT,
        "http_referer": TEXT,
    },
    "website_pageviews": {
        "website_pageview_id": ID,
        "created_at": TIME,
        "website_session_id": ID,
        "pageview_url": TEXT,
    },
    "order_item_refunds": {
        "order_item_refund_id": ID,
        "created_at": TIME,
        "order_item_id": ID,
        "order_id": ID,
        "refund_amount_usd": MONEY,
    },
    "employees": {"employee_id": ID, "department": TEXT, "hire_date": pa.date32()},
    "wholesale_orders": {
        "order_id": ID,
        "customer_id": ID,
        "order_date": TEXT,
        "status": TEXT,
    },
    "wholesale_order_items": {
        "order_item_id": ID,
        "order_id": ID,
        "product_id": ID,
        "quantity": INT,
        "price_usd": MONEY,
    },
    "user_updates": {
        "update_id": ID,
        "updated_at": TIME,
        "is_deleted": INT,
        **_ACCOUNT_SCHEMA,
    },
}

Rows = Sequence[Mapping[str, object]]


def make_records(columns: str, *rows: Sequence[object]) -> list[dict[str, object]]:
    """Build a list of dicts from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def build_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build a source table. Missing columns are null; timestamps and decimals may be strings."""
    parsers = {TIME: datetime.fromisoformat, MONEY: Decimal}

    def parse_value(value: object, dtype: pa.DataType) -> object:
        return (
            parsers[dtype](value)
            if dtype in parsers and isinstance(value, str)
            else value
        )

    columns = SOURCE_SCHEMAS[table_name].items()
    return pa.table(
        {
            c: pa.array([parse_value(row.get(c), dtype) for row in rows], dtype)
            for c, dtype in columns
        }
    )


def write_shop(folder: Path, **tables: Rows) -> Path:
    """Write all source tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def query_with_duckdb(folder: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `folder` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            path = folder / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result_df: DataFrame, folder: Path, sql: str) -> None:
    columns, rows = query_with_duckdb(folder, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df.collect(), rows)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def sort_key(row: tuple) -> tuple:
        return tuple(
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        )

    def is_close(a: object, b: object) -> bool:
        return a == b or (
            isinstance(a, float) and b is not None and math.isclose(a, b, abs_tol=1e-9)
        )

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def with_failing_task(df: DataFrame) -> DataFrame:
    """Return `df` with an extra partition whose task fails, for fault injection in tests."""
    error_expr = raise_error("made-up fault")
    columns = (error_expr.cast(field.dataType).alias(field.name) for field in df.schema)
    return df.union(df.sparkSession.range(1, numPartitions=1).select(*columns))


def area_under_roc(scores: Sequence[float], labels: Sequence[bool]) -> float:
    """Return ROC AUC: the probability that a positive outscores a negative (ties count half)."""
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.asarray(labels, dtype=bool)
    num_pos = is_positive.sum()
    num_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
