"""Table copies for development and testing, with PII replaced by pseudonyms.

A pseudonym is the HMAC-SHA-256 of the trimmed, lower-cased value. Equal values still match across
rows, columns and tables, while a dictionary attack requires the secret. The HMAC uses only built-in
Spark functions, so masking a table takes one scan and one write.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, lower, sha2, trim, unhex, when
from pyspark.sql.types import StringType

from tillroll.concurrency import run_concurrently
from tillroll.errors import JobError, SchemaDriftError
from tillroll.functions.keys import named
from tillroll.operators.frames import lower_case_columns, create_small_df, union_all
from tillroll.sources.base import LoadResult, Source, Target

_PERSON_COLUMNS = ("first_name", "last_name", "email")
_STREET_COLUMNS = ("billing_street_address", "shipping_street_ddress")

# The shop's PII columns, by table.
PII_COLUMNS = {
    "shop_users": (*_PERSON_COLUMNS, *_STREET_COLUMNS),
    "user_updates": (*_PERSON_COLUMNS, *_STREET_COLUMNS),
    "employees": _PERSON_COLUMNS,
}

# The block size of SHA-256, and the inner and outer padding of HMAC (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)

ColumnsByTable = Mapping[str, Sequence[str]]
"""The columns to mask, keyed by table name."""


def make_pseudonymizer(
    spark: SparkSession, secret: bytes | None
) -> Callable[[Column], Column]:
    """Return a function that hashes text to 64 hex digits. Nulls stay null; blanks become empty."""
    if not secret:
        raise JobError("masking needs a secret")
    key = hashlib.sha256(secret).digest() if len(secret) > _HMAC_BLOCK_BYTES else secret
    pads = [
        bytes(byte ^ pad for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0"))
        for pad in _HMAC_PADS
    ]
    # Use scalar subqueries, since literals would leak the keys into query plans and the event log.
    inner_key, outer_key = (
        create_small_df(spark, [(pad,)], "pad binary").scalar() for pad in pads
    )

    def pseudonymize(text: Column) -> Column:
        normalized = lower(trim(text))
        digest = unhex(sha2(concat(inner_key, normalized.cast("binary")), 256))
        return when(normalized == "", "").otherwise(
            sha2(concat(outer_key, digest), 256)
        )

    return pseudonymize


def mask_tables(
    spark: SparkSession,
    source: Source,
    target: Target,
    secret: bytes | None,
    columns: ColumnsByTable = PII_COLUMNS,
) -> list[LoadResult]:
    """Copy the tables in `columns`, masking the listed columns and leaving the rest unchanged.

    Nothing is written unless a secret is given and every listed column exists and is a string. Rows
    are masked before the write, so no original value reaches the target or any staging area.
    """
    pseudonymize = make_pseudonymizer(spark, secret)

    def mask_table(name: str) -> DataFrame:
        df = source.read(name)
        pii_columns = {column.lower() for column in columns[name]}
        if missing := sorted(pii_columns - set(map(str.lower, df.columns))):
            raise SchemaDriftError(name, missing)
        fields = [field for field in df.schema if field.name.lower() in pii_columns]
        if non_string := [
            f.name for f in fields if not isinstance(f.dataType, StringType)
        ]:
            raise SchemaDriftError(name, non_string, "non-text")
        return df.withColumns(
            {field.name: pseudonymize(named(field.name)) for field in fields}
        )

    def copy_table(name: str) -> LoadResult:
        rows_loaded = target.load(name, masked_tables[name]).rows_landed
        return LoadResult(name, source.read(name).count(), rows_loaded).verified()

    masked_tables = {name: mask_table(name) for name in columns}
    return list(run_concurrently(spark, masked_tables, copy_table).values())


def masking_report(
    masked_source: Source, columns: ColumnsByTable = PII_COLUMNS
) -> DataFrame:
    """Return the stored pseudonyms per table and `row_id`, the value of the table's first column."""

    def build_table_report(name: str) -> DataFrame:
        df = lower_case_columns(masked_source.read(name))
        pseudonyms = (
            F.max(named(column)).alias(column)
            for column in map(str.lower, columns[name])
        )
        by_id = df.groupBy(lit(name).alias("table_name"), df[0].alias("row_id"))
        return by_id.agg(count("*").alias("row_count"), *pseudonyms)

    return union_all(map(build_table_report, columns))
