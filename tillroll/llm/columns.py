"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, crc32, lit, make_valid_utf8, xxhash64

from tillroll.functions.keys import named


def sanitize_text(text: Column | str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    column = named(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def is_in_fold(doc_id: Column, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ID string modulo `num_folds` is `fold`. False for nulls."""
    checksum = crc32(doc_id.cast("string").cast("binary"))
    return coalesce(checksum % num_folds == fold, lit(False))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def content_hash(df: DataFrame) -> Column:
    """Hash all columns of a row, for use as a deterministic tie-breaker."""
    # Spark cannot hash maps, so columns that contain them are cast to strings first.
    columns = (
        named(name).cast("string") if "map<" in dtype else named(name)
        for name, dtype in df.dtypes
    )
    return xxhash64(*columns)
