"""Salted joins for skewed streams whose hot keys are not known in advance.

Rows with the same join key are spread across salt values, each of which needs the matching lookup
rows. Replicating those to every salt value would multiply the state size, so they are replicated
only to the salts a key has used. A typical key uses one salt, and a hot key uses more as it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod

SALT_COLUMN = "lane"

# Number of consecutive rows in a file that share a salt value.
_ROWS_PER_SALT_BLOCK = 256


def add_salt(df: DataFrame, num_salts: int) -> DataFrame:
    """Add a salt column based on file path and row position, which spreads even identical rows.

    Derive all other uses of the stream from the result, or Spark reads the directory as two sources.
    """
    file_position = col("_metadata.file_path"), floor(
        col("_metadata.row_index") / _ROWS_PER_SALT_BLOCK
    )
    return df.withColumn(SALT_COLUMN, pmod(F.hash(*file_position), lit(num_salts)))


def join_in_lanes(
    salted_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Inner join a stream salted by `add_salt` with a stream that has few rows per key."""
    # Without new aliases this is a self-join, whose sides would choose their batches independently.
    used_salts = salted_df.select(
        *(col(name).alias(name) for name in (join_key, SALT_COLUMN))
    )
    return salted_df.join(
        used_salts.dropna().dropDuplicates().join(lookup_df, join_key),
        [join_key, SALT_COLUMN],
    ).drop(SALT_COLUMN)
