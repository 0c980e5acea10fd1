"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from tillroll.errors import JobError
from tillroll.sources.files import child, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def runs_in_one_process(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver JVM."""
    master = spark.conf.get("spark.master")
    return master == "local" or master.startswith("local[")


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), optional only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not runs_in_one_process(spark):
        raise JobError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch directory."""
    return child(get_scratch_dir(spark), "tillroll", f"{purpose}-{uuid4().hex}")


def write_and_count(
    rows: DataFrame, write_fn: Callable[[DataFrameWriter], None]
) -> int:
    """Write `rows` using `write_fn` and return the row count observed during the write."""
    observation = Observation()
    write_fn(
        rows.observe(observation, count("*").alias("rows")).write.mode("errorifexists")
    )
    return observation.get["rows"]


def write_parquet(rows: DataFrame, folder: str, partition_by: str | None = None) -> int:
    """Write `rows` as Parquet to a new directory and return the row count."""
    return write_and_count(
        rows, lambda writer: writer.parquet(folder, partitionBy=partition_by)
    )


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the row count."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "step")
    row_count = write_parquet(rows, folder)
    return spark.read.schema(rows.schema).parquet(escape_glob(folder)), row_count


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the scratch directory and return a DataFrame backed by those files.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics for choosing broadcast joins.
    """
    return materialize_and_count(rows)[0]


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but remove this step's shuffle files as soon as the write completes.

    Spark otherwise keeps them until the driver runs garbage collection, so a chain of large steps
    would need enough disk space for all of their shuffle files at once.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
