"""Helpers for reading file streams and processing them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.errors import JobError
from tillroll.operators.frames import create_small_df, union_all
from tillroll.shop import SCHEMAS, Shop
from tillroll.sources.files import child
from tillroll.sources.folder import ParquetFolder
from tillroll.sources.layer import Layer, Store
from tillroll.sources.scratch import materialize, runs_in_one_process

Batch = Mapping[str, DataFrame]
"""A micro-batch's new rows for each input stream, keyed by logical name."""

# Keep state on executor disks, checkpoint only each batch's changelog, and use one state store per
# join partition instead of four. Row count tracking is off because it costs a read per write.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Pace:
    """Micro-batch size limits and trigger interval for a streaming job.

    Without `every`, the job processes all available data and stops. With an interval such as
    '1 minute' it keeps running. `files_per_batch`, if set, overrides `bytes_per_batch`.
    """

    bytes_per_batch: int = 256 * 2**30
    files_per_batch: int | None = None
    every: str | None = None

    def source_options(self) -> dict[str, int]:
        if self.files_per_batch:
            return {"maxFilesPerTrigger": self.files_per_batch}
        return {"maxBytesPerTrigger": self.bytes_per_batch}

    def trigger(self) -> dict[str, object]:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


def get_job_layer(store: Store, job_name: str) -> Layer:
    """Return the layer holding a job's tables and checkpoint, which are only valid together."""
    return store.layer(child("streams", job_name))


def create_empty_df(shop: Shop, table_name: str) -> DataFrame:
    """Create an empty DataFrame with a table's schema, to define outputs before data arrives."""
    return create_small_df(shop.spark, [], SCHEMAS[table_name])


def get_checkpoint_dir(layer: Layer) -> str:
    """Return the checkpoint directory, where Spark tracks the files a job has processed."""
    return child(layer.path, "_progress")


def read_stream(shop: Shop, table_name: str, trigger_config: Pace) -> DataFrame:
    """Read a table's incoming files as a stream, using its declared schema."""
    if not isinstance(shop.source, ParquetFolder):
        raise JobError(
            f"only a folder of Parquet files can be read as a stream, not {shop.source}"
        )
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return shop.source.stream(
        shop.physical_name(table_name), schema, **trigger_config.source_options()
    )


def run_stream(
    shop: Shop,
    table_names: Sequence[str],
    layer: Layer,
    process_batch: Callable[[int, Batch], None],
    trigger_config: Pace,
) -> None:
    """Stream `table_names` and call `process_batch` with the ID and rows of each micro-batch.

    The checkpoint is stored in `layer`. After a restart, the unfinished batch is replayed with the
    same ID and files. All tables share one query, so `process_batch` receives them in sync. Small
    files in the layer's tables are compacted between batches.
    """
    streams = {name: read_stream(shop, name, trigger_config) for name in table_names}
    _await_termination(
        _build_stream_writer(
            streams, layer, process_batch, trigger_config, prepare=lambda df: df
        ).start()
    )


def run_stateful_stream(
    streams: Mapping[str, DataFrame],
    layer: Layer,
    process_batch: Callable[[int, Batch], None],
    trigger_config: Pace,
    output_mode: str = "append",
) -> None:
    """Like `run_stream`, but for stateful `streams` that join, deduplicate or aggregate.

    The state partition count is fixed on the first run to the session's shuffle partitions, or to
    one per core in local mode if that is unset. Each batch is materialized before `process_batch`
    receives it, since every additional action would rerun the stateful operators.
    """
    spark = next(iter(streams.values())).sparkSession
    settings = dict(_STATE_STORE_SETTINGS)
    if (
        runs_in_one_process(spark)
        and spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        settings[_SHUFFLE_PARTITIONS_SETTING] = str(
            spark.sparkContext.defaultParallelism
        )
    writer = _build_stream_writer(
        streams, layer, process_batch, trigger_config, prepare=materialize
    ).outputMode(output_mode)
    with _override_settings(spark, settings):
        query = writer.start()
    _await_termination(query)


@contextmanager
def _override_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query keeps the settings it was started with."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _build_stream_writer(
    streams: Mapping[str, DataFrame],
    layer: Layer,
    process_batch: Callable[[int, Batch], None],
    trigger_config: Pace,
    prepare: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = prepare(batch_df)
        batch = {
            name: batch_df.where(col("table") == name).select(f"{name}.*")
            for name in streams
        }
        process_batch(batch_id, batch)
        for name in layer.tables():
            layer.table(name).compact()

    tagged_df = union_all(
        df.select(lit(name).alias("table"), struct(*df.columns).alias(name))
        for name, df in streams.items()
    )
    return (
        tagged_df.writeStream.foreachBatch(process_and_compact)
        .option("checkpointLocation", get_checkpoint_dir(layer))
        .trigger(**trigger_config.trigger())
    )


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
