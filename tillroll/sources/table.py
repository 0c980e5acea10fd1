"""Parquet tables with atomic commits.

Spark's overwrite deletes the old files before it writes the new ones, so a failure leaves readers
with no data. Here every write goes to a new directory and is then committed by adding a small
manifest file that lists the directories in the new table version:

    orders/_versions/0000000002.json
    orders/write=5be0.../month=2024-01-01/part-....parquet

Readers use the latest manifest and never see files from failed or rejected writes. Files are never
modified or deleted; `unused_paths` lists what a retention job may remove. A table supports only one
writer at a time.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Container, Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.errors import MissingTableError, TableError, TableWriteError
from tillroll.functions.keys import named
from tillroll.operators.frames import create_small_df
from tillroll.sources.base import AuditHook, LoadResult, conform_to_schema
from tillroll.sources.files import HadoopFileSystem, child, escape_glob
from tillroll.sources.scratch import write_parquet

NO_BATCH = -1
MOST_SMALL_FOLDERS = 16
_SMALL_FOLDER_BYTES = 128 * 2**20
_VERSIONS_DIR = "_versions"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Part(NamedTuple):
    folder: str
    partition: str | None
    batch: int
    size: int


@dataclass(frozen=True)
class _Manifest:
    number: int
    schema: StructType
    partition_by: str | None
    parts: tuple[_Part, ...] = ()
    batch: int = NO_BATCH
    rows_written: int = 0


class Table:
    """A versioned Parquet table, optionally partitioned by a date, integer or string column.

    Writes may pass an increasing `batch` ID to make them idempotent: a batch that is already
    committed is skipped, so replaying it after a restart creates no duplicates. Each write
    returns its verified `LoadResult`, or None if it was skipped.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._files = HadoopFileSystem(spark, path)
        self._versions = child(path, _VERSIONS_DIR)
        self._known: _Manifest | None = None
        self.path = path
        self.name = path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        return self._newest() is not None

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or `NO_BATCH`."""
        return self._current().batch if self.exists() else NO_BATCH

    def rows_written(self) -> int:
        """Return the row count of the last write."""
        return self._current().rows_written

    def partitions(self, batches: Container[int] | None = None) -> set[str | None]:
        """Return the partition values as strings, optionally only for the given batches."""
        parts = self._current().parts
        return {
            part.partition for part in parts if batches is None or part.batch in batches
        }

    def size(self, partition: str) -> int:
        """Return the size of a partition in bytes."""
        return sum(
            part.size for part in self._current().parts if part.partition == partition
        )

    def read(
        self,
        partitions: Iterable[object] | None = None,
        batches: Container[int] | None = None,
    ) -> DataFrame:
        """Read the committed rows, optionally filtered by partition and batch."""
        manifest = self._current()
        partition_filter = (
            None if partitions is None else _stringify_partition_values(partitions)
        )
        parts = [
            part
            for part in manifest.parts
            if (partition_filter is None or part.partition in partition_filter)
            and (batches is None or part.batch in batches)
        ]
        return self._scan(manifest.schema, parts)

    def create(
        self, schema: StructType | str, partition_by: str | None = None
    ) -> Table:
        """Create the table if it does not exist."""
        if not self.exists():
            schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
            self._publish(_Manifest(1, schema, partition_by))
        return self

    def replace(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        audit: AuditHook | None = None,
        batch: int | None = None,
    ) -> LoadResult | None:
        """Create the table, or replace its data, schema and partitioning."""
        manifest = self._current() if self.exists() else _Manifest(0, rows.schema, None)
        base_manifest = replace(
            manifest, schema=rows.schema, partition_by=partition_by, parts=()
        )
        return self._write(rows, base_manifest, audit, batch)

    def refresh(
        self,
        rows: DataFrame,
        partitions: Iterable[object] | None = None,
        *,
        audit: AuditHook | None = None,
        batch: int | None = None,
        gather: bool = True,
    ) -> LoadResult | None:
        """Drop the existing rows of the given partitions (all by default) and append `rows`.

        The schema, the partitioning and the files of other partitions are unchanged. Disabling
        `gather` skips the rebalance shuffle, which suits tables with so few partitions that every
        task can write a file to each.
        """
        manifest = self._current()
        to_drop = (
            None if partitions is None else _stringify_partition_values(partitions)
        )
        retained_parts = (
            ()
            if to_drop is None
            else tuple(p for p in manifest.parts if p.partition not in to_drop)
        )
        conformed_df = conform_to_schema(self.name, rows, manifest.schema)
        return self._write(
            conformed_df, replace(manifest, parts=retained_parts), audit, batch, gather
        )

    def append(self, rows: DataFrame, *, batch: int | None = None) -> LoadResult | None:
        """Append rows to the table."""
        return self.refresh(rows, partitions=(), batch=batch)

    def compact(self) -> None:
        """Compact small directories from earlier batches in partitions that have too many of them.

        Large directories are skipped, so the cost does not grow with the table. The latest batch
        is also excluded, and the compacted rows are assigned the preceding batch ID.
        """
        manifest = self._current()
        small_parts = [
            p
            for p in manifest.parts
            if p.batch < manifest.batch and p.size < _SMALL_FOLDER_BYTES
        ]
        part_counts = Counter(part.partition for part in small_parts)
        to_compact = {
            part
            for part in small_parts
            if part_counts[part.partition] > MOST_SMALL_FOLDERS
        }
        if to_compact:
            rows = _rebalance_partitions(
                self._scan(manifest.schema, to_compact), manifest.partition_by
            )
            parts, _ = self._new_parts(rows, manifest, manifest.batch - 1)
            retained_parts = tuple(
                part for part in manifest.parts if part not in to_compact
            )
            self._publish(
                replace(
                    manifest, number=manifest.number + 1, parts=retained_parts + parts
                )
            )

    def unused_paths(self) -> list[str]:
        """List unreferenced paths: old manifests and superseded, rejected or failed writes.

        They can be deleted in this order once no write is in progress and readers of older
        versions have finished.
        """
        used = {part.folder for part in self._current().parts}
        unused = [
            child(_VERSIONS_DIR, name)
            for name in self._files.names(self._versions)[:-1]
        ]
        for write_dir in self._files.names(self.path):
            if write_dir in used:
                continue
            subpaths = {
                child(write_dir, name)
                for name in self._files.names(child(self.path, write_dir))
            }
            unused += sorted(subpaths - used) if subpaths & used else [write_dir]
        return [child(self.path, name) for name in unused]

    def _write(
        self,
        rows: DataFrame,
        base_manifest: _Manifest,
        audit: AuditHook | None,
        batch: int | None,
        gather: bool = True,
    ) -> LoadResult | None:
        """Write `rows`, audit the written files, and commit them on top of `base_manifest`."""
        if batch is not None and batch <= base_manifest.batch:
            return None
        batch = base_manifest.batch if batch is None else batch
        if base_manifest.partition_by and gather:
            rows = _rebalance_partitions(rows, base_manifest.partition_by)
        parts, load_result = self._new_parts(rows, base_manifest, batch)
        if audit:
            audit(self.name, self._scan(base_manifest.schema, parts))
        new_manifest = replace(
            base_manifest,
            number=base_manifest.number + 1,
            parts=base_manifest.parts + parts,
            batch=batch,
        )
        self._publish(replace(new_manifest, rows_written=load_result.rows_sent))
        return load_result

    def _new_parts(
        self, rows: DataFrame, manifest: _Manifest, batch: int
    ) -> tuple[tuple[_Part, ...], LoadResult]:
        """Write `rows` to a new, uncommitted directory and verify the written row count."""
        folder = f"write={uuid4().hex}"
        try:
            row_count = write_parquet(
                rows, child(self.path, folder), manifest.partition_by
            )
        except (PySparkException, Py4JJavaError) as error:
            raise TableWriteError(self.name, error) from error

        partition_dirs = (
            self._partition_folders(folder) if manifest.partition_by else {folder: None}
        )
        parts = tuple(
            _Part(name, partition, batch, self._files.size(child(self.path, name)))
            for name, partition in partition_dirs.items()
        )
        return (
            parts,
            LoadResult(
                self.name, row_count, self._scan(manifest.schema, parts).count()
            ).verified(),
        )

    def _partition_folders(self, folder: str) -> dict[str, str | None]:
        """Map each subdirectory of a write to its partition value."""
        names = self._files.names(child(self.path, folder))
        values = (unquote(name.partition("=")[2]) for name in names)
        return {
            child(folder, name): None if value == _NULL_PARTITION else value
            for name, value in zip(names, values)
        }

    def _scan(self, schema: StructType, parts: Iterable[_Part]) -> DataFrame:
        paths = [escape_glob(child(self.path, part.folder)) for part in parts]
        if not paths:
            return create_small_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*map(named, schema.names))

    def _current(self) -> _Manifest:
        if (manifest := self._newest()) is None:
            raise MissingTableError(self.name, self.path)
        return manifest

    def _newest(self) -> _Manifest | None:
        """Return the latest manifest, or None if the table does not exist.

        The manifest directory is listed once. Later calls only probe for the next version number.
        """

        def get_manifest_path(number: int) -> str:
            return child(self._versions, _manifest_file_name(number))

        if self._known and self._files.exists(get_manifest_path(self._known.number)):
            number = self._known.number
        elif names := self._files.names(self._versions):
            number = int(names[-1].partition(".")[0])
        else:
            return None
        while self._files.exists(get_manifest_path(number + 1)):
            number += 1
        if not self._known or self._known.number != number:
            fields = json.loads(self._files.read_text(get_manifest_path(number)))
            fields["schema"] = StructType.fromJson(fields["schema"])
            fields["parts"] = tuple(_Part(*part) for part in fields["parts"])
            self._known = _Manifest(**fields)
        return self._known

    def _publish(self, manifest: _Manifest) -> None:
        manifest_json = json.dumps(
            {**vars(manifest), "schema": manifest.schema.jsonValue()}
        )
        try:
            self._files.write_new_text(
                self._versions, _manifest_file_name(manifest.number), manifest_json
            )
        except FileExistsError as error:
            raise TableError(
                self.name, "another writer has changed the table meanwhile"
            ) from error
        self._known = manifest


def _manifest_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _rebalance_partitions(rows: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance to write few files per partition, splitting partitions too large for one task."""
    return (
        rows.hint("rebalance", partition_by) if partition_by else rows.hint("rebalance")
    )


def _stringify_partition_values(partitions: Iterable[object]) -> set[str | None]:
    return {None if value is None else str(value) for value in partitions}
