"""Spark catalog databases, such as a Hive metastore, for consumers that query with plain SQL.

Spark's overwrite mode drops a table before writing the new rows. To avoid that, each load is staged
in its own directory, validated there, and only then published under the target table name:

- If the schema and layout are unchanged, the table location is updated in a single operation.
- Otherwise, or if the table is partitioned, the old table is renamed to a backup name and the
  staging table takes its place. The target table does not exist between the two renames; the next
  load completes a swap that was interrupted there.
- A partition overwrite only updates the affected partition locations, one operation per partition.

In every case the target is a regular table, regardless of who created it, and no files are deleted.
A session that has already read the table sees the change after `REFRESH TABLE`. The session catalog
stores names in lowercase.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit, nullif, raise_error, when
from pyspark.sql.types import StructField, StructType

from tillroll.concurrency import run_concurrently
from tillroll.errors import TableError, TableWriteError, failing_as
from tillroll.functions.keys import named
from tillroll.operators.frames import create_small_df
from tillroll.sources.base import (
    AuditHook,
    LoadResult,
    TableReader,
    conform_to_schema,
    is_load_committed,
    resolve_name,
)
from tillroll.sources.files import HadoopFileSystem, child
from tillroll.sources.scratch import write_and_count

LOAD_NUMBER_PROPERTY = "tillroll.load_number"
ROWS_PROPERTY = "tillroll.rows"

_TEMP_TABLE_PATTERN = re.compile(r".+__(new|old)_[0-9a-f]{32}")
_LOAD_FOLDER_PATTERN = re.compile(r".+__[0-9a-f]{32}")

# Spark's placeholder for null partition values, and its metadata key for CHAR and VARCHAR types.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and bucketing, both of which are optional.
    Partition columns come last in the table schema.
    """

    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0

    def fits(self, df: DataFrame) -> bool:
        return {*self.partition_by, *self.bucket_by} <= set(map(str.lower, df.columns))

    def guarded(self, df: DataFrame) -> DataFrame:
        """Reject empty strings in partition columns, since they would be read back as null."""
        string_columns = (name for name, dtype in df.dtypes if dtype == "string")
        for name in [
            name for name in string_columns if name.lower() in self.partition_by
        ]:
            error = raise_error(f"the partition column {name} cannot hold empty text")
            df = df.withColumn(
                name, when(named(name) == "", error).otherwise(named(name))
            )
        return df

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance to one file per bucket or partition, splitting any too large for one task."""
        if self.bucket_by:
            return df.hint("rebalance", self.buckets, *map(named, self.bucket_by))
        return (
            df.hint("rebalance", *map(named, self.partition_by))
            if self.partition_by
            else df
        )

    def declared(self, writer: DataFrameWriter) -> DataFrameWriter:
        if self.bucket_by:
            writer = writer.bucketBy(self.buckets, *self.bucket_by).sortBy(
                *self.bucket_by
            )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer


@dataclass(frozen=True)
class TableDefinition:
    """Catalog metadata for a table or view. `kind` is 'table' or 'view'."""

    kind: str
    columns: list[tuple[str, str]]
    table_format: str | None
    layout: Layout
    location: str | None
    properties: dict[str, str]
    comments: dict[str, str]
    sorted_by: tuple[str, ...]
    read_options: dict[str, str]


class CatalogDatabase:
    """A catalog database, created on first write if it does not exist.

    `layouts` maps table names to layouts. Other tables keep their existing layout as long as its
    partition and bucket columns are present. With a `load_number`, `load` skips tables already
    committed by that load, as `Layer` does.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        table_format: str = "parquet",
        layouts: Mapping[str, Layout] | None = None,
        load_number: int | None = None,
    ) -> None:
        self.spark = spark
        self.table_format = table_format
        self.name = name
        self.layouts = {
            table.lower(): layout for table, layout in (layouts or {}).items()
        }
        self.load_number = load_number

    def __str__(self) -> str:
        return f"the catalog database {self.name}"

    def table(self, name: str) -> CatalogTable:
        """Return a handle to the named table, which may not exist yet."""
        return CatalogTable(self, name)

    def tables(self) -> list[str]:
        """List tables and views, excluding staging and backup tables."""
        return [
            name for name in self._listed() if not _TEMP_TABLE_PATTERN.fullmatch(name)
        ]

    def read(self, name: str) -> DataFrame:
        return self.table(resolve_name(name, self.tables(), self)).read()

    def load(self, name: str, df: DataFrame) -> LoadResult:
        """Publish `df` as table `name`. On failure, readers continue to see the previous data."""
        return self.table(name).replace(df, load_number=self.load_number)

    def load_together(
        self, names: Iterable[str], read_table: TableReader
    ) -> dict[str, LoadResult]:
        """Stage and validate all the given tables before publishing any of them.

        The catalog has no transactions, so tables are still published individually, but in quick
        succession rather than as each write finishes. Rerun to recover from an interrupted publish.
        """
        with ExitStack() as stack:

            def stage(name: str) -> Callable[[], LoadResult]:
                staged = self.table(name).staged(
                    read_table(name), load_number=self.load_number
                )
                return stack.enter_context(staged)

            publishers = run_concurrently(self.spark, names, stage)
            return run_concurrently(
                self.spark, publishers, lambda name: publishers[name]()
            )

    def create(self) -> None:
        """Create the database if it does not exist."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", args={"name": self.name}
        )

    def share_buckets(self, *names: str, key: str) -> bool:
        """Return whether all the given tables are bucketed by `key` with the same bucket count."""
        layouts = [self.table(name).definition().layout for name in names]
        return {(layout.bucket_by, layout.buckets) for layout in layouts} == {
            ((key,), layouts[0].buckets)
        }

    def unused_tables(self) -> list[str]:
        """List backup and orphaned staging tables for a retention job to drop between loads."""
        all_tables = self._listed()
        temp_tables = filter(_TEMP_TABLE_PATTERN.fullmatch, all_tables)
        return [name for name in temp_tables if name.rpartition("__")[0] in all_tables]

    def unused_paths(self) -> list[str]:
        """List unreferenced directories left by superseded, rejected or failed loads."""
        folder, tables = self.location(), self._listed()
        locations = (
            location for name in tables for location in self.table(name).locations()
        )
        referenced = {
            segment for location in locations for segment in location.split("/")
        }
        entries = set(HadoopFileSystem(self.spark, folder).names(folder)) - referenced
        return [
            child(folder, e)
            for e in sorted(entries)
            if e in tables or _LOAD_FOLDER_PATTERN.match(e)
        ]

    def location(self) -> str:
        return self.spark.catalog.getDatabase(self.name).locationUri

    def _listed(self) -> list[str]:
        if not self.spark.catalog.databaseExists(self.name):
            return []
        tables_df = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:name)", args={"name": self.name}
        )
        return sorted(
            name for _, name, is_temporary in tables_df.collect() if not is_temporary
        )


class CatalogTable:
    """A table or view in a catalog database, with the same write API as a file-based `Table`."""

    def __init__(self, database: CatalogDatabase, name: str) -> None:
        self._database = database
        self._spark = database.spark
        self.name = name
        self.identifier = f"{database.name}.{_quote_identifier(name)}"

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self.identifier)

    def definition(self) -> TableDefinition:
        metadata = self._described()
        partition_by, bucket_by, sorted_by = (
            tuple(map(str.lower, metadata.get(f"{kind}_columns", ())))
            for kind in ("partition", "bucket", "sort")
        )
        options = metadata.get("storage_properties") or {}
        comment = {"comment": metadata["comment"]} if metadata.get("comment") else {}
        return TableDefinition(
            kind="view" if metadata["type"] == "VIEW" else "table",
            columns=[
                (field.name, _get_declared_type(field)) for field in self.read().schema
            ],
            table_format=metadata.get("provider", "").lower() or None,
            layout=Layout(partition_by, bucket_by, int(metadata.get("num_buckets", 0))),
            location=metadata.get("location"),
            properties=(metadata.get("table_properties") or {}) | comment,
            comments={
                c["name"].lower(): c["comment"]
                for c in metadata["columns"]
                if "comment" in c
            },
            sorted_by=sorted_by,
            read_options={
                key: value for key, value in options.items() if key != "path"
            },
        )

    def locations(self) -> list[str]:
        """Return the storage locations of the table and its partitions."""
        metadata = self._described()
        partitions = self._partitions() if metadata.get("partition_columns") else []
        entries = [
            metadata,
            *(self._described(_build_partition_clause(path)) for path in partitions),
        ]
        return [entry["location"] for entry in entries if entry.get("location")]

    def read(self) -> DataFrame:
        return self._spark.table(self.identifier)

    def create(self, schema: StructType | str) -> CatalogTable:
        """Create an empty table if it does not exist."""
        if not self.settle():
            self.replace(create_small_df(self._spark, [], schema))
        return self

    def settle(self) -> TableDefinition | None:
        """Complete any interrupted swap and return the table definition, or None if missing."""
        if self.exists():
            return self.definition()
        prefix = f"{self.name.lower()}__old_"
        tables = self._database._listed()
        for staging_id in (
            name.removeprefix(prefix) for name in tables if name.startswith(prefix)
        ):
            if (staging_table := self._beside("new", staging_id)).exists():
                staging_table._rename(self, staging_table.definition().kind)
                return self.definition()
        return None

    def replace(
        self,
        df: DataFrame,
        *,
        audit: AuditHook | None = None,
        load_number: int | None = None,
    ) -> LoadResult:
        """Overwrite the data and schema after the row count check and `audit` pass.

        Comments and table properties are preserved. `load_number` is stored as a table property.
        """
        with self.staged(df, audit=audit, load_number=load_number) as publish:
            return publish()

    @contextmanager
    def staged(
        self,
        df: DataFrame,
        *,
        audit: AuditHook | None = None,
        load_number: int | None = None,
    ) -> Iterator[Callable[[], LoadResult]]:
        """Run `replace` in two phases: stage and validate `df`, then yield a publish callback.

        Writing can take hours, so the callback re-reads the table definition. It fails if a higher
        load number has been committed, and skips a load already committed by another attempt.
        """
        self._database.create()
        existing, staging_id = self.settle(), uuid4().hex
        if previous_result := self._finished(existing, load_number):
            yield lambda: previous_result
            return

        def publish() -> LoadResult:
            with failing_as(TableWriteError, self.name):
                current = self.settle()
                if committed_result := self._finished(current, load_number):
                    return committed_result
                load_props = (
                    {}
                    if load_number is None
                    else {LOAD_NUMBER_PROPERTY: str(load_number)}
                )
                self._publish(
                    staging_id,
                    current,
                    {ROWS_PROPERTY: str(result.rows_sent), **load_props},
                )
            return result

        try:
            with failing_as(TableWriteError, self.name):
                result = self._stage(
                    staging_id, df, self._layout_for(df, existing), existing, audit
                )
            yield publish
        finally:
            # Keep the staging table if a swap was interrupted between renames; recovery needs it.
            if self.exists() or not self._beside("old", staging_id).exists():
                self._spark.sql(
                    f"DROP TABLE IF EXISTS {self._beside('new', staging_id).identifier}"
                )

    def refresh(self, df: DataFrame, *, audit: AuditHook | None = None) -> LoadResult:
        """Overwrite the data, preserving the existing schema."""
        return self.replace(
            conform_to_schema(self.name, df, self.read().schema), audit=audit
        )

    def refresh_where(
        self, df: DataFrame, predicate: Column, *, audit: AuditHook | None = None
    ) -> LoadResult:
        """Overwrite only the partitions matching `predicate`, a filter on partition columns.

        Every row in `df` must match the predicate. Matching partitions with no new rows are emptied.
        Nothing is published until all data is written and validated. An interrupted publish leaves
        each partition either fully old or fully new, and retrying the call completes the overwrite.
        """
        existing = self.settle()
        if not existing or not existing.layout.partition_by:
            raise TableError(
                self.name, "only a partitioned table can be replaced in part"
            )
        df = conform_to_schema(self.name, df, self.read().schema)
        staging_id = uuid4().hex
        staging_table = self._beside("new", staging_id)
        try:
            with failing_as(TableWriteError, self.name):
                old_partitions = self._partitions(predicate)
                result = self._stage(staging_id, df, existing.layout, existing, audit)
                staged = staging_table.definition()
                new_partitions = staging_table._partitions(predicate)
                if unmatched := sorted(staging_table._partitions() - new_partitions):
                    raise TableError(
                        self.name,
                        f"rows of {unmatched[0]} lie outside what is replaced",
                    )
                self._require_unchanged(existing, staged)
                self._publish_partitions(
                    staged.location, old_partitions, new_partitions
                )
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {staging_table.identifier}")
        return result

    def show(self, query: str) -> DataFrame:
        """Create or replace a permanent view of `query` and read it, backing up any existing table."""
        self._database.create()
        if not (self.exists() or self.settle()):
            self._spark.sql(f"CREATE VIEW {self.identifier} AS {query}")
        elif self._is_view():
            self._spark.sql(f"ALTER VIEW {self.identifier} AS {query}")
        else:
            staging_id = uuid4().hex
            self._spark.sql(
                f"CREATE VIEW {self._beside('new', staging_id).identifier} AS {query}"
            )
            self._swap(staging_id, "table", "view")
        return self.read()

    def set_properties(self, properties: Mapping[str, str]) -> None:
        pairs = ", ".join(
            f"{_quote_literal(key)} = {_quote_literal(value)}"
            for key, value in properties.items()
        )
        self._alter(f"SET TBLPROPERTIES ({pairs})")

    def _finished(
        self, definition: TableDefinition | None, load_number: int | None
    ) -> LoadResult | None:
        """Return a skipped result if `load_number` is already committed, otherwise None."""
        properties = definition.properties if definition else {}
        if not is_load_committed(
            self.name, load_number, properties.get(LOAD_NUMBER_PROPERTY)
        ):
            return None
        self._spark.catalog.refreshTable(self.identifier)
        actual_count = self.read().count()
        expected_count = int(properties.get(ROWS_PROPERTY, actual_count))
        return LoadResult(
            self.name, expected_count, actual_count, skipped=True
        ).verified()

    def _require_unchanged(
        self, existing: TableDefinition, staged: TableDefinition
    ) -> None:
        """Raise if the table was replaced during staging or the staged files are incompatible."""
        current = self.definition()
        if current.location != existing.location:
            raise TableError(
                self.name, "it was replaced while its partitions were being written"
            )
        if not _is_file_compatible(current, staged):
            raise TableError(
                self.name, "its files are of another kind; replace it whole first"
            )

    def _described(self, partition_clause: str = "") -> dict:
        statement = f"DESCRIBE EXTENDED {self.identifier} {partition_clause} AS JSON"
        return json.loads(self._spark.sql(statement).collect()[0][0])

    def _is_view(self) -> bool:
        """Check using SHOW VIEWS, which also lists views broken by changes to their sources."""
        sql_args = {"name": self._database.name}
        views = self._spark.sql(
            "SHOW VIEWS IN IDENTIFIER(:name)", args=sql_args
        ).collect()
        return self.name.lower() in {
            name for _, name, is_temporary in views if not is_temporary
        }

    def _partitions(self, predicate: Column | None = None) -> set[str]:
        """Return partition paths like `year=2024/month=7`, optionally filtered by `predicate`."""
        partitions_df = self._spark.sql(f"SHOW PARTITIONS {self.identifier}")
        if predicate is not None:
            keys_df = self.read().select(
                *map(named, self._described()["partition_columns"])
            )
            rows = [
                (path, *_parse_partition_values(path).values())
                for (path,) in partitions_df.collect()
            ]
            string_schema = ", ".join(
                f"_{i} string" for i in range(len(keys_df.schema) + 1)
            )
            raw_df = create_small_df(self._spark, rows, string_schema)
            typed_columns = (
                nullif(raw_df[i], lit(_NULL_PARTITION))
                .cast(field.dataType)
                .alias(field.name)
                for i, field in enumerate(keys_df.schema, start=1)
            )
            partitions_df = raw_df.select(raw_df[0], *typed_columns).where(predicate)
        return {row[0] for row in partitions_df.collect()}

    def _layout_for(self, df: DataFrame, existing: TableDefinition | None) -> Layout:
        default_layout = (
            existing.layout if existing and existing.layout.fits(df) else Layout()
        )
        return self._database.layouts.get(self.name.lower(), default_layout)

    def _stage(
        self,
        staging_id: str,
        df: DataFrame,
        layout: Layout,
        existing: TableDefinition | None,
        audit: AuditHook | None,
    ) -> LoadResult:
        """Write `df` to a staging table and validate it.

        The explicit path makes the table external, so renaming or dropping it leaves its files intact.
        """
        staging_table = self._beside("new", staging_id)
        table_format = self._database.table_format
        path = child(self._database.location(), f"{self.name.lower()}__{staging_id}")
        row_count = write_and_count(
            layout.gathered(
                _apply_column_comments(
                    layout.guarded(df), existing.comments if existing else {}
                )
            ),
            lambda writer: layout.declared(writer).saveAsTable(
                staging_table.identifier, table_format, path=path
            ),
        )
        result = LoadResult(
            self.name, row_count, staging_table.read().count()
        ).verified()
        if audit:
            audit(self.name, staging_table.read())
        return result

    def _publish(
        self,
        staging_id: str,
        existing: TableDefinition | None,
        properties: Mapping[str, str],
    ) -> None:
        staging_table = self._beside("new", staging_id)
        # Partitions have their own locations, which a table-level SET LOCATION would not update.
        can_set_location = existing and not existing.layout.partition_by
        if can_set_location and _is_file_compatible(
            existing, staged := staging_table.definition()
        ):
            self._alter(f"SET LOCATION {_quote_literal(staged.location)}")
            self.set_properties(properties)
        elif existing:
            staging_table.set_properties({**existing.properties, **properties})
            self._swap(staging_id, existing.kind, "table")
        else:
            staging_table.set_properties(properties)
            staging_table._rename(self)

    def _publish_partitions(
        self, folder: str, old_partitions: set[str], new_partitions: set[str]
    ) -> None:
        """Point partitions at their staged directories.

        Emptied partitions get an empty directory, since dropping them could delete their files.
        """
        self._alter(f"UNSET TBLPROPERTIES IF EXISTS ({_quote_literal(ROWS_PROPERTY)})")
        fs = HadoopFileSystem(self._spark, folder)
        for path in sorted(old_partitions | new_partitions):
            clause = _build_partition_clause(path)
            location = child(folder, path)
            fs.make_folder(location)
            action = f"{clause} SET" if path in old_partitions else f"ADD {clause}"
            self._alter(f"{action} LOCATION {_quote_literal(location)}")

    def _swap(self, staging_id: str, old_kind: str, new_kind: str) -> None:
        staging_table = self._beside("new", staging_id)
        backup_table = self._beside("old", staging_id)
        self._rename(backup_table, old_kind)
        try:
            staging_table._rename(self, new_kind)
        except (PySparkException, Py4JJavaError):
            backup_table._rename(self, old_kind)
            raise

    def _alter(self, action: str) -> None:
        self._spark.sql(f"ALTER TABLE {self.identifier} {action}")

    def _rename(self, target: CatalogTable, kind: str = "table") -> None:
        self._spark.sql(f"ALTER {kind} {self.identifier} RENAME TO {target.identifier}")

    def _beside(self, role: str, staging_id: str) -> CatalogTable:
        return self._database.table(f"{self.name.lower()}__{role}_{staging_id}")


class Catalog:
    """A catalog-backed alternative to `Store` that maps each layer to database `<prefix><layer>`."""

    def __init__(
        self,
        spark: SparkSession,
        prefix: str = "",
        layouts: Mapping[str, Layout] | None = None,
    ) -> None:
        self.spark = spark
        self.prefix = prefix
        self._layouts = layouts

    @classmethod
    def for_trial(
        cls, spark: SparkSession, layouts: Mapping[str, Layout] | None = None
    ) -> Catalog:
        """Return a catalog with a unique database prefix for a trial run."""
        return cls(spark, f"trial_{uuid4().hex[:12]}_", layouts)

    def layer(self, name: str, load_number: int | None = None) -> CatalogDatabase:
        return CatalogDatabase(
            self.spark,
            self.prefix + name,
            layouts=self._layouts,
            load_number=load_number,
        )

    def table(self, layer: str, name: str) -> CatalogTable:
        return self.layer(layer).table(name)


def _is_file_compatible(existing: TableDefinition, staged: TableDefinition) -> bool:
    """Return whether the existing table definition is valid for the staged table's files."""
    specs = [
        (t.columns, t.table_format, t.layout, t.read_options)
        for t in (existing, staged)
    ]
    return specs[0] == specs[1] and existing.sorted_by in ((), staged.sorted_by)


def _get_declared_type(field: StructField) -> str:
    return field.metadata.get(_DECLARED_TYPE_KEY, field.dataType.simpleString())


def _apply_column_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Apply `comments` to the columns that do not already have a comment."""

    def with_comment(field: StructField) -> Column:
        defaults = (
            {"comment": comments[name]}
            if (name := field.name.lower()) in comments
            else {}
        )
        return named(field.name).alias(field.name, metadata=defaults | field.metadata)

    return df.select(*map(with_comment, df.schema)) if comments else df


def _parse_partition_values(path: str) -> dict[str, str]:
    return dict(map(unquote, segment.split("=")) for segment in path.split("/"))


def _build_partition_clause(path: str) -> str:
    values = _parse_partition_values(path)
    pairs = (
        f"{_quote_identifier(name)} = {_quote_literal(value)}"
        for name, value in values.items()
    )
    return f"PARTITION ({', '.join(pairs)})"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
