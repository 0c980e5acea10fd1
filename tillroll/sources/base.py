"""Protocols and shared helpers for the sources that jobs read and the targets that they load."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.concurrency import run_concurrently
from tillroll.errors import (
    RowCountMismatchError,
    MissingTableError,
    NoTablesError,
    SchemaDriftError,
    StaleLoadError,
)
from tillroll.functions.keys import named

AuditHook = Callable[[str, DataFrame], None]
"""Callback that takes a table name and its newly written rows, and raises to block publishing."""

TableReader = Callable[[str], DataFrame]
"""Callback that returns the DataFrame to load for a table name."""


@dataclass(frozen=True)
class LoadResult:
    """The number of rows written to a table and the number read back afterwards.

    If `skipped` is set, an earlier attempt already completed this load and the counts come from it.
    """

    table: str
    rows_sent: int
    rows_landed: int
    skipped: bool = False

    def verified(self) -> LoadResult:
        """Return this result, or raise `RowCountMismatchError` if the row counts differ."""
        if self.rows_sent != self.rows_landed:
            raise RowCountMismatchError(self.table, self.rows_sent, self.rows_landed)
        return self


class Source(Protocol):
    """A set of named tables."""

    def tables(self) -> list[str]:
        """Return all table names, sorted."""

    def read(self, name: str) -> DataFrame:
        """Read a table by its case-insensitive name."""


class Target(Source, Protocol):
    """A set of named tables that can be loaded."""

    def load(self, name: str, df: DataFrame) -> LoadResult:
        """Create the table or overwrite its data and schema, then verify the row count."""


@runtime_checkable
class StagedTarget(Protocol):
    """A target that can stage several tables and publish them once all are written and validated."""

    def load_together(
        self, names: Iterable[str], read_table: TableReader
    ) -> dict[str, LoadResult]:
        """Load all the given tables. If any write fails, no table is replaced."""


def load_together(
    spark: SparkSession, target: Target, names: Iterable[str], read_table: TableReader
) -> dict[str, LoadResult]:
    """Load tables that readers join together, as a single change if the target is a `StagedTarget`.

    Any other target replaces each table as soon as it is written.
    """
    if isinstance(target, StagedTarget):
        return target.load_together(names, read_table)
    return run_concurrently(
        spark, names, lambda name: target.load(name, read_table(name))
    )


class TableStats(NamedTuple):
    """A table's column count, row count and latest timestamp (as a string), if any."""

    columns: int
    rows: int
    latest: str | None


@runtime_checkable
class StatsProvider(Protocol):
    """A source that computes table statistics itself, which is far cheaper than fetching rows."""

    def is_empty(self, name: str) -> bool:
        """Return whether a table has no rows."""

    def size(self, name: str, time_column: str) -> TableStats:
        """Return a table's column and row counts and the maximum value of `time_column`."""


def get_stats_provider(source: Source) -> StatsProvider | None:
    """Return the source's `StatsProvider`, unwrapping any `Selection`, or None if it has none."""
    if isinstance(source, Selection):
        return get_stats_provider(source.whole)
    return source if isinstance(source, StatsProvider) else None


def is_load_committed(
    table: str, load_number: int | None, last_load_number: str | None
) -> bool:
    """Return whether this load is already committed. Raise `StaleLoadError` if a later one is."""
    if load_number is None or last_load_number is None:
        return False
    if load_number < int(last_load_number):
        raise StaleLoadError(table, load_number, int(last_load_number))
    return load_number == int(last_load_number)


def discover_tables(source: Source) -> list[str]:
    """Return a source's table names, or raise `NoTablesError` if there are none."""
    names = source.tables()
    if not names:
        raise NoTablesError(source)
    return names


def resolve_name(name: str, known_names: Collection[str], source: object) -> str:
    """Resolve `name` against `known_names` case-insensitively, preferring an exact match."""
    if name in known_names:
        return name
    for candidate in known_names:
        if candidate.lower() == name.lower():
            return candidate
    raise MissingTableError(name, source)


def conform_to_schema(table: str, df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast `df` to match `schema`. Raise `SchemaDriftError` if column names differ."""
    if mismatched_cols := sorted(set(df.columns) ^ set(schema.names)):
        raise SchemaDriftError(table, mismatched_cols, "missing or unexpected")
    return df.select(*(named(f.name).cast(f.dataType).alias(f.name) for f in schema))


class Frames:
    """A source backed by caller-provided DataFrames."""

    def __init__(self, dataframes: Mapping[str, DataFrame]) -> None:
        self._frames = dict(dataframes)

    def __str__(self) -> str:
        return "the given DataFrames"

    def tables(self) -> list[str]:
        return sorted(self._frames)

    def read(self, name: str) -> DataFrame:
        return self._frames[resolve_name(name, self._frames, self)]


class Selection:
    """Restricts a shared source to the tables that belong to one application."""

    def __init__(self, source: Source, names: Iterable[str]) -> None:
        self.whole = source
        self._names = {name.lower() for name in names}

    def __str__(self) -> str:
        return str(self.whole)

    def tables(self) -> list[str]:
        return [name for name in self.whole.tables() if name.lower() in self._names]

    def read(self, name: str) -> DataFrame:
        if name.lower() not in self._names:
            raise MissingTableError(name, self)
        return self.whole.read(name)
