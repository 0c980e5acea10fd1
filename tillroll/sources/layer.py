"""File-based storage: a layer groups tables, like a database schema, and a store groups layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import StaleLoadError
from tillroll.sources.base import LoadResult, resolve_name
from tillroll.sources.files import HadoopFileSystem, child
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.table import Table


class Layer:
    """A directory of `Table`s, created if it does not exist.

    With a `load_number`, `load` skips tables already committed by that load, so a restarted
    multi-table load only writes the remaining tables. A load number lower than the table's last
    committed one raises `StaleLoadError`.
    """

    def __init__(
        self, spark: SparkSession, path: str, load_number: int | None = None
    ) -> None:
        self._spark = spark
        self._files = HadoopFileSystem(spark, path)
        self._load_number = load_number
        self._tables: dict[str, Table] = {}
        self.path = path

    def __str__(self) -> str:
        return self.path

    def table(self, name: str) -> Table:
        """Return a handle to the table with this exact name, which may not exist yet."""
        if not name or "/" in name or name.startswith(("_", ".")):
            raise ValueError(f"{name!r} cannot be the name of a table")
        if name not in self._tables:
            self._tables[name] = Table(self._spark, child(self.path, name))
        return self._tables[name]

    def tables(self) -> list[str]:
        return [
            name for name in self._files.names(self.path) if self.table(name).exists()
        ]

    def read(self, name: str) -> DataFrame:
        table = self.table(name)
        return (
            table
            if table.exists()
            else self.table(resolve_name(name, self.tables(), self))
        ).read()

    def load(self, name: str, df: DataFrame) -> LoadResult:
        table = self.table(name)
        load_number = self._load_number
        if load_number is not None and load_number < table.last_batch():
            raise StaleLoadError(name, load_number, table.last_batch())
        result = table.replace(df, batch=load_number)
        return (
            result
            or LoadResult(
                name, table.rows_written(), table.read().count(), True
            ).verified()
        )


class Store:
    """The root directory for layers and streaming checkpoints.

    If `path` is omitted, as in a trial run, a new directory under `spark.checkpoint.dir` is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path or new_scratch_path(spark, "store")

    def layer(self, name: str, load_number: int | None = None) -> Layer:
        return Layer(self.spark, child(self.path, name), load_number)

    def table(self, layer: str, name: str) -> Table:
        return self.layer(layer).table(name)

    def folder(self, *segments: str) -> str:
        return child(self.path, *segments)
