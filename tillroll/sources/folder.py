"""Read a directory of plain Parquet tables, such as an export or an upstream job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.sources.base import resolve_name
from tillroll.sources.files import HadoopFileSystem, child, escape_glob

_PARQUET_SUFFIX = ".parquet"


class ParquetFolder:
    """A source that exposes each `<name>.parquet` file or subdirectory as the table `<name>`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._files = HadoopFileSystem(spark, path)
        self.path = path

    def __str__(self) -> str:
        return self.path

    def tables(self) -> list[str]:
        entries = self._files.names(self.path)
        return sorted(
            entry.removesuffix(_PARQUET_SUFFIX)
            for entry in entries
            if entry.endswith(_PARQUET_SUFFIX)
        )

    def read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(
            escape_glob(child(self.path, self._entry(name)))
        )

    def stream(self, name: str, schema: StructType, **options: object) -> DataFrame:
        """Read the table as a file stream with an explicit schema."""
        # Use a glob pattern so that the source can be either a single file or a directory.
        pattern = child(
            escape_glob(self.path), "{" + escape_glob(self._entry(name)) + "}"
        )
        return self._spark.readStream.schema(schema).options(**options).parquet(pattern)

    def _entry(self, name: str) -> str:
        if not self._files.exists(child(self.path, name + _PARQUET_SUFFIX)):
            name = resolve_name(name, self.tables(), self)
        return name + _PARQUET_SUFFIX
