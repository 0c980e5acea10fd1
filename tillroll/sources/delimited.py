"""Lossless CSV reading and writing.

Files follow RFC 4180. By default Spark trims whitespace, reads empty strings as null, escapes with
backslashes and truncates timestamps to milliseconds, so each of those defaults is overridden here.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillroll.errors import JobError
from tillroll.sources.files import HadoopFileSystem, child, escape_glob

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files are not splittable, so cap the file size to keep reads parallel.
_MAX_ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, folder: str) -> int:
    """Write `df` as CSV files to a new directory and return the row count.

    Nulls are written as empty fields and empty strings as a pair of quotes.
    """
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write
    writer.options(
        **_CSV_OPTIONS, emptyValue='""', maxRecordsPerFile=_MAX_ROWS_PER_FILE
    ).csv(folder)
    return observation.get["rows"]


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on header mismatches or malformed records."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        mode="FAILFAST",
        enforceSchema=False,
        columnPruning=False,
        unescapedQuoteHandling="RAISE_ERROR",
        # Fields equal to this sentinel are read as null, so it must never occur in the data.
        nullValue=uuid4().hex,
    )
    return reader.csv(escape_glob(folder))


class CsvStagingArea:
    """A staging directory for exchanging a table as CSV files.

    Each write goes to the next numbered subdirectory and supersedes the previous version once its
    `_SUCCESS` marker exists, so readers never see stale or partially written files.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._files = HadoopFileSystem(spark, path)
        self.path = path

    def put(self, df: DataFrame) -> int:
        """Stage `df` as a new version and return the number of rows written."""
        next_version = max(map(int, self._handovers()), default=0) + 1
        return write_csv(df, child(self.path, f"{next_version:06d}"))

    def current_folder(self) -> str:
        """Return the directory of the latest complete version."""
        for version in reversed(self._handovers()):
            if self._files.exists(child(self.path, version, "_SUCCESS")):
                return child(self.path, version)
        raise JobError(f"no complete handover in {self.path}")

    def read(self, schema: StructType | str) -> DataFrame:
        return read_csv(self._spark, self.current_folder(), schema)

    def _handovers(self) -> list[str]:
        return [name for name in self._files.names(self.path) if name.isdigit()]
