"""Exceptions raised by jobs. Table-level errors always include the table name."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame


class JobError(RuntimeError):
    """Base class for job failures that an operator can act on."""


RejectionHandler = Callable[[JobError], None]
"""Callback that receives the error when a job publishes nothing but still returns its report."""


def log_refusal(error: JobError) -> None:
    """Log the error. This is the default `RejectionHandler`."""
    logging.getLogger(__package__).error("%s", error)


class NoTablesError(JobError):
    """The source has no tables, which suggests a wrong location or missing permissions."""

    def __init__(self, source: object) -> None:
        super().__init__(f"no tables found in {source}")


class TableError(JobError):
    """Base class for errors specific to one table."""

    def __init__(self, table: str, message: str) -> None:
        super().__init__(f"{table}: {message}")
        self.table = table


class MissingTableError(TableError):
    """A required table does not exist."""

    def __init__(self, table: str, source: object) -> None:
        super().__init__(table, f"not found in {source}")


class EmptySourceError(TableError):
    """A source table is unexpectedly empty."""

    def __init__(self, table: str) -> None:
        super().__init__(table, "the source table has no rows")


class SchemaDriftError(TableError):
    """A table's schema no longer matches what its readers expect."""

    def __init__(
        self, table: str, columns: Sequence[str], drift_type: str = "missing"
    ) -> None:
        super().__init__(table, f"{drift_type} columns: {', '.join(columns)}")
        self.columns = tuple(columns)


class TableWriteError(TableError):
    """A write failed. Readers still see the table's previous contents."""

    def __init__(self, table: str, cause: BaseException) -> None:
        super().__init__(table, f"the write failed: {_get_first_error_line(cause)}")


class TableReadError(TableError):
    """A source table exists but cannot be read."""

    def __init__(self, table: str, cause: BaseException) -> None:
        super().__init__(table, f"the read failed: {_get_first_error_line(cause)}")


class StaleLoadError(TableError):
    """The load number is lower than one already committed to the table."""

    def __init__(self, table: str, load_number: int, last_load_number: int) -> None:
        super().__init__(
            table, f"load {load_number} comes after load {last_load_number}"
        )


class RowCountMismatchError(TableError):
    """The target's row count differs from the number of rows sent to it."""

    def __init__(self, table: str, rows_sent: int, rows_landed: int) -> None:
        super().__init__(
            table, f"{rows_sent:,} rows were sent but {rows_landed:,} landed"
        )
        self.rows_sent = rows_sent
        self.rows_landed = rows_landed


class ConstraintViolationError(TableError):
    """New rows broke a constraint and were not published.

    `reason` is 'empty', 'null_value' or 'repeated_key', and `rows` are the rows that were refused.
    """

    def __init__(self, table: str, reason: str, detail: str, rows: DataFrame) -> None:
        super().__init__(table, f"not published, because {detail}")
        self.reason = reason
        self.rows = rows


@contextmanager
def failing_as(
    failure: type[TableReadError | TableWriteError], table: str
) -> Iterator[None]:
    """Re-raise Spark and database errors from the block as `failure`, with the table name."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        raise failure(table, error) from error


def _get_first_error_line(error: BaseException) -> str:
    return str(error).strip().partition("\n")[0]
