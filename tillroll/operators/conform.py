"""Column contracts that conform varying source schemas to the columns expected downstream."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillroll.errors import SchemaDriftError


class ColumnDefault(NamedTuple):
    """A default value for a missing column. The explicit type makes a null default writable."""

    value: object
    data_type: str


@dataclass(frozen=True)
class ColumnContract:
    """A table's required columns, with the renames and defaults that map a source onto them.

    Name matching is exact and case-sensitive. Extra columns pass through. A default applies only
    when the whole column is missing; it never fills nulls in an existing column.
    """

    required: tuple[str, ...]
    renames: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, ColumnDefault] = field(default_factory=dict)

    def states(self, columns: Sequence[str]) -> dict[str, str]:
        """Classify each required column as 'present', 'renamed', 'defaulted' or 'missing'."""
        states = dict.fromkeys(self.defaults, "defaulted")
        states |= {
            self.renames[name]: "renamed" for name in columns if name in self.renames
        }
        states |= {name: "present" for name in columns if name not in self.renames}
        return {name: states.get(name, "missing") for name in self.required}

    def apply(self, table: str, df: DataFrame) -> DataFrame:
        """Rename columns, preserving their order, and append defaults for missing columns.

        Raises `SchemaDriftError` if a required column is missing or a column name is ambiguous.
        """
        missing = [
            name
            for name, state in self.states(df.columns).items()
            if state == "missing"
        ]
        if missing:
            raise SchemaDriftError(table, missing)

        names = [self.renames.get(name, name) for name in df.columns]
        defaulted = [name for name in self.defaults if name not in names]
        name_counts = Counter(name.lower() for name in names + defaulted)
        if ambiguous := [name for name, count in name_counts.items() if count > 1]:
            raise SchemaDriftError(table, ambiguous, "ambiguous")

        default_columns = {
            name: lit(self.defaults[name].value).cast(self.defaults[name].data_type)
            for name in defaulted
        }
        return df.toDF(*names).withColumns(default_columns)
