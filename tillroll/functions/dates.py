"""Column expressions for dates and timestamps without a time zone (TIMESTAMP_NTZ).

Several Spark functions, including `date_trunc` and `unix_timestamp`, convert TIMESTAMP_NTZ values
through the session time zone, which shifts local times that fall in a daylight-saving gap. The
expressions here avoid that conversion.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    substring,
    to_date,
    trunc,
    when,
)
from pyspark.sql.types import StringType

# Matches the two accepted formats, yyyy-MM-dd and yyyy-MM-dd HH:mm:ss. Year 0000 is invalid.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is treated as midnight."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return lit(value.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def timestamp_to_date(timestamp: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return to_date(timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(timestamp_to_date(timestamp), "month")


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ value to the start of its hour."""
    midnight = timestamp_to_date(timestamp).cast("timestamp_ntz")
    return midnight + make_dt_interval(lit(0), hour(timestamp))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return a timestamp's bucket index. Values in the same bucket are less than `width` apart."""
    seconds = (timestamp - timestamp_ntz_literal(date.min)).cast("long")
    return floor(seconds / int(width.total_seconds()))


def month_index(date_col: Column | str) -> Column:
    """Return the months since year 0, so that subtracting two indexes gives calendar months."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def weekday_number(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Return a predicate that matches any of `dates` and can be pushed down to the scan.

    Built as SQL because `isin` makes one JVM call per value, and there may be thousands.
    """
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return expr(f"`{column}` IN ({date_literals})") if date_literals else lit(False)


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd or yyyy-MM-dd HH:mm:ss string as a date, returning null if invalid.

    A plain cast would also accept padded or malformed strings such as '2024' or '2024-1-5x'.
    """
    return when(text.rlike(_DATE_PATTERN), substring(text, 1, 10).try_cast("date"))


def coerce_to_date(df: DataFrame, column: str) -> Column:
    """Convert a string, date or timestamp column of `df` to a date."""
    if isinstance(df.select(column).schema[0].dataType, StringType):
        return parse_date(col(column))
    return timestamp_to_date(column)


def add_months(month: date, num_months: int) -> date:
    """Return the first day of the month `num_months` months after `month`."""
    year, month_offset = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return date(year, month_offset + 1, 1)
