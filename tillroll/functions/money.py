"""Monetary expressions. Amounts are aggregated as integer cents and reported as decimal dollars.

Integer sums are exact and independent of row order. They are also about a third cheaper in Spark
than wide decimal sums, and 64 bits hold ninety quadrillion dollars. Price times quantity can
overflow that in a single order line, so line totals use decimal cents.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, when, zeroifnull

PRICE_TYPE = "decimal(12,2)"
AMOUNT_TYPE = "decimal(38,2)"


def to_cents(price: Column | str) -> Column:
    """Convert a decimal or floating-point price to integer cents."""
    return rint(_to_double(price) * 100).cast("long")


def line_total_cents(quantity: Column | str, price: Column | str) -> Column:
    """Return quantity times price in cents, as an exact decimal wide enough to sum safely."""
    return _to_column(quantity) * to_cents(price).cast("decimal(12,0)")


def to_dollars(cents: Column | str) -> Column:
    """Convert cents to decimal dollars, preserving nulls."""
    return (_to_column(cents).cast("decimal(35,0)") * Decimal("0.01")).cast(AMOUNT_TYPE)


def to_dollars_or_zero(cents: Column | str) -> Column:
    """Convert cents to decimal dollars, treating null as 0."""
    return to_dollars(zeroifnull(cents))


def total(cents: Column | str) -> Column:
    """Sum cents and convert to decimal dollars, returning 0 if there are no non-null values."""
    return to_dollars_or_zero(F.sum(cents))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return try_divide(_to_double(numerator), _to_double(denominator))


def share_of_total(part: Column | str, whole: Column | str) -> Column:
    """Return `part / whole` if `whole` is positive, and null otherwise."""
    return when(_to_double(whole) > 0, safe_divide(part, whole))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def _to_double(value: Column | str) -> Column:
    return _to_column(value).cast("double")
