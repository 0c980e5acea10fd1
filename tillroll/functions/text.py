"""Normalization of free-text fields from users and browsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, substring_index, trim, when


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase a string, returning null if the result is empty."""
    trimmed = trim(text)
    return when(trimmed != "", lower(trimmed))


def traffic_channel(utm_source: Column | str) -> Column:
    """Return a session's normalized traffic source, defaulting to 'direct'."""
    return coalesce(normalize_text(utm_source), lit("direct"))


def normalize_page_path(url: Column | str) -> Column:
    """Lowercase a page view URL and strip its query string."""
    return lower(substring_index(url, "?", 1))
