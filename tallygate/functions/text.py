"""Helpers for null or empty strings and for expensive string expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON options that write null fields instead of omitting them.
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def is_non_empty(text: Column | str) -> Column:
    """Return true for a non-empty string. Null input returns null, which filters treat as false."""
    return _to_column(text) != ""


def default_if_empty(text: Column | str, default: Column | str | None) -> Column:
    """Return ``text``, or ``default`` if it is null or empty."""
    return F.when(is_non_empty(text), _to_column(text)).otherwise(default)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression, such as parsing, in a one-row generator to avoid recomputation.

    Catalyst inlines a plain projection into every downstream filter or join key that references
    it, but does not inline the output of a generator.
    """
    return F.explode(F.array(expr))


def _to_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text
