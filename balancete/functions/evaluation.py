"""Helpers to avoid re-evaluating expensive expressions and to fail on invalid input."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Memoizes functions that always build the same columns. Each Column operation is a JVM call, so
# rebuilding a large expression for every query or batch takes longer than running it on small input.
cached_expression = cache


def pushdown_barrier(**columns: Column) -> Column:
    """Project named columns so that downstream filters reference them instead of recomputing them.

    Predicate pushdown moves a filter below a projection by inlining the projected expressions, once per
    reference. Spark does not do this for generator output, so the columns are wrapped in a single-row generator.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def require_parsed(parsed: Column, raw_text: Column, label: str) -> Column:
    """Return `parsed`, raising an error that includes the raw value if it is null while `raw_text` is non-empty."""
    error = F.raise_error(F.concat(F.lit(f"Unreadable {label}: "), raw_text))
    return F.coalesce(parsed, F.when(raw_text != "", error))
