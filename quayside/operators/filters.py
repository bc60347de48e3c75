"""Row filters.

Predicates are plain column comparisons against literals so that Catalyst
pushes them into the Parquet scan (``PushedFilters``) where row-group
statistics can skip data.  Columns are never cast before comparison, since a
cast on the column side prevents pushdown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.columns import is_floating


def key_lookup(df: DataFrame, key: str, value) -> DataFrame:
    """Rows whose key equals ``value`` exactly."""
    return df.where(F.col(key) == F.lit(value))


def text_equals(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose text column equals ``value`` byte for byte; nulls never match."""
    return df.where(F.col(column) == F.lit(value))


def value_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows with ``low <= column <= high``; nulls (and NaN) never pass."""
    c = F.col(column)
    cond = (c >= F.lit(low)) & (c <= F.lit(high))
    if is_floating(df, column):
        cond = cond & ~F.isnan(c)
    return df.where(cond)


def greater_than(df: DataFrame, column: str, value) -> DataFrame:
    """Rows with ``column > value``.  NaN is missing and never passes.

    Spark orders NaN above every number, so ``NaN > 100`` is true; the
    explicit test keeps NaN out.
    """
    c = F.col(column)
    cond = c > F.lit(value)
    if is_floating(df, column):
        cond = cond & ~F.isnan(c)
    return df.where(cond)


def expression_filter(df: DataFrame, predicate: str | Column) -> DataFrame:
    """Rows matching a caller's predicate, given as SQL text or a Column."""
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def timestamp_literal(value: dt.datetime | str, ntz: bool = True) -> Column:
    """A timestamp literal; wall-clock (``TIMESTAMP_NTZ``) by default."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz" if ntz else "timestamp")


def recent_rows(
    df: DataFrame,
    column: str,
    as_of: dt.datetime | str,
    period: str = "24 hours",
) -> DataFrame:
    """Rows with ``column >= as_of - period``; no upper bound; NULL fails.

    ``as_of`` is fixed by the caller, so several statements of one job agree
    on the cut-off, and the time of day is kept (the bound is an instant,
    not a date).  ``period`` is an interval such as ``"24 hours"``.
    """
    ntz = df.schema[column].dataType.typeName() == "timestamp_ntz"
    bound = timestamp_literal(as_of, ntz=ntz) - F.expr(f"INTERVAL {period}")
    return df.where(F.col(column) >= bound)
