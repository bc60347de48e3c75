"""Column projections and edits.

All of these are narrow, JVM-side projections: they fuse into the scan's
whole-stage code generation and never shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def present(df: DataFrame, column: str) -> Column:
    """True where ``column`` holds a value: not null and, for floating columns, not NaN."""
    c = F.col(column)
    if is_floating(df, column):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating columns, so that missing is always NULL."""
    names = [c for c in (columns or df.columns) if is_floating(df, c)]
    if not names:
        return df
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in names})


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep ``names`` in the given order; values and nulls unchanged."""
    return df.select(*[F.col(n) for n in names])


def update_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Overwrite an existing column in place with ``expr``."""
    if name not in df.columns:
        raise ValueError(f"column {name!r} does not exist")
    return df.withColumn(name, expr)


def constant_column(df: DataFrame, name: str, value, data_type: str | None = None) -> DataFrame:
    """Add a literal column, optionally cast to ``data_type``."""
    lit = F.lit(value)
    return df.withColumn(name, lit.cast(data_type) if data_type else lit)


def derived_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column computed from others."""
    return df.withColumn(name, expr)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename one column in place, keeping every other column."""
    if old not in df.columns:
        raise ValueError(f"column {old!r} does not exist")
    return df.withColumnRenamed(old, new)


def replace_values(df: DataFrame, column: str, sentinel) -> DataFrame:
    """Replace ``sentinel`` in ``column`` with NULL; other columns untouched."""
    c = F.col(column)
    return df.withColumn(column, F.when(c != F.lit(sentinel), c))
