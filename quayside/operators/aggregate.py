"""Grouped aggregates with deterministic first / last.

Spark keeps no row order, so "first" and "last" are defined by an explicit
``order`` column that is unique within each group (for example a row number
assigned at load time).  Every operator here is a single ``groupBy`` whose
aggregates merge partially on the map side, so a key that holds a large
share of the rows is reduced inside each map task before the shuffle and
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.columns import is_floating, present


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` (every row) and ``column_count``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int")
    )


def _not_null_keys(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def drop_duplicates(
    df: DataFrame, keys: Sequence[str], order: str, drop_null_keys: bool = False
) -> DataFrame:
    """Keep one whole row per key: the one with the smallest ``order``.

    NULL key values form groups of their own (unless ``drop_null_keys``).
    Implemented as ``min(struct(order, other columns))`` per key: the struct
    compares on ``order`` first, which is unique, so the whole winning row
    comes from one input row.  The aggregate runs partially before the
    shuffle, so at most one row per key per map task is shuffled.
    """
    if drop_null_keys:
        df = df.where(_not_null_keys(keys))
    rest = [c for c in df.columns if c not in keys and c != order]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*[F.col(f"_best.{c}") if c not in keys else F.col(c) for c in df.columns])


def _first_value(column: str, order: str, skip_nulls: bool) -> Column:
    c = F.col(column)
    ordering = F.when(c.isNotNull(), F.col(order)) if skip_nulls else F.col(order)
    return F.min_by(c, ordering)


def _last_value(column: str, order: str, skip_nulls: bool) -> Column:
    c = F.col(column)
    ordering = F.when(c.isNotNull(), F.col(order)) if skip_nulls else F.col(order)
    return F.max_by(c, ordering)


def group_first(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    columns: Sequence[str] | None = None,
    skip_nulls: bool = True,
    drop_null_keys: bool = False,
) -> DataFrame:
    """One row per key with the first value of each other column, separately.

    With ``skip_nulls`` (the default) each column takes its first non-null
    value, possibly from different rows; NULL if the group has none.
    ``min_by`` skips rows whose ordering is NULL, which is how nulls are
    skipped.
    """
    if drop_null_keys:
        df = df.where(_not_null_keys(keys))
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys and c != order]
    return df.groupBy(*keys).agg(*[_first_value(c, order, skip_nulls).alias(c) for c in cols])


_AGGS = {
    "min": lambda c, order: F.min(c),
    "max": lambda c, order: F.max(c),
    "first": lambda c, order: _first_value(c, order, True),
    "last": lambda c, order: _last_value(c, order, True),
    "count": lambda c, order: F.count(c),
    "sum": lambda c, order: F.sum(c),
    "mean": lambda c, order: F.avg(c),
}


def group_multi_agg(
    df: DataFrame,
    keys: Sequence[str],
    spec: Mapping[str, Sequence[str]],
    order: str | None = None,
) -> DataFrame:
    """Several aggregates per column, named ``<column>_<function>``.

    ``spec`` maps a column to function names among min, max, first, last,
    count, sum and mean.  first / last need ``order`` and skip nulls.
    """
    aggs = []
    for column, funcs in spec.items():
        for fn in funcs:
            if fn in ("first", "last") and order is None:
                raise ValueError("first/last need an order column")
            aggs.append(_AGGS[fn](column, order).alias(f"{column}_{fn}"))
    return df.groupBy(*keys).agg(*aggs)


def group_sum_count(
    df: DataFrame, keys: Sequence[str], value: str, sum_name: str | None = None
) -> DataFrame:
    """Sum of the present values (NULL and NaN skipped) and count of all rows per key."""
    val = F.when(present(df, value), F.col(value))
    return df.groupBy(*keys).agg(
        F.sum(val).alias(sum_name or f"{value}_sum"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
    )


def collect_values(df: DataFrame, keys: Sequence[str], value: str, name: str = "values") -> DataFrame:
    """Sorted array of a column's non-null values per key, duplicates kept.

    Values are first counted per ``(key, value)`` with partial aggregation,
    so the shuffle carries one row per distinct value and key rather than
    one per input row; the sorted array is rebuilt from ``(value, count)``
    pairs only in the final projection.  Groups without values get an empty
    array.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    pair = F.when(F.col(value).isNotNull(), F.struct(F.col(value).alias("v"), F.col("_n").alias("n")))
    pairs = counted.groupBy(*keys).agg(F.sort_array(F.collect_list(pair)).alias("_pairs"))
    expanded = F.flatten(
        F.transform(F.col("_pairs"), lambda p: F.array_repeat(p["v"], p["n"].cast("int")))
    )
    return pairs.select(*keys, expanded.alias(name))


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column.

    One aggregation pass computes all statistics of all columns; the result
    is unpivoted to one row per column.  Statistics are doubles (count is a
    long); NaN is treated as missing; stddev is NULL below two values.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(present(df, c), F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"sd{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    stats = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("count"),
                F.col(f"mean{i}").alias("mean"),
                F.when(F.col(f"n{i}") >= 2, F.col(f"sd{i}")).alias("stddev"),
                F.col(f"min{i}").alias("min"),
                F.col(f"max{i}").alias("max"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return stats.select(F.inline(rows))


def missing_counts(
    df: DataFrame, columns: Sequence[str] | None = None, sentinels: Mapping[str, object] | None = None
) -> DataFrame:
    """Number of missing values per column, in one pass.

    Missing is NULL, NaN in floating columns, or the column's sentinel value
    from ``sentinels``.  Empty text is a value.
    """
    cols = list(columns or df.columns)
    sentinels = dict(sentinels or {})
    aggs = []
    for i, c in enumerate(cols):
        missing = ~present(df, c)
        if c in sentinels:
            missing = missing | (F.col(c) == F.lit(sentinels[c]))
        aggs.append(F.count_if(missing).cast("bigint").alias(f"m{i}"))
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(cols)])
    return counts.select(F.inline(rows))


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Put the columns of a one-row DataFrame on every row of ``df``.

    The one-row side is broadcast: its size is fixed at one row, so the
    join never shuffles ``df``.
    """
    return df.crossJoin(F.broadcast(one_row))


def floating_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if is_floating(df, c)]
