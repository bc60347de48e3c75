"""Sorting, top-n, bottom-n and global row positions.

Sort keys are ``(column, ascending)`` pairs; NULL sorts last in ascending
order and first in descending order unless stated, the way most data-frame
libraries show missing values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.session import shared_dir

SortKey = tuple[str, bool]


def sort_columns(keys: Sequence[SortKey], nulls_last: bool = True, reverse: bool = False) -> list[Column]:
    """Column sort orders.  ``reverse`` flips direction and null placement."""
    out = []
    for name, ascending in keys:
        asc = ascending != reverse
        last = nulls_last != reverse
        c = F.col(name)
        if asc:
            out.append(c.asc_nulls_last() if last else c.asc_nulls_first())
        else:
            out.append(c.desc_nulls_last() if last else c.desc_nulls_first())
    return out


def sort_rows(df: DataFrame, keys: Sequence[SortKey], nulls_last: bool = True) -> DataFrame:
    """Globally sorted rows (a range-partitioned distributed sort)."""
    return df.orderBy(*sort_columns(keys, nulls_last))


def head_rows(
    df: DataFrame, keys: Sequence[SortKey], n: int, pos: str = "pos", nulls_last: bool = True
) -> DataFrame:
    """The first ``n`` rows of an ordering, numbered 1..n.

    ``orderBy(...).limit(n)`` plans a top-k (``TakeOrderedAndProject``):
    each task keeps only its best ``n`` rows, so nothing is fully sorted.
    The numbering window then runs over at most ``n`` rows.
    """
    order = sort_columns(keys, nulls_last)
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(pos), *df.columns)


def tail_rows(
    df: DataFrame, keys: Sequence[SortKey], n: int, pos: str = "pos", nulls_last: bool = True
) -> DataFrame:
    """The last ``n`` rows of an ordering, returned in that same ascending order.

    The reversed ordering (directions and null placement flipped on every
    key) makes the last rows a top-k; they are then numbered in the original
    ordering on all keys.
    """
    top = df.orderBy(*sort_columns(keys, nulls_last, reverse=True)).limit(n)
    order = sort_columns(keys, nulls_last)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(pos), *df.columns)


def with_position(
    df: DataFrame,
    keys: Sequence[SortKey],
    pos: str = "pos",
    nulls_last: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based position of every row in a total ordering.

    An unpartitioned ``row_number()`` window would move every row into one
    task.  Instead the rows are range-partitioned on the sort keys and
    sorted within partitions, then checkpointed to the shared checkpoint
    folder so that partition contents are fixed.  The number of ranges is
    ``num_partitions`` or ``spark.sql.shuffle.partitions`` (size it for the
    data; adaptive execution coalesces ranges that turn out small).  One small job counts the
    rows of each partition (one number per partition reaches the Spark
    driver); a row's position is its partition's offset plus its index
    within the partition, both computed in a narrow projection.  The keys
    should end with a unique column so the ordering is total.
    """
    spark = df.sparkSession
    shared_dir(spark)  # makes sure the checkpoint folder is set
    order = sort_columns(keys, nulls_last)
    # Without an explicit count, adaptive execution may coalesce small range partitions.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ordered = ranged.sortWithinPartitions(*order).checkpoint(eager=True)
    counts = dict(
        ordered.groupBy(F.spark_partition_id().alias("p")).count().select("p", "count").collect()
    )
    offsets, running = [], 0
    for p in range(ordered.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(p, 0)
    pid = F.spark_partition_id()
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), pid + 1)
    index = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), 33)
    return ordered.select((offset + index + 1).alias(pos), *df.columns)
