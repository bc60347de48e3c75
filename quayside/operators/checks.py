"""Row-count checks: several predicates counted in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_count_checks(
    df: DataFrame, checks: Sequence[tuple[str, Column | None, int]]
) -> DataFrame:
    """Count the rows matching each predicate and compare with its expected count.

    ``checks`` holds ``(name, predicate, expected)``; a ``None`` predicate
    counts every row.  All counts come from one aggregation over one scan,
    with partial counts next to the scan.  A predicate that is NULL for a
    row does not count it.  Returns ``(check, expected, actual, passed)``.
    """
    aggs = []
    for i, (_, pred, _) in enumerate(checks):
        counted = F.count(F.lit(1)) if pred is None else F.count_if(F.coalesce(pred, F.lit(False)))
        aggs.append(counted.cast("bigint").alias(f"c{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("check"),
                F.lit(int(expected)).cast("bigint").alias("expected"),
                F.col(f"c{i}").alias("actual"),
            )
            for i, (name, _, expected) in enumerate(checks)
        ]
    )
    return (
        counts.select(F.inline(rows))
        .withColumn("passed", F.col("actual") == F.col("expected"))
    )
