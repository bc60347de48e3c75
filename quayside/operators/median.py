"""Exact and approximate medians that scale past one task's memory.

``exact_median`` never gathers the column in one place.  It narrows a value
bracket around the middle ranks with ``percentile_approx`` (a mergeable
sketch with partial aggregation), counting the rows below the bracket, until
the bracket holds few enough rows; only the distinct values inside that
bracket are then ranked exactly.  Each step is a distributed scan whose
filter is pushed to the source; the Spark driver holds only a few numbers.

``grouped_exact_median`` works per key on a ``(key, value, count)``
histogram, so repeated values collapse before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quayside.operators.columns import present
from quayside.session import shared_dir


def _present_values(df: DataFrame, column: str) -> DataFrame:
    return df.where(present(df, column)).select(F.col(column).alias("v"))


def _values_at_ranks(values: DataFrame, ranks: Sequence[int]) -> list:
    """Exact values at 1-based ``ranks`` of a small bracket of values.

    The bracket is collapsed to ``(value, count)`` first; the running count
    over the distinct values then finds each rank.
    """
    hist = values.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = hist.withColumn("upto", F.sum("n").over(w))
    cond = F.lit(False)
    for r in ranks:
        cond = cond | ((F.col("upto") >= r) & (F.col("upto") - F.col("n") < r))
    rows = cum.where(cond).select("v", "n", "upto").collect()
    out = []
    for r in ranks:
        out.append(next(row.v for row in rows if row.upto >= r and row.upto - row.n < r))
    return out


def exact_median_value(
    df: DataFrame,
    column: str,
    exact_rows: int = 2_000_000,
    accuracy: int = 10_000,
    max_rounds: int = 8,
):
    """The exact median of the present values of ``column`` (NULL and NaN skipped).

    The mean of the two middle values for an even count, as a float; ``None``
    when no value is present.
    """
    values = _present_values(df, column)
    n = values.count()
    if n == 0:
        return None
    k1, k2 = (n + 1) // 2, n // 2 + 1
    below, inside, bracket = 0, n, values
    eps = 1.0 / accuracy
    for _ in range(max_rounds):
        if inside <= exact_rows:
            break
        r1, r2 = k1 - below, k2 - below
        q_lo = max(0.0, r1 / inside - 2 * eps)
        q_hi = min(1.0, r2 / inside + 2 * eps)
        lo, hi = bracket.agg(F.percentile_approx("v", [q_lo, q_hi], accuracy)).first()[0]
        if lo == hi:
            # Both middle ranks fall on one repeated value if the bracket holds them.
            counts = bracket.agg(
                F.count_if(F.col("v") < lo).alias("lt"), F.count_if(F.col("v") == lo).alias("eq")
            ).first()
            if counts.lt < r1 and counts.lt + counts.eq >= r2:
                return float(lo)
        counts = bracket.agg(
            F.count_if(F.col("v") < lo).alias("lt"),
            F.count_if((F.col("v") >= lo) & (F.col("v") <= hi)).alias("mid"),
        ).first()
        if not (counts.lt < r1 and counts.lt + counts.mid >= r2) or counts.mid >= inside:
            break  # the sketch missed (or made no progress); rank what we have
        below += counts.lt
        inside = counts.mid
        bracket = bracket.where((F.col("v") >= lo) & (F.col("v") <= hi))
    v1, v2 = _values_at_ranks(bracket, [k1 - below, k2 - below])
    return (float(v1) + float(v2)) / 2.0


def exact_median(df: DataFrame, column: str, name: str | None = None, **kwargs) -> DataFrame:
    """One-row DataFrame holding the exact median of ``column`` as a double."""
    value = exact_median_value(df, column, **kwargs)
    spark = df.sparkSession
    return spark.range(1).select(F.lit(value).cast("double").alias(name or f"{column}_median"))


GRID = 1000  # percentages per narrowing round: 0, 1/GRID, ..., 1
BROADCAST_ROWS = 100_000


def _join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, so that NULL-keyed groups take part."""
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys], *[F.col(c) for c in right.columns if c not in keys]
    )
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _bracket_ranks(hist: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pick the values at ranks ``k1`` and ``k2`` of each key from its bracket histogram.

    ``hist`` holds ``(keys, v, n, below, k1, k2)`` restricted to each key's
    bracket; a running count over the bracket's distinct values (plus the
    rows below the bracket) finds both ranks.
    """
    running = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("upto", F.col("below") + F.sum("n").over(running))
    at = lambda k: F.when((F.col("upto") >= F.col(k)) & (F.col("upto") - F.col("n") < F.col(k)), F.col("v"))
    return ranked.groupBy(*keys).agg(F.max(at("k1")).alias("_v1"), F.max(at("k2")).alias("_v2"))


def grouped_exact_median(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    name: str | None = None,
    exact_values: int = 1_000_000,
    accuracy: int = 10_000,
    max_rounds: int = 6,
) -> DataFrame:
    """Exact median of the present values of ``column`` per key (NULL if a key has none).

    Values are counted per ``(key, value)`` first (partial aggregation).  A
    key with at most ``exact_values`` distinct values is ranked directly by
    a running count over them.  A wider key (a hot key of continuous values)
    first narrows a bracket around its middle ranks: each round takes a
    grid of ``percentile_approx`` quantiles inside the current bracket and
    keeps the two grid points around the target ranks, checked with exact
    counts from the histogram, until the bracket holds few enough distinct
    values.  No task ever ranks more than ``exact_values`` values of a key
    (unless the sketch stops narrowing after ``max_rounds``).
    """
    name = name or f"{column}_median"
    keys = list(keys)
    shared_dir(df.sparkSession)  # reliable checkpoints go to the shared folder
    # Missing values stay as one NULL row per key, so keys without values keep a row.
    vals = df.select(*keys, F.when(present(df, column), F.col(column)).alias("v"))
    hist = vals.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = (
        hist.where(F.col("v").isNotNull())
        .groupBy(*keys)
        .agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("distinct"))
    )
    state = sizes.select(
        *keys,
        F.floor((F.col("total") + 1) / 2).alias("k1"),
        (F.floor(F.col("total") / 2) + 1).alias("k2"),
        F.lit(None).cast(hist.schema["v"].dataType).alias("lo"),
        F.lit(None).cast(hist.schema["v"].dataType).alias("hi"),
        F.lit(0).cast("bigint").alias("below"),
        F.col("total").alias("inside"),
        F.col("distinct").alias("inside_distinct"),
    )
    in_bracket = (F.col("lo").isNull() | (F.col("v") >= F.col("lo"))) & (F.col("hi").isNull() | (F.col("v") <= F.col("hi")))
    grid = [i / GRID for i in range(GRID + 1)]
    eps = 1.0 / accuracy
    for _ in range(max_rounds):
        wide = state.where(F.col("inside_distinct") > exact_values).select(
            *keys, "k1", "k2", "lo", "hi", "below", "inside"
        )
        wide_keys = wide.count()
        if wide_keys == 0:
            break
        # One row per wide key; broadcast only under a fixed limit.
        if wide_keys <= BROADCAST_ROWS:
            wide = F.broadcast(wide)
        rows = _join_keys(vals, wide, keys).where(in_bracket)
        quantiles = rows.groupBy(*keys).agg(F.percentile_approx("v", grid, accuracy).alias("q"))
        r1 = (F.col("k1") - F.col("below")) / F.col("inside")
        r2 = (F.col("k2") - F.col("below")) / F.col("inside")
        lo_i = F.greatest(F.lit(0), F.floor((r1 - 2 * eps) * GRID)).cast("int") + 1
        hi_i = F.least(F.lit(GRID), F.ceil((r2 + 2 * eps) * GRID)).cast("int") + 1
        proposal = _join_keys(wide, quantiles, keys).select(
            *keys, F.element_at("q", lo_i).alias("new_lo"), F.element_at("q", hi_i).alias("new_hi")
        )
        counted = (
            _join_keys(hist, F.broadcast(proposal) if wide_keys <= BROADCAST_ROWS else proposal, keys)
            .groupBy(*keys)
            .agg(
                F.sum(F.when(F.col("v") < F.col("new_lo"), F.col("n")).otherwise(0)).alias("lt"),
                F.sum(F.when(F.col("v").between(F.col("new_lo"), F.col("new_hi")), F.col("n")).otherwise(0)).alias("mid"),
                F.count_if(F.col("v").between(F.col("new_lo"), F.col("new_hi"))).alias("mid_distinct"),
                F.first("new_lo").alias("new_lo"),
                F.first("new_hi").alias("new_hi"),
            )
        )
        updated = _join_keys(state, counted, keys, "left")
        holds = (
            F.col("lt").isNotNull()
            & (F.col("lt") < F.col("k1"))
            & (F.col("lt") + F.col("mid") >= F.col("k2"))
            & (F.col("mid_distinct") < F.col("inside_distinct"))
        )
        narrowing = F.col("lt").isNotNull()
        state = updated.select(
            *keys,
            "k1",
            "k2",
            F.when(holds, F.col("new_lo")).otherwise(F.col("lo")).alias("lo"),
            F.when(holds, F.col("new_hi")).otherwise(F.col("hi")).alias("hi"),
            F.when(holds, F.col("lt")).otherwise(F.col("below")).alias("below"),
            F.when(holds, F.col("mid")).otherwise(F.col("inside")).alias("inside"),
            # a wide key whose bracket stopped shrinking is ranked as it is
            F.when(holds, F.col("mid_distinct"))
            .when(narrowing, F.lit(0))
            .otherwise(F.col("inside_distinct"))
            .alias("inside_distinct"),
        ).checkpoint()
    bracketed = _join_keys(hist.where(F.col("v").isNotNull()), state.select(*keys, "lo", "hi", "below", "k1", "k2"), keys)
    bracketed = bracketed.where(in_bracket)
    picked = _bracket_ranks(bracketed, keys)
    all_keys = hist.select(*keys).distinct()
    out = all_keys.join(picked, on=[all_keys[k].eqNullSafe(picked[k]) for k in keys], how="left")
    return out.select(
        *[all_keys[k] for k in keys],
        ((picked["_v1"].cast("double") + picked["_v2"].cast("double")) / 2).alias(name),
    )


def approx_median(
    df: DataFrame, keys: Sequence[str], column: str, rank_error: float = 0.001, name: str = "approx_median"
) -> DataFrame:
    """Approximate median per key with a bounded rank error.

    ``percentile_approx`` keeps a mergeable quantile sketch per key (partial
    aggregation, bounded memory).  Its accuracy parameter is set ten times
    finer than ``rank_error`` so that the returned value's rank is within
    ``rank_error * n`` of the middle rank.  NULL and NaN are skipped; keys
    without values are left out.
    """
    accuracy = max(10_000, int(round(10.0 / rank_error)))
    return (
        df.where(present(df, column))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n"),
            F.percentile_approx(F.col(column), 0.5, accuracy).cast("double").alias(name),
        )
    )
