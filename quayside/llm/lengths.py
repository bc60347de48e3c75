"""Token totals for every context limit from one exact histogram of encoded lengths.

Documents are reduced to counts per encoded length.  Sums over the shorter and
the longer lengths then answer, for every limit at once, how many documents
fit, how many tokens there are, and how many remain after truncation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.tokens import token_count
from quayside.session import shared_dir

#: Lengths summed together before their sums are added up, so no task orders all lengths.
BLOCK = 4096


def length_histogram(docs: DataFrame, vocabulary: str, keys: Sequence[str] = (), end_tokens: int = 1) -> DataFrame:
    """Documents per encoded length (and per ``keys``): ``n_tokens``, ``documents``.

    A null or empty text has the end token alone.  Repeated rows count each; a
    null key is a group of its own.  An empty table gives no rows.  The small
    result is checkpointed, so that no later step encodes the texts again.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(*keys, token_count(F.col("text"), vocabulary, end_tokens).alias("n_tokens"))
    return sized.groupBy(*keys, "n_tokens").agg(F.count(F.lit(1)).alias("documents")).checkpoint()


def limits_table(histogram: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per occurring length, read as a context limit.

    Columns: ``keys``, ``context_limit``, ``documents`` of exactly that length,
    ``fitting`` and ``longer`` documents, ``total_tokens``, ``truncated_tokens``
    (what remains when every document is cut at the limit), ``fitting_share``.
    Limits between two occurring lengths follow from the next lower row.
    """
    block = F.floor(F.col("n_tokens") / BLOCK)
    rows = histogram.withColumn("_block", block).withColumn("_tokens", F.col("n_tokens") * F.col("documents"))
    by = lambda *more: Window.partitionBy(*[F.col(k) for k in keys], *more)
    sums = rows.groupBy(*keys, "_block").agg(F.sum("documents").alias("_d"), F.sum("_tokens").alias("_t"))
    before = by(F.lit(0)).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(
        *[F.col(k).alias(f"_{k}") for k in keys],
        F.col("_block").alias("_b"),
        F.coalesce(F.sum("_d").over(before), F.lit(0)).alias("_d_before"),
        F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_t_before"),
        F.sum("_d").over(by(F.lit(0))).alias("_d_all"),
        F.sum("_t").over(by(F.lit(0))).alias("total_tokens"),
    )
    same = F.col("_block") == F.col("_b")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    upto = by("_block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    fitting = F.col("_d_before") + F.sum("documents").over(upto)
    fitting_tokens = F.col("_t_before") + F.sum("_tokens").over(upto)
    longer = F.col("_d_all") - fitting
    return rows.join(sums, same).select(
        *keys,
        F.col("n_tokens").alias("context_limit"),
        "documents",
        fitting.alias("fitting"),
        longer.alias("longer"),
        "total_tokens",
        (fitting_tokens + longer * F.col("n_tokens")).alias("truncated_tokens"),
        (fitting / F.col("_d_all")).alias("fitting_share"),
    )


def length_quantiles(limits: DataFrame, shares: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """Exact length quantiles: the smallest length that at least each share of the documents fits."""
    picks = [F.min(F.when(F.col("fitting_share") >= q, F.col("context_limit"))).alias(f"q{q:g}") for q in shares]
    return limits.groupBy(*keys).agg(*picks)
