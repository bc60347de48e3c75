"""Hard negatives: for an anchor and each of its positives, near rows of other labels.

Rows are compared by inner product with a vertical scan.  A block of rows is kept
column by column, and each anchor reads the columns in the order of its own largest
components, which decide most of the score.  What the unread columns can still add
lies between bounds known from the smallest and largest value of every column.  A
candidate leaves the scan as soon as its best possible score is too low, or its worst
too high, for any answer, so most rows are never read to the end and every result is
exact.

The scan runs twice: for the best rows of the anchor's own label, then, with the scores
of these positives known, for rows of other labels within a window around each.
Anchors and rows meet in blocks of bounded size; a block answers with its few best rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import shared_dir

#: Rows and anchors that meet in one task.
ROWS, ANCHORS = 8192, 512
#: Columns read between two looks at the bounds.
STEP = 8

Keep = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Columns:
    """A block of vectors, column by column, with the range of values of each column."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)
        self.read = 0

    def scan(self, anchor: np.ndarray, rows: np.ndarray, keep: Keep) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that ``keep`` never rules out, with their exact scores.

        ``keep`` takes the lowest and highest possible score of every row left.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.low, anchor * self.high], axis=0)[:, order]
        left = np.zeros((2, len(order) + 1), "int64")
        left[:, :-1] = np.cumsum(ends[:, ::-1], axis=1)[:, ::-1]
        score = np.zeros(len(rows), "int64")
        for at in range(0, len(order), STEP):
            own = order[at : at + STEP]
            for c in own:
                score += anchor[c] * self.values[c][rows]
            self.read += len(own) * len(rows)
            least, most = left[:, at + len(own)]
            stays = keep(score + least, score + most)
            rows, score = rows[stays], score[stays]
        return rows, score


def among_best(k: int) -> Keep:
    """Rows that may still be among the ``k`` best."""

    def keep(worst: np.ndarray, best: np.ndarray) -> np.ndarray:
        if len(worst) <= k:
            return np.ones(len(worst), bool)
        return best >= np.partition(worst, -k)[-k]

    return keep


def among_best_within(windows: list[tuple[int, int]], k: int) -> Keep:
    """Rows that may still be among the ``k`` best of any window (both ends included)."""

    def keep(worst: np.ndarray, best: np.ndarray) -> np.ndarray:
        stays = np.zeros(len(worst), bool)
        for low, high in windows:
            sure = worst[(worst >= low) & (best <= high)]
            limit = np.partition(sure, -k)[-k] if len(sure) >= k else low
            stays |= (best >= limit) & (worst <= high)
        return stays

    return keep


def best_first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def score_window(positive: int, low: int, high: int) -> tuple[int, int]:
    """The whole scores from ``low`` to ``high`` percent of a positive's score."""
    return -(-low * positive // 100), high * positive // 100


def usable_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id``, ``label`` and the scaled whole components ``v`` of the rows that take part, one row for each id."""
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite & (F.size(x) > 0))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    rows = good.select("vec_id", F.struct("label", whole.alias("v")).alias("row")).groupBy("vec_id").agg(F.min("row").alias("row"))
    return rows.select("vec_id", "row.label", "row.v")


def in_blocks(rows: DataFrame, anchors: DataFrame, search: Callable, schema: str, blocks: int, parts: int) -> DataFrame:
    """Let every part of the anchors meet every block of the rows: ``search(anchors, rows)`` for each meeting."""
    place = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # New columns of the same names, since the anchors are rows of the same table.
    anchors = anchors.select([F.col(c).alias(c) for c in anchors.columns])
    asked = anchors.withColumn("part", place(parts)).withColumn("block", all_of(blocks))
    stored = rows.withColumn("block", place(blocks)).withColumn("part", all_of(parts))
    return asked.groupBy("block", "part").cogroup(stored.groupBy("block", "part")).applyInPandas(search, schema)


def mine_negatives(
    vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """Hard negatives for every row that meets the SQL condition ``anchors``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Components become
    whole numbers, ``floor(scale * x)``, so that scores (inner products) are
    exact.  An anchor's positives are the ``positives`` other rows of its label
    with the highest scores.  For each of them come the best ``negatives`` rows
    of other labels whose score is ``low`` to ``high`` percent of the positive's.
    Ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows without an id, label or
    vector, and those with a missing or non-finite component or an unusual number
    of them, take no part; of rows that repeat an id the one with the smallest
    label and vector counts.  Scores must fit into 64 bits.  Other columns are
    ignored; positives without negatives in their window, and empty tables, give
    no rows.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = usable_vectors(vectors, scale).checkpoint()
    lengths = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if lengths is None:
        return spark.createDataFrame([], result)
    rows = rows.where(F.size("v") == lengths.d)
    asked = rows.where(anchors)
    blocks, parts = lengths["count"] // ROWS + 1, asked.count() // ANCHORS + 1

    def find_positives(asks: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 3), "int64")]
        if len(asks) and len(stored):
            columns, ids, labels = Columns(np.stack(stored["v"])), stored["vec_id"].to_numpy(), stored["label"].to_numpy()
            for own, label, v in zip(asks["vec_id"], asks["label"], asks["v"], strict=True):
                near, score = columns.scan(v, np.flatnonzero((labels == label) & (ids != own)), among_best(positives))
                best = best_first(ids[near], score, positives)
                found.append(np.column_stack([np.full(len(best), own), ids[near][best], score[best]]))
        return pd.DataFrame(np.concatenate(found), columns=["anchor_id", "positive_id", "positive_score"])

    ranked = lambda keys, score, id_: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), id_))
    near = in_blocks(rows, asked, find_positives, "anchor_id long, positive_id long, positive_score long", blocks, parts)
    pairs = near.withColumn("r", ranked(["anchor_id"], "positive_score", "positive_id")).where(F.col("r") <= positives).drop("r").checkpoint()

    def find_negatives(asks: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((0, 4), "int64")]
        if len(asks) and len(stored):
            columns, ids, labels = Columns(np.stack(stored["v"])), stored["vec_id"].to_numpy(), stored["label"].to_numpy()
            for own, label, v, scores in zip(asks["vec_id"], asks["label"], asks["v"], asks["scores"], strict=True):
                windows = [score_window(int(s), low, high) for s in scores]
                near, score = columns.scan(v, np.flatnonzero(labels != label), among_best_within(windows, negatives))
                for positive, (least, most) in zip(scores, windows, strict=True):
                    fits = np.flatnonzero((score >= least) & (score <= most))
                    best = fits[best_first(ids[near][fits], score[fits], negatives)]
                    found.append(np.column_stack([np.full(len(best), own), np.full(len(best), positive), ids[near][best], score[best]]))
        return pd.DataFrame(np.concatenate(found), columns=["anchor_id", "positive_score", "negative_id", "negative_score"])

    # An anchor has at most ``positives`` scores.
    scores = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    hits = in_blocks(
        rows, asked.join(scores, "vec_id"), find_negatives, "anchor_id long, positive_score long, negative_id long, negative_score long", blocks, parts
    )
    best = hits.withColumn("rank", ranked(["anchor_id", "positive_score"], "negative_score", "negative_id")).where(F.col("rank") <= negatives)
    return pairs.join(best, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
