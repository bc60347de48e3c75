"""Quality scores: ridge regression on random Fourier features of document statistics.

Each document is described by a few statistics of its whole text.  Cosines of
random projections of them approximate a Gaussian kernel, so a linear fit on
the cosines is a smooth non-linear one on the statistics.  The fit needs only
sums over rows (the normal equations), which every partition adds up for
itself.  Isotonic regression on scores of rows left out of the fit turns the
raw scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
#: Steps of the score scale on which calibration counts rows; keeps it one small table at any size.
STEPS = 1000

_upper, _lower, _digit, _space = (np.array([t(chr(b)) for b in range(128)] + [False] * 128) for t in (str.isupper, str.islower, str.isdigit, str.isspace))
_mark = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])


def text_statistics(text: str | None) -> list[float]:
    """Length, word, repetition and character-class figures of a whole text; all zero but the first for an empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * 15
    n, size = len(words), len(data)
    seen = np.bincount(np.frombuffer(data, "u1"), minlength=256)
    share = lambda kind: float(seen[kind].sum()) / size
    lengths = np.fromiter(map(len, words), "int64")
    lines = [x for x in data.split(b"\n") if x.strip()]
    common = Counter(words).most_common(1)[0][1]
    marks = seen[_mark]
    entropy = seen[seen > 0] / size
    return [
        np.log1p(n), np.log1p(n / len(lines)), lengths.mean(), lengths.std(),
        len(set(words)) / n * np.log1p(n), common / n, sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines), share(_upper), share(_lower), share(_digit), share(_mark),
        float(marks.max()) / size, share(_space), float(-(entropy * np.log(entropy)).sum()),
    ]


@dataclass
class QualityModel:
    """Everything a score needs: feature scaling, projections, weights and the calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    probability: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, z, np.ones((len(z), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.features(stats) @ self.weights, self.raw, self.probability)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares: neighbours out of order are pooled."""
    blocks: list[list[float]] = []
    for v, w in zip(values, weights, strict=True):
        blocks.append([v, w, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v2, w2, n2 = blocks.pop()
            v1, w1, n1 = blocks[-1]
            blocks[-1] = [(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` labelled texts at most, picked by a hash of their id: ``doc_id``, ``text``, ``y``."""
    given = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("y"))
    share = min(1.0, max_rows / max(1, given.count()))
    picked = given.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    # At most about max_rows ids and labels: the texts stay where they are.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 100_000, waves: int = 192, ridge: float = 1e-3, seed: int = 7
) -> QualityModel | None:
    """Fit on about ``max_rows`` labelled documents (``labels``: ``doc_id``, ``quality`` 0 or 1).

    Only these rows are bounded; every text is read whole.  Returns None when
    no document has a label.
    """

    def statistics(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"fold": b["fold"], "y": b["y"], "stats": [text_statistics(t) for t in b["text"]]})

    sample = labelled_sample(docs, labels, "quality", max_rows)
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int").alias("fold")
    rows = sample.select("text", fold, F.col("y").cast("double")).mapInPandas(
        statistics, "fold int, y double, stats array<double>"
    ).checkpoint()

    size = len(text_statistics("a"))
    cells = [F.col("stats")[i] for i in range(size)]
    moments = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in cells], *[F.stddev_pop(c) for c in cells]).first()
    if not moments[0]:
        return None
    mean, spread = np.array(moments[1 : size + 1]), np.array(moments[size + 1 :])
    rng = np.random.default_rng(seed)
    model = QualityModel(
        mean, np.where(spread > 1e-9, spread, 1), rng.normal(size=(size, waves)) * 0.35, rng.uniform(0, 2 * np.pi, waves)
    )
    width = waves + size + 1

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, width, width + 1))
        for b in batches:
            x = model.features(np.stack(b["stats"]))
            for k in range(FOLDS):
                own = (b["fold"] == k).to_numpy()
                sums[k] += x[own].T @ np.column_stack([x[own], b["y"][own]])
        yield pd.DataFrame({"sums": [sums.tobytes()]})

    # One row per partition; a bounded sample fills a bounded number of them.
    parts = rows.coalesce(8).mapInPandas(normal_equations, "sums binary").collect()
    folds = sum(np.frombuffer(p.sums).reshape(FOLDS, width, width + 1) for p in parts)
    total, n = folds.sum(axis=0), moments[0]
    solve = lambda s: np.linalg.solve(s[:, :width] + ridge * n * np.eye(width) / width, s[:, width])
    left_out, model.weights = [solve(total - f) for f in folds], solve(total)

    def unseen_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            raw = (model.features(np.stack(b["stats"])) * np.stack([left_out[k] for k in b["fold"]])).sum(axis=1)
            yield pd.DataFrame({"step": np.clip(np.round(raw * STEPS), -STEPS, 2 * STEPS).astype("int32"), "y": b["y"]})

    curve = rows.mapInPandas(unseen_scores, "step int, y double").groupBy("step").agg(F.avg("y"), F.count("y"))
    steps = np.array(sorted(tuple(r) for r in curve.collect()))
    fitted = isotonic(steps[:, 1], steps[:, 2])
    # Ties in the curve stay ties; a trace of the raw score keeps the order inside a step.
    model.raw = steps[:, 0] / STEPS
    model.probability = np.clip(fitted * 0.998 + 0.002 * (model.raw + 1) / 3, 0, 1)
    return model


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """Probability, from 0 to 1, that a text is good; without a model every text gets 1."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.score(np.array([text_statistics(t) for t in batch]).reshape(len(batch), -1)))

    return score(text)


def score_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from a score of 0.5) for every row of ``docs``.

    Null and empty texts are scored like any text, by statistics of zero.
    Repeated rows get equal scores, a null ``doc_id`` is kept, other columns are
    ignored, and an empty table gives no rows.  ``options`` go to the fit.
    """
    model = fit_quality(docs, labels, **options)
    scored = docs.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
