"""Toxicity severity: a cumulative-link ordinal regression on sparse word features.

The model has one weight per feature and one threshold per severity grade:
P(grade >= k) = sigmoid(sum of the text's weights - threshold k).  All grades
share the weights, so scarce severe examples still teach them, and the
probabilities fall from grade to grade.  The expected severity is their sum.

Features are whole words and word beginnings, so that inflected and compounded
insults count too, each once, twice and three times or more.  They enter the
model if they are clearly commoner in toxic than in other labelled texts.  Near
copies would make chance words look typical, so one labelled text stands for all
that share a passage signature.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quayside.llm.quality import labelled_sample

GRADES = 3
REPEATS = 3
#: Lengths of the word beginnings used as features.
PIECE_LETTERS = range(3, 9)
find_words = re.compile(r"\w+").findall


def words_of(text: str | None) -> list[str]:
    return find_words((text or "").lower())


def passage_signature(words: list[str], size: int = 5) -> int:
    """Smallest hash of all runs of ``size`` words: near copies nearly always share it."""
    runs = map(" ".join, zip(*(words[i:] for i in range(min(size, len(words)) or 1)), strict=False))
    return min(map(xxh64_intdigest, runs), default=0) >> 1


class WordPieces(dict):
    """The wanted beginnings of a word, and the word itself, worked out when first asked for."""

    def __init__(self, wanted: Container[str]):
        self.wanted = wanted

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > 100_000:
            self.clear()
        pieces = {word[:n] for n in PIECE_LETTERS} | {word + "."}
        self[word] = found = tuple(p for p in pieces if p in self.wanted)
        return found


def text_features(words: list[str], pieces: WordPieces) -> set[str]:
    """``piece``, ``piece 2`` and ``piece 3`` for pieces that occur once, twice and three times or more."""
    times = Counter(chain.from_iterable(filter(None, map(pieces.__getitem__, words))))
    return {f"{p} {k}" if k > 1 else p for p, n in times.items() for k in range(1, min(n, REPEATS) + 1)}


class AnyPiece:
    def __contains__(self, piece: str) -> bool:
        return True


@dataclass
class SeverityModel:
    """Feature weights and ascending grade thresholds."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def strengths(self, texts: pd.Series) -> np.ndarray:
        pieces = WordPieces({f.split(" ")[0] for f in self.weights})
        of = lambda t: sum(self.weights.get(f, 0.0) for f in text_features(words_of(t), pieces))
        return np.array([of(t) for t in texts], "float64")

    def expected(self, strengths: np.ndarray) -> np.ndarray:
        return (1 / (1 + np.exp(self.thresholds - strengths[:, None]))).sum(axis=1)

    def toxic_from(self) -> float:
        """The expected severity at which a text is as likely toxic as not."""
        return float(self.expected(self.thresholds[:1])[0])


def fit_ordinal(features: np.ndarray, grades: np.ndarray, rows: np.ndarray, penalty: float = 0.3, rounds: int = 1500):
    """Weights and ascending thresholds that maximise the penalised ordinal likelihood, by adaptive gradient steps.

    ``features`` has one row per distinct example and ``rows`` how often it
    occurs.  The thresholds are a first one and positive gaps, so they stay in order.
    """
    at = np.arange(len(grades))
    p = np.concatenate([np.zeros(features.shape[1]), [2.0], np.zeros(GRADES - 1)])
    mean, square = np.zeros_like(p), np.zeros_like(p)
    for t in range(1, rounds + 1):
        w, gaps = p[:-GRADES], np.exp(p[1 - GRADES :])
        cuts = p[-GRADES] + np.concatenate([[0], np.cumsum(gaps)])
        reached = 1 / (1 + np.exp(np.clip(cuts - (features @ w)[:, None], -30, 30)))
        reached = np.column_stack([np.ones(len(at)), reached, np.zeros(len(at))])
        own = np.maximum(reached[at, grades] - reached[at, grades + 1], 1e-12)
        slope = reached * (1 - reached)
        low, high = rows * slope[at, grades] / own, rows * slope[at, grades + 1] / own
        by_cut = np.array([high[grades == k].sum() - low[grades == k + 1].sum() for k in range(GRADES)])
        by_gap = gaps * np.cumsum(by_cut[::-1])[::-1][1:]
        step = np.concatenate([features.T @ (low - high) - penalty * w, [by_cut.sum()], by_gap])
        mean, square = 0.9 * mean + 0.1 * step, 0.999 * square + 0.001 * step**2
        p += 0.05 * (1 - t / rounds) * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-9)
    return w, cuts


def fit_severity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 40_000, min_share: float = 0.01
) -> SeverityModel | None:
    """Fit on about ``max_rows`` labelled documents (``labels``: ``doc_id``, ``toxic`` 0 or 1).

    Labels say only whether a text is toxic.  Toxic texts get their grade, 1 to
    3, from how many features typical of toxic texts they show, parted into
    thirds.  A feature occurs in at least ``min_share`` of the toxic texts, which
    bounds their number.  Returns None without toxic examples.
    """

    @F.pandas_udf("long")
    def signature(texts: pd.Series) -> pd.Series:
        return pd.Series([passage_signature(words_of(t)) for t in texts], dtype="int64")

    def features_among(wanted: Container[str]):
        def show(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pieces = WordPieces(wanted)
            for b in batches:
                yield pd.DataFrame({"toxic": b["toxic"], "shown": [sorted(text_features(words_of(t), pieces)) for t in b["text"]]})

        return show

    sample = labelled_sample(docs, labels, "toxic", max_rows).select("text", F.col("y").cast("int").alias("toxic"))
    rows = sample.withColumn("signature", signature("text")).dropDuplicates(["toxic", "signature"]).select("toxic", "text").checkpoint()
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return None

    schema, times = "toxic int, shown array<string>", F.count(F.lit(1))
    bad = rows.where("toxic = 1").mapInPandas(features_among(AnyPiece()), schema)
    common = bad.select(F.explode("shown").alias("f")).groupBy("f").agg(times.alias("n"))
    candidates = {r.f: r.n for r in common.where(F.col("n") >= max(2, min_share * toxic)).collect()}
    shown = rows.mapInPandas(features_among({f.split(" ")[0] for f in candidates}), schema).checkpoint()
    usual = shown.where("toxic = 0").select(F.explode("shown").alias("f")).groupBy("f").agg(times.alias("n"))
    usual = {r.f: r.n for r in usual.collect()}
    ratio = {f: (n / toxic) / ((usual.get(f, 0) + 0.5) / max(clean, 1)) for f, n in candidates.items()}
    vocabulary = sorted(f for f in ratio if ratio[f] >= 8)
    if not vocabulary:
        return None

    # Equal examples are one row with a count; most clean texts show no typical feature at all.
    kept = F.array_intersect("shown", F.array(*map(F.lit, vocabulary)))
    merged = shown.groupBy("toxic", kept.alias("shown")).agg(times.alias("n")).toPandas()
    place = {f: i for i, f in enumerate(vocabulary)}
    x = np.zeros((len(merged), len(vocabulary)))
    for i, found in enumerate(merged["shown"]):
        x[i, [place[f] for f in found]] = 1
    amount, is_toxic = x.sum(axis=1), merged["toxic"].to_numpy() == 1
    parts = np.quantile(amount[is_toxic], [k / GRADES for k in range(1, GRADES)])
    grades = np.where(is_toxic, 1 + np.searchsorted(parts, amount, side="left"), 0)
    weights, thresholds = fit_ordinal(x, grades, merged["n"].to_numpy("float64"))
    return SeverityModel(dict(zip(vocabulary, weights.tolist(), strict=True)), thresholds)


def expected_severity(text: Column, model: SeverityModel | None) -> Column:
    """Expected severity, from 0 to 3, of a whole text; without a model every text gets 0."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def severity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.expected(model.strengths(batch)))

    return severity(text)


def grade_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``expected_severity``, ``severity`` (nearest grade) and ``toxic`` for every row of ``docs``.

    ``toxic`` is true where the text is at least as likely toxic as not.  Null
    and empty texts have no model words and count as clean.  Repeated rows get
    equal grades, a null ``doc_id`` is kept, other columns are ignored, and an
    empty table gives no rows.  ``options`` go to the fit.
    """
    model = fit_severity(docs, labels, **options)
    graded = docs.select("doc_id", expected_severity(F.col("text"), model).alias("expected_severity"))
    limit = model.toxic_from() if model else 1.0
    return graded.withColumn("severity", F.round("expected_severity").cast("int")).withColumn(
        "toxic", F.col("expected_severity") >= limit
    )
