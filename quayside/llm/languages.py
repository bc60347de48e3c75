"""Language identification with a string kernel.

Two texts are alike by the letter sequences of one to five bytes that both hold, as a
share of those that each holds (a blended-spectrum presence kernel).  Labelled texts are
compared with a few landmark texts of every language only; scaled by the landmarks' own
likeness, these comparisons stand in for the whole kernel (the Nyström method).  Ridge
regression then learns one score for each language against the rest, from sums that
every partition adds up for itself.

The kernel is a product of presence vectors, so landmarks and weights multiply out to
one table of sequence weights, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 5
#: Sequences are told apart by a hash of this many bits.
HASH_BITS = 18
#: Texts scored by one matrix product, and bytes of a text read at a time.
ROWS, BLOCK = 64, 1 << 20
UNKNOWN = "und"

find_letter = re.compile(r"[^\W\d_]").search
_letters = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], "uint64")


def sequences(text: str) -> Iterator[np.ndarray]:
    """Hashes of all letter sequences of a text, with repeats; other ASCII characters count as spaces."""
    data = _letters[np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), "u1")]
    for at in range(0, len(data), BLOCK):
        block = data[at : at + BLOCK + LONGEST - 1]
        code = np.zeros(len(block) + 1, "uint64")
        for n in range(min(LONGEST, len(block))):
            code = (code[:-1] << np.uint64(8)) | block[n:]
            yield (code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)


@dataclass
class SequenceTable:
    """The sequences that a model knows: their column by hash; the last column takes all others."""

    column: np.ndarray
    size: int

    def presence(self, texts: list[str]) -> np.ndarray:
        """One row per text with equal entries for the sequences it holds, scaled to length one."""
        held = np.zeros((len(texts), self.size + 1), "float32")
        for row, text in zip(held, texts, strict=True):
            for hashes in sequences(text):
                row[self.column[hashes]] = 1
        held = held[:, :-1]
        return held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


@dataclass
class Landmarks:
    """The landmark texts as packed bits, one for each sequence of the table."""

    table: SequenceTable
    bits: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.sqrt(np.maximum(np.bitwise_count(self.bits).sum(axis=1), 1))

    def kernel(self) -> np.ndarray:
        """Likeness of every landmark to every other."""
        common = np.array([np.bitwise_count(self.bits & own).sum(axis=1) for own in self.bits])
        return common / np.outer(self.lengths(), self.lengths())

    def presence(self, at: slice) -> np.ndarray:
        """Scaled presence of the sequences in some landmarks, as ``SequenceTable.presence`` has it for texts."""
        held = np.unpackbits(self.bits[at], axis=1, count=self.table.size)
        return held / self.lengths()[at, None].astype("float32")


@dataclass
class LanguageModel:
    """Known sequences, the weight of each for every language, and the languages."""

    table: SequenceTable
    weights: np.ndarray
    base: np.ndarray
    languages: list[str]

    def score(self, texts: list[str]) -> np.ndarray:
        """From 0 to 1 for every text and language."""
        return np.clip((1 + self.table.presence(texts) @ self.weights + self.base) / 2, 0, 1)


def labelled_texts(docs: DataFrame, sizes: dict[str, int], rows: int, salt: str) -> DataFrame:
    """About ``rows`` texts of every language at most, picked by a hash of their id: ``text``, ``lang``."""
    limits = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(min(1.0, rows / n) * (1 << 30)))])
    luck = F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1 << 30))
    return docs.where(F.col("text").isNotNull() & (luck < limits[F.col("lang")])).select("text", "lang")


def fit_languages(
    docs: DataFrame, rows: int = 2_000, landmarks: int = 240, ridge: float = 1e-3
) -> LanguageModel | None:
    """Fit on about ``rows`` texts of each language of ``docs`` (``doc_id``, ``text``, ``lang``).

    About ``landmarks`` texts in all, and at least four of each language, are
    landmarks.  Only these samples are bounded; every text is read whole.
    Returns None when no document has both text and language.
    """
    known = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    # One number per language; a model holds as many weights for each.
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().orderBy("lang").collect()}
    if not sizes:
        return None
    names = list(sizes)

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            marks = np.zeros((len(b), 1 << HASH_BITS), bool)
            for row, text in zip(marks, b["text"], strict=True):
                for hashes in sequences(text):
                    row[hashes] = True
            yield pd.DataFrame({"marks": [np.packbits(row).tobytes() for row in marks]})

    each = max(4, landmarks // len(names))
    chosen = labelled_texts(known, sizes, each, "landmark").mapInPandas(held, "marks binary").collect()
    if not chosen:
        chosen = known.limit(each).select("text", "lang").mapInPandas(held, "marks binary").collect()
    marks = np.array([np.frombuffer(r.marks, "u1") for r in sorted(chosen)])
    # A sequence that one landmark alone holds says nothing about the likeness of landmarks.
    shared = np.flatnonzero(sum(np.unpackbits(m).astype("int64") for m in marks) >= min(2, len(marks)))
    column = np.full(1 << HASH_BITS, len(shared), "int32")
    column[shared] = np.arange(len(shared))
    stones = Landmarks(SequenceTable(column, len(shared)), np.array([np.packbits(np.unpackbits(m)[shared]) for m in marks]))
    values, vectors = np.linalg.eigh(stones.kernel())
    good = values > 1e-6 * values.max()
    project = vectors[:, good] / np.sqrt(values[good])
    width, classes = project.shape[1] + 1, np.array(names, object)
    # Every language weighs about the same, however many of its texts were picked.
    share = np.array([1 / min(n, rows) / len(names) for n in sizes.values()])

    def normal_equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, others = np.zeros((width, width + len(names))), stones.presence(slice(None)).T
        for b in batches:
            for at in range(0, len(b), ROWS):
                part = b.iloc[at : at + ROWS]
                own = part["lang"].to_numpy()[:, None] == classes
                x = np.column_stack([stones.table.presence(part["text"].tolist()) @ others @ project, np.ones(len(part))])
                sums += (x * (own @ share)[:, None]).T @ np.column_stack([x, np.where(own, 1, -1)])
        yield pd.DataFrame({"sums": [sums.tobytes()]})

    # One row per partition; a bounded sample fills a bounded number of them.
    sample = labelled_texts(known, sizes, rows, "fit")
    parts = sample.coalesce(8).mapInPandas(normal_equations, "sums binary").collect()
    sums = sum(np.frombuffer(p.sums).reshape(width, -1) for p in parts)
    solved = np.linalg.solve(sums[:, :width] + ridge * np.eye(width) / width, sums[:, width:])
    by_landmark = (project @ solved[:-1]).astype("float32")
    weights = sum(stones.presence(slice(i, i + 1)).T @ by_landmark[i : i + 1] for i in range(len(marks)))
    return LanguageModel(stones.table, weights, solved[-1], names)


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct of the likeliest language of a whole text, ``lang_pred``, and its ``score`` from 0 to 1."""

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            names, scores = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            worded = np.flatnonzero([model is not None and t is not None and find_letter(t) is not None for t in batch])
            for at in range(0, len(worded), ROWS):
                own = worded[at : at + ROWS]
                found = model.score(batch.iloc[own].tolist())
                best = found.argmax(axis=1)
                names[own], scores[own] = np.array(model.languages, object)[best], found.max(axis=1)
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return guess(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``, learnt from ``labelled``.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``; rows without text or
    language teach nothing.  Texts that are null or hold no letter, and all texts
    when there is nothing to learn from, get the language ``und`` and score 0.
    Repeated rows get equal results, a null ``doc_id`` is kept, other columns are
    ignored, and an empty table gives no rows.  ``options`` go to the fit.
    """
    model = fit_languages(labelled, **options)
    return docs.select("doc_id", language_of(F.col("text"), model).alias("found")).select("doc_id", "found.lang_pred", "found.score")
