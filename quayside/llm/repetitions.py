"""Periodic runs: passages in which the same words come round again and again.

A run is a longest possible stretch of words with a smallest period ``q`` (words
``q`` apart are equal) that holds the period four times or more.  Runs are found
with string synchronising sets, at one scale for each power of two:

* every window of ``span`` words has a hash, and a place is selected if the
  smallest hash within ``span`` places stands at either end.  That depends on the
  next ``2 * span`` words alone, so a run selects equal places in every period;
* neighbouring selected places with equal words ahead propose their distance as a
  period, which is then extended to both sides as far as words agree;
* windows inside a run of a much smaller period would all be selected, so they are
  left out.  Their runs are known by then: scales rise, and the smallest periods are
  found beforehand by comparing each word with the ones close behind it.

Work grows with the number of words times the number of scales.  Texts are joined
into one sequence with a word of its own between them, so short ones cost little.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Periods a run holds at least; the scales below rely on it.
TIMES = 4
#: Periods below this are found by comparing words directly.
SMALL = 8
#: Bytes of text searched together in one sequence (a longer text is searched alone).
CHUNK_BYTES = 1 << 20
NEVER = np.uint64(2**64 - 1)


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of windows of twice the length from those of their halves."""
    mixed = (left ^ (left >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + right
    return (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)


def window_hashes(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of all windows of 1, 2, 4, ... words, up to the length ``longest``."""
    first = words.astype("uint64")
    levels = [join_hashes(first, first)]
    while 2 << len(levels) - 1 <= longest:
        half = 1 << len(levels) - 1
        levels.append(join_hashes(levels[-1][:-half], levels[-1][half:]))
    return levels


def equal_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from the places ``a`` and later places ``b`` on, or before them."""
    count = np.zeros(len(a), "int64")
    for k in reversed(range(len(levels))):
        size, hashes = 1 << k, levels[k]
        x, y = (a - count - size, b - count - size) if back else (a + count, b + count)
        inside = (x >= 0) & (y < len(hashes))
        same = hashes[np.where(inside, x, 0)] == hashes[np.where(inside, y, 0)]
        count += size * (inside & same)
    return count


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values, from running minima of blocks of that width."""
    blocks = np.full((-(-len(values) // width), width), NEVER)
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the half-open ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def synchronising_places(hashes: np.ndarray, span: int, runs: np.ndarray) -> np.ndarray:
    """Selected places of the scale ``span``; windows inside the given runs of much smaller periods never select."""
    start, end, period = runs.T
    dense = (period * TIMES <= span) & (end - start >= span)
    if dense.any():
        hashes = np.where(covered(len(hashes), start[dense], end[dense] - span + 1), NEVER, hashes)
    low = sliding_min(hashes, span + 1)
    return np.flatnonzero(((hashes[:-span] == low) | (hashes[span:] == low)) & (low < NEVER))


def small_periods(words: np.ndarray) -> Iterator[np.ndarray]:
    """Start, end and period of the stretches with a period below ``SMALL``."""
    for p in range(1, min(SMALL, len(words))):
        same = np.zeros(len(words) - p + 2, "int8")
        same[1:-1] = words[:-p] == words[p:]
        start, end = np.flatnonzero(np.diff(same)).reshape(-1, 2).T
        long = end - start >= (TIMES - 1) * p
        yield np.column_stack([start[long], end[long] + p, np.full(long.sum(), p)])


def distinct_runs(found: list[np.ndarray]) -> np.ndarray:
    """Each stretch once, with its smallest period, ordered by start and then period."""
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Start, end and smallest period of every run in a sequence of word numbers; none is over ``longest`` words."""
    runs = distinct_runs([np.empty((0, 3), "int64"), *small_periods(words)])
    levels = window_hashes(words, longest)
    for k in range(SMALL.bit_length() - 1, len(levels) - 2):  # a run of this scale has at least 4 * span words
        span = 1 << k
        places = synchronising_places(levels[k], span, runs)
        ahead = levels[k + 1][places]
        order = np.argsort(ahead, kind="stable")
        a, b, ahead = places[order[:-1]], places[order[1:]], ahead[order]
        near = (ahead[1:] == ahead[:-1]) & (b - a >= span) & (b - a < 2 * span)
        a, b = a[near], b[near]
        start, end = a - equal_words(levels, a, b, back=True), b + equal_words(levels, a, b)
        long = end - start >= TIMES * (b - a)
        runs = distinct_runs([runs, np.column_stack([start, end, b - a])[long]])
    return runs


def search_texts(texts: list[bytes | None], least_words: int) -> tuple[list[list[dict]], list[bytes]]:
    """Runs of each text, and each text with the repeats of its runs taken out."""
    split = [(t or b"").split() for t in texts]  # bytes: ASCII white space only
    number = defaultdict(lambda: len(number))
    joined = np.empty(sum(map(len, split)) + len(split), "int64")
    firsts, at = np.empty(len(split), "int64"), 0
    for i, words in enumerate(split):
        joined[at] = -i - 1
        firsts[i] = at = at + 1
        joined[at : at + len(words)] = list(map(number.__getitem__, words))
        at += len(words)

    runs = find_runs(joined, max(map(len, split), default=0))
    runs = runs[runs[:, 1] - runs[:, 0] >= least_words]
    keep = ~covered(len(joined), runs[:, 0] + runs[:, 2], runs[:, 1])
    spans: list[list[dict]] = [[] for _ in split]
    for i, (start, end, period) in zip((np.searchsorted(firsts, runs[:, 0], "right") - 1).tolist(), runs.tolist(), strict=True):
        spans[i].append({"start": start - int(firsts[i]), "length": end - start, "period": period})
    left = [
        b" ".join(compress(words, keep[first : first + len(words)].tolist()) if own else words)
        for words, first, own in zip(split, firsts.tolist(), spans, strict=True)
    ]
    return spans, left


def chunks(texts: list[bytes | None]) -> Iterator[list[bytes | None]]:
    """The texts in order, in lists of about ``CHUNK_BYTES``."""
    chunk, size = [], 0
    for t in texts:
        if chunk and size + len(t or b"") > CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
        chunk.append(t)
        size += len(t or b"")
    if chunk:
        yield chunk


def collapse_runs(docs: DataFrame, least_words: int = 6) -> DataFrame:
    """Periodic runs of every document, and its words without their repeats.

    Returns ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words,
    ordered by start and then period; words are numbered from 0) and
    ``collapsed``: the words joined by single spaces, less those that any run of
    at least ``least_words`` words holds after its first period.

    Words are parted by ASCII white space and compared byte by byte.  Null and
    empty texts have no runs and collapse to an empty text.  Repeated rows come
    back repeated, a null ``doc_id`` is kept, other columns are ignored, and an
    empty table gives no rows.
    """
    span = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(batch.column("text").to_pylist()):
                runs, left = search_texts(texts, least_words)
                ids = batch.column("doc_id").slice(at, len(texts))
                columns = [ids, pa.array(runs, pa.list_(span)), pa.array(left, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "collapsed"])
                at += len(texts)

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(search, f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One comparable row per document of ``collapse_runs``: its most repetitive run and checksums of all it found.

    Returns ``doc_id``, ``n_runs``, the ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of length / period) of the run that holds its
    period most often (null without runs), ``runs_sha256`` and ``collapsed_sha256``.
    """
    order = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("e"), r["start"].alias("s"), r["period"].alias("p"), r.alias("run")))
    best = F.get(F.array_sort(order), F.lit(0))["run"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return found.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
