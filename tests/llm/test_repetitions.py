"""Periodic runs against a plain search over every start and period."""

import hashlib
import random

import pytest

from quayside.llm import repetitions


def plain_runs(words, least=6):
    """Every longest stretch with a period, with its smallest one."""
    best, n = {}, len(words)
    for q in range(n // 4, 0, -1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, 4 * q):
                best[i, j + q] = q
            i = max(j, i + 1)
    return sorted((s, e - s, q) for (s, e), q in best.items())


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    """Random texts over small alphabets with periodic passages, some with runs inside runs."""
    rng = random.Random(5)
    for size in range(240):
        words = rng.choices("ab" if size % 3 else "abcdefgh", k=rng.randrange(size + 1))
        for _ in range(rng.randrange(4)):
            unit = rng.choices("abxyz", k=rng.choice([1, 2, 3, 5, 8, 9, 15, 16, 17, 31, 40]))
            if rng.random() < 0.4:
                unit = unit[:3] * rng.randrange(4, 9) + unit
            passage = (unit * rng.randrange(3, 9))[: -rng.randrange(1, len(unit) + 1)]
            words[(at := rng.randrange(len(words) + 1)) : at] = passage
        yield words


def test_all_runs_are_found():
    texts = list(made_up_texts())
    found, left = repetitions.search_texts([" ".join(w).encode() for w in texts], 6)
    assert sum(map(len, found)) > 300 and max(r["period"] for runs in found for r in runs) >= 40
    for words, runs, kept in zip(texts, found, left, strict=True):
        expected = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in runs] == expected
        assert kept.decode() == plain_collapse(words, expected)


@pytest.mark.parametrize("period", [1, 7, 8, 1000, 4999])
def test_long_texts(period):
    unit = [f"w{i}" for i in range(period)]
    words = ["start", *(unit * (20_000 // period + 1))[:20_000], "end"]
    found, left = repetitions.search_texts([" ".join(words).encode()], 6)
    assert found == [[{"start": 1, "length": 20_000, "period": period}]]
    assert left[0].decode() == " ".join(["start", *unit, "end"])


def test_documents_and_digests(spark):
    # Made-up rows: missing id and text, no words, a space that parts no words, a run too short, a repeated row.
    again = "x y\n" * 4 + "z"
    rows = [(None, "a " * 6), (1, None), (2, ""), (3, " \n\t"), (4, "a\xa0b " * 6), (5, "a a a a a"), (6, again), (6, again)]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, runs string")
    out = repetitions.collapse_runs(docs)
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in out.collect()}
    assert got == {
        None: ([(0, 6, 1)], "a"), 1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([(0, 6, 1)], "a\xa0b"),
        5: ([], "a a a a a"), 6: ([(0, 8, 2)], "x y z"),
    }
    digests = repetitions.run_digests(out).collect()
    assert len(digests) == len(rows)
    by_id = {r.doc_id: r for r in digests}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(by_id[6])[1:] == (1, 0, 8, 2, 4000, sha("0,8,2\n"), sha("x y z"))
    assert tuple(by_id[1])[1:] == (0, None, None, None, None, sha(""), sha(""))
    assert repetitions.collapse_runs(docs.limit(0)).count() == 0


def test_the_most_repetitive_run_is_reported(spark):
    text = "a b " * 5 + "c " + "d " * 7 + "e " + "f " * 7
    row = repetitions.run_digests(repetitions.collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 11, 7, 1, 7000)
