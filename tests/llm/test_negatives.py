"""Hard negatives against comparing every pair."""

import math

import numpy as np
import pytest

from quayside.llm import negatives

ANCHORS = "vec_id % 10 = 0"
SCHEMA = "vec_id long, embedding array<float>, label int"


def brute(rows, positives=5, count=10):
    """Every (anchor, positive, rank, negative, scores), from all inner products."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    for a, (own, v) in sorted(whole.items()):
        if a % 10 == 0:
            score = {i: sum(x * y for x, y in zip(v, w, strict=True)) for i, (_, w) in whole.items() if i != a}
            order = sorted(score, key=lambda i: (-score[i], i))
            for p in [i for i in order if whole[i][0] == own][:positives]:
                fits = [i for i in order if whole[i][0] != own and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
                yield from ((a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(fits[:count]))


def mined(spark, rows, **options):
    return sorted(map(tuple, negatives.mine_negatives(spark.createDataFrame(rows, SCHEMA), ANCHORS, **options).collect()))


@pytest.mark.parametrize("block", [8192, 64])
def test_all_negatives_are_exact(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "ROWS", block)
    monkeypatch.setattr(negatives, "ANCHORS", max(16, block // 16))
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 24)) / 4
    vectors = [(centres[i % 6] + rng.normal(size=24) / 8).astype("f4").tolist() for i in range(600)]
    vectors[500:560] = [vectors[3]] * 60  # a mass of copies, with ties all over
    rows = [(i, v, (i // 7) % 4) for i, v in enumerate(vectors)]
    expected = sorted(brute(rows))
    assert len(expected) > 1000 and mined(spark, rows) == expected


def test_candidates_leave_early():
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(4000, 64)) * np.geomspace(200, 2, 64)).astype("int64")
    block, anchor = negatives.Columns(vectors), vectors[0]
    left, score = block.scan(anchor, np.arange(1, 4000), negatives.among_best(5))
    exact = vectors[1:] @ anchor
    best = np.sort(exact)[-5:]
    assert set(np.flatnonzero(exact >= best[0]) + 1) <= set(left) and set(best) <= set(score)
    assert block.read < 0.5 * 64 * 4000


def test_odd_rows(spark):
    # Made-up vectors: missing id, label, vector or part, non-finite, of another length, repeated, and a repeated id.
    nan, inf = float("nan"), float("inf")
    good = [(0, [1.0, 0.0], 1), (1, [0.9, 0.1], 1), (2, [0.5, 0.2], 2), (3, [0.5, 0.2], 3), (10, [0.0, 0.0], 1)]
    odd = [(None, [0.5, 0.5], 2), (20, [0.5, 0.5], None), (30, None, 2), (40, [None, 0.5], 2), (50, [nan, 0.5], 2), (60, [inf, 0.5], 2), (70, [0.5], 2)]
    rows = [*good, *odd, good[2], (2, [0.6, 0.2], 2), (80, [], 2)]
    expected = sorted(brute(good))
    assert mined(spark, rows) == expected and {r[0] for r in expected} == {0, 10}
    named = spark.createDataFrame([(*r, 7) for r in good], SCHEMA + ", positive_id int")
    assert sorted(map(tuple, negatives.mine_negatives(named, ANCHORS).collect())) == expected
    assert mined(spark, odd) == [] and negatives.mine_negatives(named.limit(0), ANCHORS).count() == 0
