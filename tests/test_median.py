"""Exact and approximate medians against numpy, including the bracket-narrowing path."""

import math
import random

import numpy as np
import pytest

from quayside.operators import median


def test_exact_median_narrows_brackets(spark):
    rng = random.Random(7)
    values = [float(rng.choice([rng.randint(0, 50), 17, 17, rng.random() * 1000])) for _ in range(20001)]
    values += [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    present = [v for v in values if v is not None and not math.isnan(v)]
    want = float(np.median(present))
    assert median.exact_median_value(df, "v") == want
    assert median.exact_median_value(df, "v", exact_rows=100, accuracy=200) == want
    even = df.limit(10000)
    pres = [r.v for r in even.collect() if r.v is not None and not math.isnan(r.v)]
    assert median.exact_median_value(even, "v", exact_rows=50, accuracy=100) == float(np.median(pres))


def test_exact_median_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert median.exact_median_value(df, "v") is None
    assert median.exact_median(df, "v").first()[0] is None


def test_grouped_exact_median(spark):
    rows = [("a", 1.0), ("a", 3.0), ("a", 2.0), ("a", 10.0), ("b", 5.0), ("b", float("nan")), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    got = {r.k: r.v_median for r in median.grouped_exact_median(df, ["k"], "v").collect()}
    assert got == {"a": 2.5, "b": 5.0, "c": None}


def test_approx_median_rank_error(spark):
    rng = random.Random(3)
    rows = [(k, float(rng.randint(0, 100000))) for k in range(3) for _ in range(20000)]
    df = spark.createDataFrame(rows, "k int, v double")
    for r in median.approx_median(df, ["k"], "v", 0.001).collect():
        vals = sorted(v for k, v in rows if k == r.k)
        n = len(vals)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.approx_median]
        assert r.n == n
        assert any(abs(rank - target) <= math.ceil(n / 1000) for rank in ranks)


def test_exact_median_on_a_hot_value(spark):
    rng = random.Random(5)
    values = [7.0] * 4000 + [float(rng.randint(0, 5)) for _ in range(3000)] + [float(rng.randint(9, 20)) for _ in range(3001)]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    assert median.exact_median_value(df, "v", exact_rows=10, accuracy=100) == float(np.median(values))
    skewed = [1.0] * 5000 + [2.0] * 5000
    df2 = spark.createDataFrame([(v,) for v in skewed], "v double")
    assert median.exact_median_value(df2, "v", exact_rows=10, accuracy=100) == 1.5


def test_grouped_median_narrows_wide_keys(spark):
    rng = random.Random(21)
    rows = []
    for i in range(6000):  # a hot key of continuous values
        rows.append(("hot", rng.random() * 1000))
    for i in range(301):
        rows.append(("warm", float(rng.randint(0, 40))))
    rows += [(None, 1.0), (None, 4.0), ("empty", None), ("nan", float("nan"))]
    rows += [("hot", 500.0)] * 700  # a repeated value near the middle
    df = spark.createDataFrame(rows, "k string, v double").repartition(6)
    want = {}
    for k in {r[0] for r in rows}:
        vals = [v for kk, v in rows if kk == k and v is not None and not math.isnan(v)]
        want[k] = float(np.median(vals)) if vals else None
    for exact_values in (1_000_000, 40):
        out = median.grouped_exact_median(df, ["k"], "v", "m", exact_values=exact_values, accuracy=100)
        assert {r.k: r.m for r in out.collect()} == want


@pytest.mark.parametrize("seed", [41, 42])
def test_exact_median_random_with_forced_brackets(spark, seed):
    rng = random.Random(seed)
    values = [float(rng.choice([rng.randint(0, 30), rng.gauss(100, 40)])) for _ in range(rng.randint(2000, 6000))]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    assert median.exact_median_value(df, "v", exact_rows=25, accuracy=50) == float(np.median(values))
