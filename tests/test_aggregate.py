"""Grouped operators on a hand-built table with nulls, the sentinel and repeated keys."""

import pandas as pd
import pytest

from quayside.operators import aggregate, columns, median, ordering

ROWS = [
    (1, "a", "x", 1, 1, None, "p"),
    (2, "a", "x", 1, 1, 48, None),
    (3, "a", "x", 1, 2, 10, "q"),
    (4, "b", "y", 2, 1, 30, "r"),
    (5, None, "y", 3, 1, 20, "s"),
]
SCHEMA = "seq int, field1 string, field2 string, field3 int, field4 int, field5 int, field6 string"
KEY4 = ["field1", "field2", "field3", "field4"]


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_drop_duplicates_keeps_first_whole_row(df):
    out = aggregate.drop_duplicates(df, KEY4, "seq")
    assert sorted(r.seq for r in out.collect()) == [1, 3, 4, 5]
    assert out.columns == df.columns


def test_group_first_takes_values_from_different_rows(df):
    out = {tuple(r[:4]): r for r in aggregate.group_first(df, KEY4, "seq", ["field5", "field6"]).collect()}
    assert (out[("a", "x", 1, 1)].field5, out[("a", "x", 1, 1)].field6) == (48, "p")
    assert len(out) == 4
    assert aggregate.group_first(df, KEY4, "seq", drop_null_keys=True).count() == 3


def test_group_multi_agg(df):
    spec = {"field5": ["min", "max", "first", "last"], "field6": ["count"]}
    row = aggregate.group_multi_agg(df, ["field1", "field2", "field3"], spec, "seq").where("field1 = 'a'").first()
    assert (row.field5_min, row.field5_max, row.field5_first, row.field5_last, row.field6_count) == (10, 48, 48, 10, 2)


def test_medians(df):
    assert median.exact_median_value(df, "field5") == 25.0
    cleaned = columns.replace_values(df, "field5", 48)
    assert aggregate.missing_counts(cleaned, ["field5"]).first().missing == 2
    assert median.exact_median_value(cleaned, "field5") == 20.0


def test_tail_resorts_on_all_keys(df):
    out = ordering.tail_rows(df, [("field3", True), ("field5", True), ("seq", True)], 2).collect()
    assert [(r.pos, r.seq) for r in out] == [(1, 4), (2, 5)]


def test_collect_values_sorted_with_duplicates_and_empty_groups(spark):
    rows = [("k", 3), ("k", 1), ("k", 3), ("e", None), (None, 2)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {r.k: r.values for r in aggregate.collect_values(df, ["k"], "v").collect()}
    assert got == {"k": [1, 3, 3], "e": [], None: [2]}


def test_describe_and_shape(spark):
    df = spark.createDataFrame([(1, 2.0), (3, float("nan")), (None, 4.0)], "a int, b double")
    stats = {r.column_name: r for r in aggregate.describe_columns(df, ["a", "b"]).collect()}
    ref = pd.Series([1, 3])
    assert stats["a"]["count"] == 2 and stats["a"].mean == 2.0 and stats["a"].stddev == pytest.approx(ref.std())
    assert stats["b"]["count"] == 2 and stats["b"].max == 4.0
    single = aggregate.describe_columns(spark.createDataFrame([(5,)], "a int"), ["a"]).first()
    assert single.stddev is None
    shape = aggregate.table_shape(df).first()
    assert (shape.row_count, shape.column_count) == (3, 2)


def test_group_sum_count_skips_nan_but_counts_rows(spark):
    df = spark.createDataFrame([(1, 2.5), (1, float("nan")), (1, None), (2, None)], "k int, p double")
    got = {r.k: (r.p_sum, r.row_count) for r in aggregate.group_sum_count(df, ["k"], "p").collect()}
    assert got == {1: (2.5, 3), 2: (None, 1)}


def test_reducers_native_and_python_agree(spark):
    from quayside.operators.reducers import apply_reducer, weighted_median

    rows = [("a", 1.0), ("a", 3.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("c", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    native = {r.k: r.m for r in apply_reducer(df, ["k"], "v", "median", "m").collect()}
    python = {r.k: r.m for r in apply_reducer(df, ["k"], "v", weighted_median, "m").collect()}
    assert native == python == {"a": 3.0, "b": 5.0, "c": None}
    spread = apply_reducer(df, ["k"], "v", lambda v, n: float(v.max() - v.min()), "m")
    assert {r.k: r.m for r in spread.collect()} == {"a": 9.0, "b": 0.0, "c": None}


def test_grouped_operators_follow_a_model_on_random_rows(spark):
    import random

    rng = random.Random(23)
    rows = [
        (i, rng.choice(["a", "A", None]), rng.choice([1, 2, None]), rng.choice([None, 5, 7, 48]), rng.choice([None, "", "p", "q"]))
        for i in range(400)
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "o int, k1 string, k2 int, v int, w string").repartition(5)
    groups = {}
    for row in sorted(rows):
        groups.setdefault((row[1], row[2]), []).append(row)

    dedup = {(r.k1, r.k2): r.o for r in aggregate.drop_duplicates(df, ["k1", "k2"], "o").collect()}
    assert dedup == {k: g[0][0] for k, g in groups.items()}

    first = {(r.k1, r.k2): (r.v, r.w) for r in aggregate.group_first(df, ["k1", "k2"], "o", ["v", "w"]).collect()}
    pick = lambda g, c: next((x[c] for x in g if x[c] is not None), None)
    assert first == {k: (pick(g, 3), pick(g, 4)) for k, g in groups.items()}

    spec = {"v": ["min", "max", "first", "last"], "w": ["count"]}
    multi = {(r.k1, r.k2): tuple(r)[2:] for r in aggregate.group_multi_agg(df, ["k1", "k2"], spec, "o").collect()}
    model = {}
    for k, g in groups.items():
        vs = [x[3] for x in g if x[3] is not None]
        model[k] = (min(vs, default=None), max(vs, default=None), vs[0] if vs else None, vs[-1] if vs else None,
                    sum(x[4] is not None for x in g))
    assert multi == model

    arrays = {(r.k1, r.k2): r.values for r in aggregate.collect_values(df, ["k1", "k2"], "v").collect()}
    assert arrays == {k: sorted(x[3] for x in g if x[3] is not None) for k, g in groups.items()}
