"""Global positions, top-n and bottom-n against a pandas sort."""

import random

from quayside.operators import ordering


def test_with_position_matches_pandas(spark):
    rng = random.Random(11)
    rows = [(i, rng.choice(["a", "A", " a", "b ", None]), rng.choice([1, 2, None])) for i in range(3000)]
    df = spark.createDataFrame(rows, "row_no long, s string, n int").repartition(7)
    keys = [("s", True), ("n", True), ("row_no", True)]
    got = {r.row_no: r.pos for r in ordering.with_position(df, keys, num_partitions=4).collect()}
    pdf = df.toPandas().sort_values(["s", "n", "row_no"], na_position="last", kind="mergesort")
    want = {int(rn): i + 1 for i, rn in enumerate(pdf.row_no)}
    assert got == want


def test_head_rows_desc_nulls_last(spark):
    rows = [("1", None), ("2", 5), ("3", 7), ("4", 7)]
    df = spark.createDataFrame(rows, "id string, d int")
    out = ordering.head_rows(df, [("d", False), ("id", True)], 3).collect()
    assert [(r.pos, r.id) for r in out] == [(1, "3"), (2, "4"), (3, "2")]
    assert ordering.head_rows(df, [("d", False), ("id", True)], 10).count() == 4


def test_head_and_tail_follow_a_model_on_random_rows(spark):
    rng = random.Random(31)
    rows = [(i, rng.choice([None, 1, 2, 3]), rng.choice([None, "x", "y"])) for i in range(300)]
    df = spark.createDataFrame(rows, "i long, a int, b string").repartition(4)
    keys = [("a", False), ("b", True), ("i", True)]

    def sort_key(r):
        a, b, i = r[1], r[2], r[0]
        return ((a is None, -(a or 0)), (b is None, b or ""), i)

    model = sorted(rows, key=sort_key)
    head = [(r.pos, r.i) for r in ordering.head_rows(df, keys, 7).collect()]
    assert head == [(p + 1, r[0]) for p, r in enumerate(model[:7])]
    tail = [(r.pos, r.i) for r in ordering.tail_rows(df, keys, 5).collect()]
    assert tail == [(p + 1, r[0]) for p, r in enumerate(model[-5:])]
