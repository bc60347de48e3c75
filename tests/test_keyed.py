"""Keyed writes on small catalog tables."""

import pytest
from pyspark.sql import functions as F

from quayside.operators import keyed
from quayside.plans import maintenance
from quayside.session import new_database


@pytest.fixture()
def db(spark):
    yield new_database(spark, "keyed")


def target(spark, db):
    spark.createDataFrame([("1", "a")], "k string, v string").write.saveAsTable(f"{db}.t")
    return f"{db}.t"


ARRIVALS = [(1, "1", "b"), (2, "2", "c"), (3, "2", "d"), (4, None, "e"), (3, "2", "d")]


def test_upsert_last_wins_and_rejects_null_keys(spark, db):
    t = target(spark, db)
    arrivals = spark.createDataFrame(ARRIVALS, "seq long, k string, v string")
    out = keyed.upsert(spark, t, arrivals, "k", "seq", f"{db}.rejects")
    assert sorted(tuple(r) for r in out.collect()) == [("1", "b"), ("2", "d")]
    rejects = spark.table(f"{db}.rejects").collect()
    assert [(r.v, r.reason) for r in rejects] == [("e", "null key")]
    again = keyed.upsert(spark, t, arrivals, "k", "seq")
    assert sorted(tuple(r) for r in again.collect()) == [("1", "b"), ("2", "d")]


def test_upsert_reads_its_updates_once(spark, db):
    t, read = target(spark, db), spark.sparkContext.accumulator(0)
    # Replays, rows without a key or an order, and two latest rows of one key that differ.
    rows = [
        (9, 1, "1", "b"), (8, 2, None, "e"), (8, 2, None, "e"), (7, 3, None, "e"), (6, None, None, "f"), (6, None, None, "f"),
        (5, None, "2", "x"), (4, 4, "2", "c"), (3, 5, "3", "y"), (2, 5, "3", "z"), (1, 6, "4", None), (0, 5, "4", "old"),
    ]

    def counted(row):
        read.add(1)
        return row

    updates = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3).map(counted), "batch int, seq long, k string, v string")
    out = keyed.upsert(spark, t, updates, "k", "seq", f"{db}.rejects")
    assert read.value == len(rows)
    assert sorted(tuple(r) for r in out.collect()) == [("1", "b"), ("2", "c"), ("3", "z"), ("4", None)]
    rejects = spark.table(f"{db}.rejects")
    assert rejects.columns == ["batch", "seq", "k", "v", "reason"]
    assert {tuple(r) for r in rejects.collect()} == {(8, 2, None, "e", "null key"), (7, 3, None, "e", "null key"), (6, None, None, "f", "null key")}
    assert rejects.count() == 3


def test_small_upsert_leaves_other_partitions_alone(spark, db):
    t = f"{db}.parted"
    rows = spark.range(1000).select(F.lit("old").alias("v"), F.col("id").cast("string").alias("k"))
    keyed.create_keyed_table(spark, t, rows, "k", 16)
    before = set(spark.table(t).inputFiles())
    arrivals = spark.createDataFrame([(1, "new", "7"), (2, "newer", "7"), (3, None, "1000"), (4, "x", None)], "seq long, v string, k string")
    for _ in range(2):
        out = keyed.upsert(spark, t, arrivals, "k", "seq")
        assert out.columns == ["v", "k"]
        assert {r.k: r.v for r in out.collect()} == {str(n): "old" for n in range(1000)} | {"7": "newer", "1000": None}
        assert out.count() == 1001
    parts = lambda files: {f.split("key_part=")[1].split("/")[0] for f in files}
    after = set(spark.table(t).inputFiles())
    assert 1 <= len(parts(before - after)) <= 2 and parts(before - after) == parts(after - before)
    assert keyed.upsert(spark, t, arrivals.limit(0), "k", "seq").count() == 1001
    assert set(spark.table(t).inputFiles()) == after
    replaced = keyed.replace_by_key(spark, t, spark.createDataFrame([("z", "8")], "v string, k string"), "k")
    assert {tuple(r) for r in replaced.where("v = 'z' OR k IN ('7', '8')").collect()} == {("z", "8"), ("newer", "7")}


def test_only_digits_are_read_as_generated_ids(spark, db):
    others = ["10", "007", "+5", "-0", " 5", "5\n", "5.0", "1e0", "5-1", "", "9" * 30, "\u0665", None, None]
    rows = spark.createDataFrame([(i,) for i in ["5", *others]], "id string").select(
        "id", F.lit("old").alias("author"), F.lit(None).cast("date").alias("date_tweet"), F.lit("").alias("tweet"), F.lit(1).alias("rate"))
    keyed.create_keyed_table(spark, f"{db}.posts", rows, "id", 4)
    out = maintenance.posts_generate_upsert(spark, f"{db}.posts", n=10)
    got = sorted((str(r.id), r.source, r.author == "old") for r in out.collect())
    assert got == sorted([(str(i), "existing", True) for i in others] + [(str(n), "generated", False) for n in range(10)])
    # A text that is no number would cost the cast an exception, so the pattern has to come first.
    text = out._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN RLIKE(id" in text


def test_insert_first_wins_and_reports(spark, db):
    t = target(spark, db)
    arrivals = spark.createDataFrame(ARRIVALS, "seq long, k string, v string")
    outcomes = keyed.insert_new(spark, t, arrivals, "k", "seq", f"{db}.outcomes")
    got = sorted((r.seq, r.outcome) for r in outcomes.collect())
    assert got == [(1, "key_exists"), (2, "inserted"), (3, "repeated_key"), (4, "null_key")]
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [("1", "a"), ("2", "c")]


def test_failed_overwrite_keeps_new_rows_staged(spark, db, monkeypatch):
    from pyspark.sql import DataFrameWriter

    t = target(spark, db)
    arrivals = spark.createDataFrame(ARRIVALS, "seq long, k string, v string")
    real = DataFrameWriter.insertInto

    def failing_insert(self, name, overwrite=None):
        if overwrite:
            raise RuntimeError("injected failure while overwriting")
        return real(self, name, overwrite)

    monkeypatch.setattr(DataFrameWriter, "insertInto", failing_insert)
    with pytest.raises(RuntimeError) as info:
        keyed.upsert(spark, t, arrivals, "k", "seq")
    staged = str(info.value).rsplit(" ", 1)[-1]
    assert sorted(tuple(r) for r in spark.table(staged).collect()) == [("1", "b"), ("2", "d")]
    assert sorted(tuple(r) for r in spark.table(t).collect()) == [("1", "a")]


@pytest.mark.parametrize("seed", [3, 4])
def test_random_arrivals_follow_the_model(spark, seed):
    import random

    rng = random.Random(seed)
    stored = {str(k): f"s{k}" for k in rng.sample(range(30), 12)}
    arrivals, seq = [], 0
    for _ in range(60):
        seq += 1
        key = rng.choice([None] + [str(k) for k in range(30)])
        row = (seq, key, f"v{seq}")
        arrivals.append(row)
        if rng.random() < 0.2:
            arrivals.append(row)  # an exact replay of the same arrival
    rng.shuffle(arrivals)
    schema = "seq long, k string, v string"

    upsert_db = new_database(spark, "model_upsert")
    spark.createDataFrame(list(stored.items()), "k string, v string").write.saveAsTable(f"{upsert_db}.t")
    out = keyed.upsert(spark, f"{upsert_db}.t", spark.createDataFrame(arrivals, schema), "k", "seq")
    want = dict(stored)
    for s, k, v in sorted(set(arrivals)):
        if k is not None:
            want[k] = v
    assert {r.k: r.v for r in out.collect()} == want

    insert_db = new_database(spark, "model_insert")
    spark.createDataFrame(list(stored.items()), "k string, v string").write.saveAsTable(f"{insert_db}.t")
    outcomes = keyed.insert_new(spark, f"{insert_db}.t", spark.createDataFrame(arrivals, schema), "k", "seq", f"{insert_db}.o")
    seen, expected, table = set(), {}, dict(stored)
    for s, k, v in sorted(set(arrivals)):
        if k is None:
            expected[s] = "null_key"
        elif k in stored:
            expected[s] = "key_exists"
        elif k in seen:
            expected[s] = "repeated_key"
        else:
            expected[s] = "inserted"
            table[k] = v
        if k is not None:
            seen.add(k)
    assert {r.seq: r.outcome for r in outcomes.collect()} == expected
    assert {r.k: r.v for r in spark.table(f"{insert_db}.t").collect()} == table


def test_rows_without_a_key_stay_out_of_the_joins(spark):
    arrivals = spark.createDataFrame([(1, None), (2, None), (3, "a"), (4, "a"), (5, "b")], "load_seq long, id string")
    stored = spark.createDataFrame([("b",), (None,)], "id string")
    got = {r.load_seq: r.outcome for r in keyed.classify_inserts(stored, arrivals, "id", "load_seq").collect()}
    assert got == {1: "null_key", 2: "null_key", 3: "inserted", 4: "repeated_key", 5: "key_exists"}
