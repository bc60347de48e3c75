"""Readers and writers on small folders the tests create.

The file contents are made up for the test.
"""

import datetime as dt
import math
import os
import tempfile
import zlib

from quayside.operators import files
from quayside.session import new_database
from quayside.sources.catalog import count_tables_by_name, register_tables
from quayside.sources.csv import read_csv_typed, write_csv


def folder():
    return tempfile.mkdtemp(prefix="sources-")


def test_append_lines_twice_doubles(spark):
    target = folder() + "/lines"
    df = spark.createDataFrame([(b"x\n",), (b"y",), (b"\n",), (b"\xff\xfe",)], "value binary")
    files.append_lines(df, target)
    once = sorted(bytes(r.line) for r in files.read_lines(spark, target).collect())
    assert once == sorted([b"x", b"y", b"", b"\xff\xfe"])
    files.append_lines(df, target)
    assert files.read_lines(spark, target).count() == 8


def test_csv_round_trip_keeps_text_and_types(spark):
    rows = [(1, " a", "", 2.5, dt.date(2026, 4, 1)), (2, "b ", None, float("nan"), dt.date(2026, 4, 2)), (3, None, "x", None, None)]
    df = spark.createDataFrame(rows, "id bigint, s string, t string, p double, d date")
    path = folder() + "/csv"
    write_csv(df, path)
    back = read_csv_typed(spark, path)
    assert [(f.name, f.dataType.simpleString()) for f in back.schema.fields] == [
        ("id", "bigint"), ("s", "string"), ("t", "string"), ("p", "double"), ("d", "date"),
    ]
    got = {r.id: (r.s, r.t, r.p, r.d) for r in back.collect()}
    # Spark's CSV convention: an empty field reads as NULL
    assert got[1] == (" a", None, 2.5, dt.date(2026, 4, 1))
    assert got[2][0] == "b " and got[2][1] is None and got[2][2] is None
    assert got[3] == (None, "x", None, None)
    marked = folder() + "/csv"
    write_csv(df, marked, null_value="\\N")
    exact = {r.id: (r.s, r.t) for r in read_csv_typed(spark, marked, null_value="\\N").collect()}
    assert exact == {1: (" a", ""), 2: ("b ", None), 3: (None, "x")}


def test_catalog_counts_restore_current_database(spark, sf):
    db = new_database(spark, "cat")
    before = spark.catalog.currentDatabase()
    register_tables(spark, db, sf, ["field_rows", "accounts"])
    counts = {r.table_name: r.row_count for r in count_tables_by_name(spark, db).collect()}
    assert spark.catalog.currentDatabase() == before
    assert counts == {
        "field_rows": spark.read.parquet(f"{sf}/field_rows.parquet").count(),
        "accounts": spark.read.parquet(f"{sf}/accounts.parquet").count(),
    }
    assert not math.isnan(sum(counts.values()))
