"""Threads, related words, withdrawn statuses and post versions on small tables. All statuses are made up for the test."""

import datetime as dt

import pytest

from quayside.plans import conversations, posts


def test_threads_join_chains_circles_and_replies_to_missing_statuses(spark):
    chain = [(n, n - 1) for n in range(101, 160)]
    rows = chain + [(100, None), (7, 7), (21, 22), (22, 23), (23, 21), (31, -5), (32, -5), (40, None)]
    statuses = spark.createDataFrame(rows, "status_id long, reply_to long")
    got = {r.status_id: (r.thread_id, r.thread_statuses) for r in conversations.reply_threads(statuses).collect()}
    expected = {n: (100, 60) for n in range(100, 160)} | {n: (21, 3) for n in (21, 22, 23)}
    assert got == expected | {7: (7, 1), 31: (-5, 2), 32: (-5, 2), 40: (40, 1)}


def test_related_words_count_each_row_once(spark):
    texts = ["Tea, TEA with #Macaron!", "tea time", "macarons", "", None, "time_2 macaron"]
    got = {r.word: (r.statuses, r.mentions, r.lift) for r in conversations.related_words(spark.createDataFrame([(t,) for t in texts], "text string"), "Macaron").collect()}
    assert got == {
        "tea": (2, 1, pytest.approx(1.25)), "with": (1, 1, pytest.approx(2.5)), "time": (1, 0, 0.0),
        "macarons": (1, 0, 0.0), "time_2": (1, 1, pytest.approx(2.5)),
    }
    absent = conversations.related_words(spark.createDataFrame([("a b",)], "text string"), "macaron")
    assert {tuple(r) for r in absent.collect()} == {("a", 1, 0, None), ("b", 1, 0, None)}
    assert conversations.related_words(spark.createDataFrame([], "text string"), "macaron").isEmpty()


def test_versions_start_where_values_change(spark):
    schema = "id string, author string, date_tweet date, tweet string, rate int"
    stored = spark.createDataFrame([("1", "a", None, "x", 1), ("2", None, None, None, None)], schema)
    arrivals = [
        ("1", "a", None, "x", 1, 5), ("1", "b", None, "x", 1, 6), ("1", "b", None, "x", 1, 6), ("1", "a", None, "x", 1, 9),
        ("2", None, None, None, None, 7), ("3", None, None, None, None, 8), (None, "z", None, None, None, 10),
    ]
    got = posts.post_versions(stored, spark.createDataFrame(arrivals, f"{schema}, load_seq long")).collect()
    assert sorted((r.id, r.version_no, r.author, r.valid_from, r.valid_to) for r in got) == [
        ("1", 1, "a", None, 6), ("1", 2, "b", 6, 9), ("1", 3, "a", 9, None), ("2", 1, None, None, None), ("3", 1, None, 8, None),
    ]
