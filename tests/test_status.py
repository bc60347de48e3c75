"""Payload checks, status fields and keyword matching on hand-made payloads.

All payloads below are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions import status as S

PAYLOADS = [
    (None, "null"),
    (b"", "empty"),
    (b"\n", "empty"),
    (b"\xff\xfe{}\n", "encoding"),
    (b'{"id": 1, "te', "not_json"),
    (b"[1, 2]\n", "not_json"),
    (b'{"id": 1, "text": "a"} trailing\n', "not_json"),
    (b'{"id": 1, "text": "a"},0] junk\n', "not_json"),
    (b'{"id": 1, "text": "a"},0\n', "not_json"),
    (b'{"id": 1, "text": "a"}{"id": 2, "text": "b"}\n', "not_json"),
    (b'{"id": 1, "text": "a"}, {"id": 2, "text": "b"}\n', "not_json"),
    (b'{"id": 1, "text": "a"}],[0\n', "not_json"),
    (b' {"id": 1, "text": "a"} \r\n', None),
    (b"hello\n", "not_json"),
    (b'{"delete": {"status": {"id": 5}}}\n', "no_status"),
    (b'{"id": "5", "text": "id is text"}\n', "no_status"),
    (b'{"id": 5, "text": 7}\n', "no_status"),
    (b'{"id": 5, "text": "fine"}\n', None),
    (b'{"id": 6, "text": "no newline"}', None),
]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(v,) for v, _ in PAYLOADS], "value binary")
    out = df.select(S.quarantine_reason(F.col("value"), S.parse_payload(F.col("value"))).alias("r")).collect()
    assert [r.r for r in out] == [want for _, want in PAYLOADS]


def test_record_size_and_strip(spark):
    df = spark.createDataFrame([(b"ab\n",), (b"ab",), (b"",), (b"a\n\n",)], "value binary")
    out = df.select(S.record_size(F.col("value")).alias("n"), S.strip_one_newline(F.col("value")).alias("s")).collect()
    assert [(r.n, bytes(r.s)) for r in out] == [(3, b"ab"), (3, b"ab"), (1, b""), (3, b"a\n")]


def test_keyword_whole_word_any_case(spark):
    texts = {
        "#macaron": True, "MACARON,": True, "(macaron)": True, "un macaron": True, "Macaron!": True,
        "macarons": False, "macaron_day": False, "lesmacaron": False, "macarón": False, "macaron2": False,
        "macaronade": False, "": False,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: r.m for r in df.select("t", S.contains_keyword(F.col("t"), ["macaron"]).alias("m")).collect()}
    assert got == texts
    pattern = S.python_keyword_pattern(["macaron"])
    assert {t: bool(pattern.search(t.lower())) for t in texts} == texts


def test_status_fields(spark):
    line = '{"created_at": "Sun Mar 01 00:00:01 +0000 2026", "id": 19, "text": "caf\\u00e9", "user": {"id": 3, "screen_name": "x"}}'
    df = spark.createDataFrame([(line,)], "line string").select(F.try_parse_json("line").alias("v"))
    row = df.select(
        S.status_created_at(F.col("v")).alias("c"),
        S.long_field(F.col("v"), "$.id").alias("id"),
        S.string_field(F.col("v"), "$.text").alias("t"),
        S.string_field(F.col("v"), "$.user.screen_name").alias("s"),
        S.long_field(F.col("v"), "$.missing").alias("m"),
    ).first()
    assert row.c.replace(tzinfo=None) == dt.datetime(2026, 3, 1, 0, 0, 1)
    assert (row.id, row.t, row.s, row.m) == (19, "café", "x", None)


def test_published_json_lines_parse_back(spark, sf):
    from quayside.plans import accounts

    lines = accounts.stream_publish_json(spark, sf)
    source = spark.read.parquet(f"{sf}/accounts.parquet")
    parsed = lines.select(F.from_json("line", source.schema).alias("r")).select("r.*")
    assert sorted(map(tuple, parsed.collect())) == sorted(map(tuple, source.collect()))
    assert lines.where(F.col("line").contains("\n")).count() == 0
    keys = lines.select(F.json_object_keys("line").alias("k")).distinct().collect()
    assert [sorted(r.k) for r in keys] == [sorted(source.columns)]


def test_keyword_rule_matches_python_on_random_texts(spark):
    import random

    rng = random.Random(17)
    # made-up fragments around the keyword: letters, digits, underscores, accents, marks, emoji
    pieces = ["macaron", "MACARON", "Macarons", "macarón", "ma", "caron", " ", "_", "#", "2", "é", "ñ",
              "́", "-", ".", "(", ")", "ü", "x", "😀", "\n", "ﬁ", "Ⅻ", "²"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.m for r in df.select("i", S.contains_keyword(F.col("t"), ["macaron"]).alias("m")).collect()}
    pattern = S.python_keyword_pattern(["macaron"])
    want = {i: bool(pattern.search(t.lower())) for i, t in enumerate(texts)}
    assert got == want
