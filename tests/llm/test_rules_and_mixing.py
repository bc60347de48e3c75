"""Line rules against plain Python, mixture shares, and the fixity audit on planted damage."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import fixity, line_rules, mixing


def slow_counts(text):
    text, word = text or "", r"[^\x20\x09-\x0D]+"
    words, lines = re.findall(word, text), [x for x in text.split("\n") if re.search(word, x)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered |= set(range(i, i + 8))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rule_counts(spark, data_root):
    numbers = " ".join(map(str, range(40)))
    #: Made-up texts at the edges of the rules.
    texts = [None, "", " \x0b\n", "a b c", numbers, f"{numbers} {numbers}", "x " * 30, f"{numbers}\n{numbers}\n\n{numbers} é€ 😀 #<|>", "w " * 7, "w " * 8, "w " * 9, "same\nsame\n same"]
    table = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, lines int")
    real = spark.read.parquet(f"{data_root}/odd/documents.parquet").limit(300).collect()
    got = {r.doc_id: tuple(r[1:6]) for r in line_rules.judge_documents(table).collect()}
    assert got == {i: slow_counts(t) for i, t in enumerate(texts)}
    docs = spark.createDataFrame([(i, r.text, r.source) for i, r in enumerate(real)], "doc_id long, text string, source string")
    for r in line_rules.judge_documents(docs).collect():
        counts = slow_counts(real[r.doc_id].text)
        assert tuple(r[1:6]) == counts and r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
    assert line_rules.judge_documents(docs.limit(0)).count() == 0


def slow_kept(rows, max_documents=4, max_share=0.01, least_left=0.3):
    """Verdicts from plain sets of documents for each line of a host."""

    def key(line):
        gap = r"[\x20\x09-\x0D\d]+" if any(c.isalpha() for c in line) else r"[\x20\x09-\x0D]+"
        return re.sub(gap, " ", line).strip(" ").lower()

    lines = {i: [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")] for i, text, _ in rows}
    holders, size = {}, Counter(host or "" for _, _, host in rows)
    for i, _, host in sorted(rows, key=lambda r: r[0]):
        for k in {key(x) for x in lines[i]}:
            holders.setdefault((host or "", k), []).append(i)
    for i, text, host in rows:
        common = [(holders[host or "", key(x)], len(x)) for x in lines[i]]
        lost = sum(n for own, n in common if len(own) > max(max_documents, max_share * size[host or ""]) and own[0] != i)
        words, *_, repeats = slow_counts(text)
        failed = words < 20 or 100 * repeats > 30 * words
        yield i, not failed and lost <= (1 - least_left) * sum(n for _, n in common)


@pytest.mark.parametrize("parts", [1, 7])
def test_verdicts_do_not_depend_on_partitions(spark, data_root, parts):
    real = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").limit(400).collect()
    notice = "\n".join(f"notice {chr(97 + k)} of all the pages of this one place" for k in range(12))
    # Made-up documents: a notice that many share, alone or with a text of their own.
    rows = [(r.doc_id, r.text if i % 3 else f"{notice}\n{r.text[: i % 2 * 400]}", r.source[:8]) for i, r in enumerate(real)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(parts, "text")
    got = {r.doc_id: r.kept for r in line_rules.judge_documents(docs).collect()}
    expected = dict(slow_kept(rows))
    assert got == expected and 20 < sum(not k for k in expected.values()) < 380


def test_recurring_lines(spark):
    own = lambda i: " ".join(chr(97 + i % 26) * (k + 2) + "qz"[i > 25] for k in range(25))
    rows = [(i, f"{own(i)}\nShared  LINE {i}\n{own(i)[::-1]}", "h1") for i in range(6)]
    rows += [(10, f"{own(10)}\nshared line 7", "h2"), (11, own(99), "h1"), (12, own(99), "h1"), (13, own(99), "h1"), (14, own(99), "h1"), (14, own(99), "h1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    verdict = {r.doc_id: r for r in line_rules.judge_documents(docs, max_documents=4).collect()}
    assert {i for i, r in verdict.items() if not r.kept} == {12, 13, 14}
    assert verdict[0].share_left == 1 and 0.9 < verdict[1].share_left < 1 and verdict[10].share_left == 1
    texts = {r.doc_id: r.text for r in line_rules.without_recurring_lines(docs, max_documents=4).collect()}
    assert texts[0] == rows[0][1] and texts[10] == rows[6][1] and texts[12] == ""
    assert texts[3] == rows[3][1].replace("Shared  LINE 3\n", "")


def test_recurring_lines_follow_host_size(spark):
    own = lambda i: " ".join(f"{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + k)}" for k in range(25))
    menu = " ".join("menu" + chr(97 + k) * 12 for k in range(26))
    rows = [(i, f"{menu}\n{own(i)}", "small") for i in range(6)]
    rows += [(i, f"{menu}\n{own(i)}" if i < 106 else own(i), "large") for i in range(100, 700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    verdict = {r.doc_id: r for r in line_rules.judge_documents(docs).collect()}
    assert {i for i, r in verdict.items() if not r.kept} == {1, 2, 3, 4, 5}
    assert all(verdict[i].share_left == 1 for i in range(100, 700))
    texts = {r.doc_id: r.text for r in line_rules.without_recurring_lines(docs).collect()}
    assert texts[0] == rows[0][1] and texts[3] == own(3) and texts[101] == f"{menu}\n{own(101)}"


def test_number_lines_recur_only_if_equal(spark):
    table = lambda i: "\n".join(f"{i * 1000 + k} {k * 7 + i}.{i}" for k in range(30))
    rows = [(i, table(i), "h") for i in range(20)] + [(100 + i, table(50).replace(" ", " " * (i + 1)), "h") for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    verdict = {r.doc_id: r for r in line_rules.judge_documents(docs).collect()}
    assert {i for i, r in verdict.items() if not r.kept} == {101, 102, 103, 104, 105}
    assert all(verdict[i].share_left == 1 for i in range(20))


def test_raking_meets_every_margin():
    rng = np.random.default_rng(4)
    totals = rng.integers(1, 1000, 60).astype(float)
    margins = [np.arange(60) % 5, np.arange(60) // 5 % 4, np.arange(60) // 20]
    targets = [np.array(t) / sum(t) for t in ([1, 2, 3, 4, 5], [1, 1, 1, 1], [5, 1, 1])]
    factors = mixing.rake(totals, margins, targets)
    for of, target in zip(margins, targets, strict=True):
        now = np.bincount(of, totals * factors)
        assert now / now.sum() == pytest.approx(target, abs=1e-6)
    rates = mixing.sampling_rates(totals, factors, 0.3)
    assert rates.max() <= 1 and (rates * totals).sum() == pytest.approx(0.3 * totals.sum(), rel=1e-6)


def test_topics_rest_on_all_documents(spark):
    rng = np.random.default_rng(3)
    x = np.abs(rng.normal(size=(9_000, mixing.WIDTH))).astype("<f4")
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    langs = [None if i % 3_000 == 7 else "rare" if i % 4_500 == 1 else "en" for i in range(len(x))]
    rows = [(i, lang, bytearray(v.tobytes())) for i, (lang, v) in enumerate(zip(langs, x, strict=True))]
    profiles = spark.createDataFrame(rows, "doc_id long, lang string, v binary").repartition(5)
    model = mixing.fit_topics(profiles, start_rows=50, rounds=2)
    assert set(model.usual) == {"en", "rare", None} and len(model.centres) == 8
    for lang, usual in model.usual.items():
        assert usual == pytest.approx(x[[k == lang for k in langs]].mean(axis=0), abs=1e-5)
    sums = mixing.class_sums(profiles, model)
    assert sum(v[-1] for v in sums.values()) == len(x)


def test_audit_finds_exactly_the_damage(spark):
    pages = [(i, f"http://x/{i}", "<p>" + "y" * (i * 37 % 5000), "own") for i in range(900)] + [(5, None, None, "own"), (None, "u", "h", "own")]
    records = fixity.warc_records(spark.createDataFrame(pages, "page_id long, url string, html string, archive string"), 200).cache()
    leaves = fixity.record_hashes(records).cache()
    stored = records.withColumn("hash", F.sha2("record", 256)).join(leaves.drop("record_id"), ["archive", "hash"]).drop("hash").cache()
    assert stored.count() == len(pages)
    # Made-up damage: altered, missing, extra and emptied records.
    replica = stored.where("record_id IS NULL OR record_id <> 17").selectExpr(
        "archive", "offset", "record_id", "CASE WHEN record_id = 400 THEN cast('?' AS binary) WHEN record_id = 401 THEN NULL ELSE record END AS record"
    )
    extra = spark.createDataFrame([(2, 10**9, 7000, b"new")], "archive long, offset long, record_id long, record binary")
    damaged = fixity.record_hashes(replica.unionByName(extra))
    faults = {(r.record_id, r.fault) for r in fixity.audit_replicas(leaves, damaged).collect()}
    assert faults == {(17, "missing"), (400, "changed"), (401, "changed"), (7000, "extra")}
    assert fixity.audit_replicas(leaves, fixity.record_hashes(stored)).count() == 0
    assert fixity.audit_replicas(leaves.limit(0), leaves.limit(0)).count() == 0
    first = stored.where("archive = 0").orderBy("offset").collect()
    at = 0
    for r in first:  # records follow each other without gaps, each with the length its header states
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert r.offset == at and int(head.rsplit(b" ", 1)[1]) == len(body) - 4
        at += len(r.record)


def test_audit_shuffles_no_records(spark):
    pages = spark.createDataFrame([(1, "u", "h")], "page_id long, url string, html string")
    plan = fixity.record_hashes(fixity.warc_records(pages))._jdf.queryExecution().executedPlan().toString()
    above = plan[: plan.index("Exchange")]
    assert "WARC" not in above and "sha2" not in above and "sha2" in plan
