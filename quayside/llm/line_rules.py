"""Quality rules for texts, and removal of lines that recur across a host's documents.

The rules look at one text: its words, symbols, repeated lines and repeated
eight-word passages.  The cross-document part hashes normalised lines, counts in
how many documents of a host each occurs, and takes lines above the limit, which
follows the size of the host, out of every document but the first that has them: the one
with the smallest id.  A document with too little left is rejected.  Everything is built-in column functions; long texts stay in one row and
are never multiplied by their passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.session import shared_dir

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8


def line_key(line: Column) -> Column:
    """Hash of a line with case and spacing evened out, and digits too if it has letters.

    Lines of numbers alone differ by nothing but their digits, so these count there.
    """
    evened = F.when(line.rlike(r"\p{L}"), F.regexp_replace(line, r"[\x20\x09-\x0D\d]+", " "))
    return F.xxhash64(F.lower(F.trim(F.coalesce(evened, F.regexp_replace(line, SPACE, " ")))))


def standing() -> Column:
    """What decides which document comes first: its id, or a hash of its text where it has none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def text_facts(docs: DataFrame, host: str) -> DataFrame:
    """Counts of the rules and the keyed lines of every text, in one pass over it."""
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select("doc_id", F.col(host).alias("host"), text.alias("text"), standing().alias("standing"), F.array_remove(F.split(text, SPACE), "").alias("words"))
    counted = read.select(
        "doc_id",
        "host",
        "standing",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)).alias("lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    last = F.size("hashes") - WINDOW
    windows = F.when(last > 0, F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice("hashes", i, WINDOW))))
    passages = counted.withColumn("windows", F.coalesce(windows, F.array().cast("array<long>"))).drop("hashes")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    sorted_ = passages.withColumn("placed", F.when(repeats, placed)).drop("windows")
    equal = lambda x, i: (x["h"] == F.get("placed", i - 1)["h"]) | (x["h"] == F.get("placed", i + 1)["h"])
    at = F.array_sort(F.transform(F.filter("placed", lambda x, i: F.coalesce(equal(x, i), F.lit(False))), lambda x: x["i"]))
    found = sorted_.withColumn("at", at).drop("placed")
    gaps = F.transform("at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("at", i + 1) - p, F.lit(WINDOW))))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)
    return found.select(
        "doc_id", "host", "standing", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).alias("n_repeat_words"),
        F.transform("lines", lambda x: F.struct(line_key(x).alias("key"), F.char_length(x).alias("size"))).alias("lines"),
    )


def recurring_lines(facts: DataFrame, rows: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """Lines found in over ``max_documents`` documents and over ``max_share`` of all ``rows`` of a host.

    Returns ``host``, ``key``, ``documents`` and the standing of the ``first`` document.
    """
    each = facts.select("host", "standing", F.explode(F.array_distinct("lines.key")).alias("key"))
    counted = each.groupBy("host", "key").agg(F.count(F.lit(1)).alias("documents"), F.min("standing").alias("first"))
    hosts = rows.groupBy("host").agg(F.count(F.lit(1)).alias("size"))
    several = counted.where(F.col("documents") > max_documents).join(hosts, "host")
    return several.where(F.col("documents") > max_share * F.col("size")).drop("size")


def judge_documents(
    docs: DataFrame, host: str = "source", max_documents: int = 4, least_left: float = 0.3, max_share: float = 0.01
) -> DataFrame:
    """Rule counts and verdict of every document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20 words, or over
    30 % of them in repeated passages), ``kept`` and ``share_left``, the share of
    its line characters that stays once recurring lines are removed: those found
    in over ``max_share`` of the documents of the same host, and in over
    ``max_documents`` of them.  ``kept`` is false for documents that fail a rule or
    keep less than ``least_left``.

    Null and empty texts have no words and fail.  Documents without a host form
    a host of their own.  Repeated rows count as documents each but get equal
    verdicts, so all rows of the first document keep its lines; a null
    ``doc_id`` is kept; other columns are ignored; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    host_name = F.coalesce(F.col("host"), F.lit(""))
    facts = text_facts(docs, host).withColumn("host", host_name).checkpoint().withColumn("row", F.monotonically_increasing_id())
    lines = facts.select("host", "row", "standing", F.explode("lines").alias("line")).select("host", "row", "standing", "line.key", "line.size")
    cut = lines.join(recurring_lines(facts, facts, max_documents, max_share), ["host", "key"]).where(F.col("standing") != F.col("first"))
    lost = cut.groupBy("row").agg(F.sum("size").alias("lost"))
    size = F.aggregate("lines.size", F.lit(0).cast("long"), lambda total, n: total + n)
    left = F.when(size > 0, 1 - F.coalesce(F.col("lost"), F.lit(0)) / size).otherwise(F.lit(1.0))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = facts.withColumn("size", size).join(lost, "row", "left")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (left >= least_left)).alias("kept"), left.alias("share_left"),
    )


def without_recurring_lines(
    docs: DataFrame, host: str = "source", max_documents: int = 4, max_share: float = 0.01
) -> DataFrame:
    """``doc_id`` and ``text`` of every document, less the recurring lines of its host, as ``judge_documents`` has them.

    The first document that has such a line keeps it, once for each time it stands there.
    """
    rows = docs.select("doc_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce("text", F.lit("")).alias("text"), standing().alias("standing"))
    rows = rows.checkpoint().withColumn("row", F.monotonically_increasing_id())
    lines = rows.select("doc_id", "host", "row", "standing", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    lines = lines.withColumn("key", F.when(F.col("line").rlike(WORD), line_key(F.col("line"))))
    keyed = lines.where("key IS NOT NULL").groupBy("host", "row", "standing").agg(F.collect_list(F.struct("key")).alias("lines"))
    marked = lines.join(recurring_lines(keyed, rows, max_documents, max_share), ["host", "key"], "left")
    stays = marked.where(F.col("first").isNull() | (F.col("first") == F.col("standing")))
    texts = stays.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("at", "line"))).alias("lines"))
    return rows.select("doc_id", "row").join(texts, "row", "left").select(
        "doc_id", F.coalesce(F.array_join("lines.line", "\n"), F.lit("")).alias("text")
    )
