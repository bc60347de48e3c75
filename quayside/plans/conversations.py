"""Reports over the feed's distinct statuses: reply threads and words that go with the tracked keyword.

A status may be delivered and republished many times; each id counts once, as
its earliest record has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import status as S
from quayside.operators.components import connected_components
from quayside.operators.keyed import earliest_per_key
from quayside.session import shared_dir
from quayside.sources.feed import load_feed
from quayside.streaming.statuses import checked_statuses

TRACKED_KEYWORD = "macaron"


def reply_threads(statuses: DataFrame) -> DataFrame:
    """Each status with the thread that reply links join it to, over any number of steps.

    ``statuses`` has unique ``status_id`` and ``reply_to`` (NULL if it is no
    reply).  A thread is named by its smallest id; ids that are only replied to
    link statuses too, but do not count in ``thread_statuses``.
    """
    threads = connected_components(statuses.where("reply_to IS NOT NULL").select(F.col("status_id").alias("a"), F.col("reply_to").alias("b")))
    named = statuses.join(threads.withColumnRenamed("node", "status_id"), "status_id", "left").select(
        "status_id", "reply_to", F.coalesce("component", "status_id").alias("thread_id")
    ).checkpoint()
    # Only threads of several statuses are joined back; the sizes stand alone, so a huge thread can be split.
    sizes = named.groupBy("thread_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    return named.join(sizes, "thread_id", "left").select(
        "status_id", "reply_to", "thread_id", F.coalesce("n", F.lit(1)).cast("bigint").alias("thread_statuses")
    )


def feed_reply_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conversations of the feed: every status with its thread and the thread's size."""
    shared_dir(spark)
    found = checked_statuses(load_feed(spark, base_dir)).where("reason IS NULL")
    links = found.select("status_id", "seen", S.integer_field(F.col("status"), "$.in_reply_to_status_id").alias("reply_to"))
    return reply_threads(earliest_per_key(links, "status_id", "seen").drop("seen").checkpoint())


def related_words(texts: DataFrame, keyword: str) -> DataFrame:
    """How often each word of ``text`` occurs, and occurs beside ``keyword``, counted once a row.

    Words are runs of letters, decimal digits and underscores in lower case.
    ``lift`` compares the keyword's share among rows with the word to its share
    among all rows: above 1, the word favours the keyword; NULL if no row has it.
    Rows whose text is NULL do not count.
    """
    shared_dir(texts.sparkSession)
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{Nd}_]+)"), F.lit(1)))
    rows = texts.select(words.alias("words")).withColumn("beside", F.array_contains("words", keyword.lower()))
    # The NULL word stands for the row itself, so one pass counts words and rows.
    each = rows.select("beside", F.explode(F.array_append("words", F.lit(None).cast("string"))).alias("word"))
    counts = each.groupBy("word").agg(F.count(F.lit(1)).alias("statuses"), F.count_if("beside").alias("mentions")).checkpoint()
    total = counts.where("word IS NULL").select(F.col("statuses").alias("_all"), F.col("mentions").alias("_beside"))
    share = F.col("_beside") / F.col("_all")
    lift = F.when(F.col("_beside") > 0, F.col("mentions") / F.col("statuses") / share)
    return counts.where(F.col("word") != keyword.lower()).crossJoin(F.broadcast(total)).select(
        "word", "statuses", "mentions", lift.alias("lift")
    )


def keyword_related_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of the feed's statuses with their lift towards the tracked keyword, to choose further keywords."""
    found = checked_statuses(load_feed(spark, base_dir)).where("reason IS NULL")
    texts = found.select("status_id", "seen", S.string_field(F.col("status"), "$.text").alias("text"))
    return related_words(earliest_per_key(texts, "status_id", "seen"), TRACKED_KEYWORD)
