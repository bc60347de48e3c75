"""Landing / history maintenance and keyed loads on catalog tables.

The read-only job takes a folder of Parquet tables; the writing jobs take
catalog table names, since they change stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import status as S
from quayside.functions.generate import generate_posts, posts_from_ids
from quayside.operators import filters, keyed, landing
from quayside.session import shared_dir
from quayside.sources.tables import load_table

AS_OF = dt.datetime(2026, 3, 10, 12, 0, 0)
KEEP_PERIOD = "24 hours"
APPEND_FROM = dt.datetime(2026, 3, 9, 12, 0, 0)
GENERATED_POSTS = 1_000_000
GENERATOR_SEED = 42


def keep_recent(as_of: dt.datetime = AS_OF, period: str = KEEP_PERIOD, column: str = "time_extract") -> Column:
    """``column >= as_of - period`` on a wall-clock timestamp; NULL never passes."""
    return F.col(column) >= filters.timestamp_literal(as_of) - F.expr(f"INTERVAL {period}")


def landing_recent_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing rows extracted no earlier than one day before 2026-03-10 12:00, no upper bound."""
    return filters.recent_rows(load_table(spark, base_dir, "posts_landing"), "time_extract", AS_OF, KEEP_PERIOD)


LANDING_RECENT_ROWS_SQL = "SELECT * FROM posts_landing WHERE time_extract >= TIMESTAMP '2026-03-09 12:00:00'"


def snapshot_landing(spark: SparkSession, landing_table: str) -> DataFrame:
    """Copy of the landing table under ``<landing>_tmp``, read back."""
    return landing.snapshot_table(spark, landing_table, f"{landing_table}_tmp")


def reset_landing(spark: SparkSession, landing_table: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Landing emptied except the rows of the last day before ``as_of``."""
    return landing.reset_table(spark, landing_table, keep_recent(as_of))


def history_append_filtered(spark: SparkSession, history_table: str, landing_table: str) -> DataFrame:
    """History after appending the landing rows extracted from 2026-03-09 12:00 on."""
    pred = F.col("time_extract") >= filters.timestamp_literal(APPEND_FROM)
    return landing.append_where(spark, history_table, spark.table(landing_table), pred)


def landing_history_rollover(
    spark: SparkSession, landing_table: str, history_table: str, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Roll landing into history by ``id``, keep the last day in landing; both tables afterwards."""
    landing.landing_rollover(spark, landing_table, history_table, "id", keep_recent(as_of))
    return (
        spark.table(history_table).select(F.lit("history").alias("table_name"), "*")
        .unionByName(spark.table(landing_table).select(F.lit("landing").alias("table_name"), "*"))
    )


def posts_upsert(spark: SparkSession, posts_table: str, updates: DataFrame, rejects_table: str) -> DataFrame:
    """Posts after loading updates by id, the latest ``load_seq`` replacing the stored row."""
    return keyed.upsert(spark, posts_table, updates, "id", "load_seq", rejects_table)


def posts_insert_new(spark: SparkSession, posts_table: str, updates: DataFrame, outcomes_table: str) -> DataFrame:
    """Insert arriving posts by id; one outcome per distinct ``load_seq``."""
    stored = keyed.insert_new(spark, posts_table, updates, "id", "load_seq", outcomes_table)
    return stored.select("load_seq", "id", "outcome")


def posts_generate_insert(
    spark: SparkSession, posts_table: str, rejects_table: str, n: int = GENERATED_POSTS, seed: int = GENERATOR_SEED
) -> DataFrame:
    """Generate ``n`` posts and insert those whose id is new; rejects get reason 'key exists'.

    Each generated id's outcome is stored first (``<rejects_table>__outcomes``,
    ids and flags only), then the rejected rows, then the accepted rows are
    appended.  Generation depends only on id and seed, so each write
    generates just the rows it needs instead of storing them twice.  Returns
    every generated row with ``accepted``.
    """
    ids = spark.range(n).select(F.col("id").alias("n"), F.col("id").cast("string").alias("id"))
    stored_ids = spark.table(posts_table).select("id").distinct().withColumn("_stored", F.lit(True))
    flags = ids.join(stored_ids, on="id", how="left").select("n", F.col("_stored").isNull().alias("accepted"))
    outcomes = f"{rejects_table}__outcomes"
    flags.write.format("parquet").saveAsTable(outcomes)
    decided = spark.table(outcomes)
    rejected = posts_from_ids(decided.where(~F.col("accepted")), seed, "n")
    rejected.withColumn("reason", F.lit("key exists")).write.format("parquet").saveAsTable(rejects_table)
    columns = spark.table(posts_table).columns
    posts_from_ids(decided.where(F.col("accepted")), seed, "n").select(*columns).write.insertInto(posts_table)
    return posts_from_ids(decided, seed, "n", keep=("accepted",))


def posts_generate_upsert(
    spark: SparkSession, posts_table: str, n: int = GENERATED_POSTS, seed: int = GENERATOR_SEED
) -> DataFrame:
    """Generate ``n`` posts and write them by id, replacing stored rows; the table afterwards with ``source``."""
    generated = generate_posts(spark, n, seed)
    after = keyed.replace_by_key(spark, posts_table, generated, "id")
    # Generated ids are the numbers from 0 to n - 1 as plain decimal text.
    # Only digits are cast: each text that is no number would cost a caught exception.
    number = F.when(F.col("id").rlike("^[0-9]+$"), F.col("id").try_cast("bigint"))
    is_generated = F.coalesce(number.between(0, n - 1) & (number.cast("string") == F.col("id")), F.lit(False))
    source = F.when(is_generated, "generated").otherwise("existing")
    return after.select("id", "author", "date_tweet", "tweet", "rate", source.alias("source"))


def landing_history_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landing rows whose id is already in history with different values.

    A rollover keeps the history version of such rows, so this report shows
    what the next rollover will not apply.  ``changed`` lists the differing
    columns (NULL-safe comparison).  The join on ``id`` is planned
    adaptively: broadcast when landing turns out small, shuffled otherwise.
    """
    land = load_table(spark, base_dir, "posts_landing")
    hist = load_table(spark, base_dir, "posts_history")
    others = [c for c in land.columns if c != "id"]
    joined = land.alias("l").join(hist.alias("h"), on="id", how="inner")
    diffs = [F.when(~F.col(f"l.{c}").eqNullSafe(F.col(f"h.{c}")), F.lit(c)) for c in others]
    changed = F.filter(F.array(*diffs), lambda x: x.isNotNull())
    out = joined.select("id", changed.alias("changed"), *[F.col(f"l.{c}").alias(f"landing_{c}") for c in others],
                        *[F.col(f"h.{c}").alias(f"history_{c}") for c in others])
    return out.where(F.size("changed") > 0)


LANDING_HISTORY_CONFLICTS_SQL = """
SELECT l.id,
  list_filter([CASE WHEN l.author IS DISTINCT FROM h.author THEN 'author' END,
               CASE WHEN l.tweet IS DISTINCT FROM h.tweet THEN 'tweet' END,
               CASE WHEN l.rate IS DISTINCT FROM h.rate THEN 'rate' END,
               CASE WHEN l.time_extract IS DISTINCT FROM h.time_extract THEN 'time_extract' END], lambda x: x IS NOT NULL) AS changed,
  l.author AS landing_author, l.tweet AS landing_tweet, l.rate AS landing_rate, l.time_extract AS landing_time_extract,
  h.author AS history_author, h.tweet AS history_tweet, h.rate AS history_rate, h.time_extract AS history_time_extract
FROM posts_landing l JOIN posts_history h USING (id)
WHERE l.author IS DISTINCT FROM h.author OR l.tweet IS DISTINCT FROM h.tweet
   OR l.rate IS DISTINCT FROM h.rate OR l.time_extract IS DISTINCT FROM h.time_extract
"""


def landing_rollover_report(spark: SparkSession, base_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """What the next rollover would do, as one row of counts, without changing anything.

    ``to_insert``: landing ids history lacks; ``already_same``: landing rows
    history holds unchanged; ``conflicts``: ids history holds with other
    values (history's version is kept); ``kept_in_landing``: rows the reset
    keeps; ``null_keys``: rows that would stop the rollover.
    """
    land = load_table(spark, base_dir, "posts_landing")
    hist = load_table(spark, base_dir, "posts_history")
    others = [c for c in land.columns if c != "id"]
    stored = hist.select("id", *[F.col(c).alias(f"h_{c}") for c in others]).withColumn("_in_hist", F.lit(True))
    tagged = land.join(stored, on="id", how="left")
    same = F.lit(True)
    for c in others:
        same = same & F.col(c).eqNullSafe(F.col(f"h_{c}"))
    keep = keep_recent(as_of)
    return tagged.agg(
        F.count_if(F.col("_in_hist").isNull() & F.col("id").isNotNull()).cast("bigint").alias("to_insert"),
        F.count_if(F.col("_in_hist") & same).cast("bigint").alias("already_same"),
        F.count_if(F.col("_in_hist") & ~same).cast("bigint").alias("conflicts"),
        F.count_if(F.coalesce(keep, F.lit(False))).cast("bigint").alias("kept_in_landing"),
        F.count_if(F.col("id").isNull()).cast("bigint").alias("null_keys"),
    )


LANDING_ROLLOVER_REPORT_SQL = """
SELECT count(*) FILTER (WHERE h.id IS NULL AND l.id IS NOT NULL) AS to_insert,
  count(*) FILTER (WHERE h.id IS NOT NULL AND l.author IS NOT DISTINCT FROM h.author
    AND l.tweet IS NOT DISTINCT FROM h.tweet AND l.rate IS NOT DISTINCT FROM h.rate
    AND l.time_extract IS NOT DISTINCT FROM h.time_extract) AS already_same,
  count(*) FILTER (WHERE h.id IS NOT NULL AND (l.author IS DISTINCT FROM h.author
    OR l.tweet IS DISTINCT FROM h.tweet OR l.rate IS DISTINCT FROM h.rate
    OR l.time_extract IS DISTINCT FROM h.time_extract)) AS conflicts,
  count(*) FILTER (WHERE l.time_extract >= TIMESTAMP '2026-03-09 12:00:00') AS kept_in_landing,
  count(*) FILTER (WHERE l.id IS NULL) AS null_keys
FROM posts_landing l LEFT JOIN posts_history h ON l.id = h.id
"""


def withdrawn_ids(records: DataFrame) -> DataFrame:
    """Ids, as text, that the feed's delete notices name: ``{"delete":{"status":{"id":1}}}``."""
    parsed = S.with_parsed(records.select("value"), "notice", S.parse_payload(F.col("value")))
    named = S.integer_field(F.col("notice"), "$.delete.status.id").cast("string")
    return parsed.select(named.alias("id")).where("id IS NOT NULL").distinct()


def deleted_statuses_purge(spark: SparkSession, feed: DataFrame, tables: dict[str, str]) -> DataFrame:
    """Delete every status that its author withdrew from stored tables; all their rows afterwards.

    ``tables`` maps the name to report to the catalog table.  A notice counts
    whenever it arrived; tables that hold none of the ids are not rewritten.
    """
    shared_dir(spark)
    withdrawn = withdrawn_ids(feed).checkpoint()
    after = None
    for name, table in tables.items():
        stored = spark.table(table)
        if not stored.join(withdrawn, "id", "left_semi").isEmpty():
            keyed.replace_rows(spark, table, stored.join(withdrawn, "id", "left_anti"))
        rows = spark.table(table).select(F.lit(name).alias("table_name"), "*")
        after = rows if after is None else after.unionByName(rows, allowMissingColumns=True)
    return after
