"""Jobs over the keyed ``posts`` table: scans, lookups, ranges, checks, summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import checks, filters, ordering
from quayside.session import new_run_dir, shared_dir
from quayside.sources.tables import load_table

POST_COLUMNS = ["id", "author", "date_tweet", "tweet", "rate"]
LOOKUP_ID = "100000"
TEXT_OF_ID = "1"
YEAR_START, YEAR_END = dt.date(2017, 1, 1), dt.date(2017, 12, 31)

# Expected row counts of the six benchmark selections on a 20,000,000-row posts table.
BENCHMARK_EXPECTED = {"q1": 20000000, "q2": 1, "q3": 1, "q4": 1052076, "q5": 9998846, "q6": 20000000}


def posts(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "posts")


def posts_full_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every posts row, all five columns."""
    return posts(spark, base_dir)


POSTS_FULL_SCAN_SQL = "SELECT * FROM posts"


def post_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The post whose id is '100000' (exact text)."""
    return filters.key_lookup(posts(spark, base_dir), "id", LOOKUP_ID)


POST_BY_ID_SQL = "SELECT * FROM posts WHERE id = '100000'"


def text_of(df: DataFrame, key_value: str) -> str | None:
    """The tweet of one post by key; at most one row reaches the Spark driver."""
    rows = df.where(F.col("id") == key_value).select("tweet").limit(1).collect()
    return rows[0].tweet if rows else None


def post_by_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts whose tweet equals the tweet of post '1' exactly.

    The value is looked up first so that the equality reaches the Parquet
    scan as a pushed filter with a literal.
    """
    df = posts(spark, base_dir)
    value = text_of(df, TEXT_OF_ID)
    if value is None:
        return df.where(F.lit(False))
    return filters.text_equals(df, "tweet", value)


POST_BY_TEXT_SQL = "SELECT * FROM posts WHERE tweet = (SELECT tweet FROM posts WHERE id = '1')"


def posts_in_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts dated in 2017, both ends included."""
    return filters.value_range(posts(spark, base_dir), "date_tweet", YEAR_START, YEAR_END)


POSTS_IN_YEAR_SQL = "SELECT * FROM posts WHERE date_tweet BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'"


def posts_rate_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts rated 1 to 3 inclusive."""
    return filters.value_range(posts(spark, base_dir), "rate", 1, 3)


POSTS_RATE_RANGE_SQL = "SELECT * FROM posts WHERE rate BETWEEN 1 AND 3"


def posts_compound_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts from 1999 on, rated above 0, with an author, and id '100000'."""
    cond = (
        (F.col("date_tweet") >= F.lit(dt.date(1999, 1, 1)))
        & (F.col("rate") > 0)
        & F.col("author").isNotNull()
        & (F.col("id") == LOOKUP_ID)
    )
    return filters.expression_filter(posts(spark, base_dir), cond)


POSTS_COMPOUND_FILTER_SQL = """
SELECT * FROM posts WHERE date_tweet >= DATE '1999-01-01' AND rate > 0
  AND author IS NOT NULL AND id = '100000'
"""


def head_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most recent posts: date descending with nulls last, then id."""
    keys = [("date_tweet", False), ("id", True)]
    return ordering.head_rows(posts(spark, base_dir), keys, 20).select("pos", *POST_COLUMNS)


HEAD_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY date_tweet DESC NULLS LAST, id)::INTEGER AS pos, * FROM (
  SELECT * FROM posts ORDER BY date_tweet DESC NULLS LAST, id LIMIT 20)
"""


def posts_row_count_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six benchmark selections counted in one scan and compared with their expected counts."""
    df = posts(spark, base_dir)
    text = text_of(df, TEXT_OF_ID)
    date, rate = F.col("date_tweet"), F.col("rate")
    specs = [
        ("q1", None),
        ("q2", F.col("id") == LOOKUP_ID),
        ("q3", F.col("tweet") == F.lit(text) if text is not None else F.lit(False)),
        ("q4", (date >= F.lit(YEAR_START)) & (date <= F.lit(YEAR_END))),
        ("q5", (rate >= 1) & (rate <= 3)),
        ("q6", None),
    ]
    return checks.row_count_checks(df, [(name, pred, BENCHMARK_EXPECTED[name]) for name, pred in specs])


POSTS_ROW_COUNT_CHECKS_SQL = """
WITH c AS (SELECT count(*) AS q1,
  count(*) FILTER (WHERE id = '100000') AS q2,
  count(*) FILTER (WHERE tweet = (SELECT tweet FROM posts WHERE id = '1')) AS q3,
  count(*) FILTER (WHERE date_tweet BETWEEN DATE '2017-01-01' AND DATE '2017-12-31') AS q4,
  count(*) FILTER (WHERE rate BETWEEN 1 AND 3) AS q5 FROM posts)
SELECT 'q1' AS "check", 20000000::BIGINT AS expected, q1 AS actual, q1 = 20000000 AS passed FROM c
UNION ALL SELECT 'q2', 1, q2, q2 = 1 FROM c
UNION ALL SELECT 'q3', 1, q3, q3 = 1 FROM c
UNION ALL SELECT 'q4', 1052076, q4, q4 = 1052076 FROM c
UNION ALL SELECT 'q5', 9998846, q5, q5 = 9998846 FROM c
UNION ALL SELECT 'q6', 20000000, q1, q1 = 20000000 FROM c
"""


def posts_author_rate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per author as stored: posts, rated posts, mean rate, first and last post dates."""
    return (
        posts(spark, base_dir)
        .groupBy("author")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("posts"),
            F.count("rate").cast("bigint").alias("rated"),
            F.avg("rate").alias("mean_rate"),
            F.min("date_tweet").alias("first_date"),
            F.max("date_tweet").alias("last_date"),
        )
    )


POSTS_AUTHOR_RATE_SUMMARY_SQL = """
SELECT author, count(*) AS posts, count(rate) AS rated, avg(rate) AS mean_rate,
       min(date_tweet) AS first_date, max(date_tweet) AS last_date
FROM posts GROUP BY author
"""


def posts_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post whose tweet is byte-equal to another post's, with its group's size and first id.

    One row per post rather than an array of ids per text, so a text shared
    by a huge number of posts never has to fit in one row.  Group sizes come
    from a partial aggregation and are checkpointed, so that the join back
    stands alone and the adaptive planner can split a hot text.  Ids are compared as text, so the first id is the
    smallest in text order.
    """
    shared_dir(spark)
    df = posts(spark, base_dir).where(F.col("tweet").isNotNull())
    groups = df.groupBy("tweet").agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"), F.min("id").alias("first_id")
    ).where(F.col("copies") > 1).checkpoint()
    return df.join(groups, on="tweet", how="inner").select("id", "first_id", "copies")


POSTS_DUPLICATE_TEXTS_SQL = """
SELECT p.id, g.first_id, g.copies FROM posts p JOIN (
  SELECT tweet, count(*) AS copies, min(id) AS first_id FROM posts
  WHERE tweet IS NOT NULL GROUP BY tweet HAVING count(*) > 1) g USING (tweet)
"""


def posts_author_activity_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per year and author, the author trimmed and in lower case, with the number of stored spellings."""
    posts = load_table(spark, base_dir, "posts").select(F.col("author").alias("stored"), F.year("date_tweet").alias("year"))
    author = F.lower(F.trim("stored"))
    # Counting per spelling first merges a frequent author's rows before they are shuffled.
    spelled = posts.groupBy("stored", "year").agg(F.count(F.lit(1)).alias("n"))
    return spelled.groupBy(author.alias("author"), "year").agg(
        F.sum("n").alias("posts"), F.count("stored").alias("stored_forms")
    )


POSTS_AUTHOR_ACTIVITY_BY_YEAR_SQL = """
SELECT lower(trim(author, ' ')) AS author, year(date_tweet) AS year, count(*) AS posts,
       count(DISTINCT author) AS stored_forms
FROM posts GROUP BY 1, 2
"""


def post_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each post: its values and the arrivals between which they held.

    ``updates`` arrive in ``load_seq`` order on top of ``stored``; replays of an
    arrival count once and arrivals without an id are left out.  A version starts
    where a value differs from the arrival before.  ``valid_from`` is NULL for the
    stored row, ``valid_to`` for the current version.
    """
    arrivals = updates.where(F.col("id").isNotNull()).select(*POST_COLUMNS, "load_seq").dropDuplicates(["id", "load_seq"])
    states = stored.select(*POST_COLUMNS, F.lit(None).cast("bigint").alias("load_seq")).unionByName(arrivals)
    in_order = Window.partitionBy("id").orderBy(F.col("load_seq").asc_nulls_first())
    values = F.struct(*POST_COLUMNS[1:])
    # The state before is NULL only for a post's first state, as a struct of NULLs is no NULL.
    starts = states.withColumn("_before", F.lag(values).over(in_order)).where(~values.eqNullSafe(F.col("_before"))).drop("_before")
    return starts.select(
        "id",
        F.row_number().over(in_order).cast("bigint").alias("version_no"),
        *POST_COLUMNS[1:],
        F.col("load_seq").alias("valid_from"),
        F.lead("load_seq").over(in_order).alias("valid_to"),
    )


def posts_version_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each post, from its stored row through all arriving ones; the versions read back."""
    target = out_dir or new_run_dir(spark, "post_versions")
    post_versions(posts(spark, base_dir), load_table(spark, base_dir, "post_updates")).write.parquet(target)
    return spark.read.parquet(target)


POSTS_VERSION_HISTORY_SQL = """
WITH states AS (
  SELECT id, author, date_tweet, tweet, rate, NULL::BIGINT AS load_seq FROM posts
  UNION ALL SELECT DISTINCT id, author, date_tweet, tweet, rate, load_seq FROM post_updates WHERE id IS NOT NULL),
starts AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY id ORDER BY load_seq NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR author IS DISTINCT FROM lag(author) OVER w OR date_tweet IS DISTINCT FROM lag(date_tweet) OVER w
    OR tweet IS DISTINCT FROM lag(tweet) OVER w OR rate IS DISTINCT FROM lag(rate) OVER w)
SELECT id, row_number() OVER w AS version_no, author, date_tweet, tweet, rate, load_seq AS valid_from, lead(load_seq) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY id ORDER BY load_seq NULLS FIRST)
"""
