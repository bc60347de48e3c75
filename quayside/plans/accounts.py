"""Relational account table: Parquet import, keyed migration, JSON publishing.

The source is any DataFrame read from the relational database, normally
:func:`quayside.sources.jdbc.read_jdbc_table`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.functions import status as S
from quayside.operators import aggregate, keyed
from quayside.session import new_run_dir
from quayside.sources.tables import load_table


def import_table(spark: SparkSession, source: DataFrame, target: str) -> DataFrame:
    """Copy a relational table into a new Parquet catalog table; fail if the name exists.

    Columns, order, types and values are kept (wall-clock timestamps stay
    ``TIMESTAMP_NTZ``).  The existence check comes before any read.
    """
    if spark.catalog.tableExists(target):
        raise ValueError(f"table {target} already exists")
    source.write.mode("errorifexists").format("parquet").saveAsTable(target)
    return spark.table(target)


def keyed_migration(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    target_columns: Sequence[str],
    rejects_table: str,
) -> DataFrame:
    """Copy ``source`` into the keyed table ``target`` by column position; key = first column.

    Each source row is read once: one pass tags every row with its failure
    reason (NULL key) and stores the tagged rows in a staging table, counted
    with an observation.  Rejects go to ``rejects_table``; the rest are
    written by key (last arrival wins on a repeated key).  Returns one row:
    ``rows_read``, ``rows_written`` (rows stored) and ``rows_failed``.
    """
    if len(target_columns) != len(source.columns):
        raise ValueError("target columns must match the source columns by position")
    key = target_columns[0]
    renamed = source.toDF(*target_columns)
    seq = "_arrival"
    tagged = renamed.withColumn(seq, F.monotonically_increasing_id()).withColumn(
        "reason", F.when(F.col(key).isNull(), F.lit("null key"))
    )
    seen = Observation("migration")
    staged = keyed.staging_name(target, "attempts")
    tagged.observe(
        seen, F.count(F.lit(1)).alias("read"), F.count_if(F.col("reason").isNotNull()).alias("failed")
    ).write.format("parquet").saveAsTable(staged)
    attempts = spark.table(staged)
    attempts.where(F.col("reason").isNotNull()).write.mode("append").format("parquet").saveAsTable(rejects_table)
    good = attempts.where(F.col("reason").isNull()).drop("reason")
    winners = keyed.latest_per_key(good, key, seq).drop(seq)
    if spark.catalog.tableExists(target):
        keyed.replace_by_key(spark, target, winners, key)
    else:
        winners.write.format("parquet").saveAsTable(target)
    written = spark.table(target).count()
    spark.sql(f"DROP TABLE {staged}")
    metrics = seen.get
    return spark.createDataFrame(
        [(int(metrics["read"]), int(written), int(metrics["failed"]))],
        "rows_read bigint, rows_written bigint, rows_failed bigint",
    )


def sightings(feed: DataFrame) -> DataFrame:
    """What the newest status of each user in the feed says of them: ``user_id``, ``seen_at``, ``seen_name``, ``seen_followers``."""
    parsed = S.with_parsed(feed.select("partition", "offset", "timestamp", "value"), "status", S.parse_payload(F.col("value")))
    st = F.col("status")
    seen = parsed.select(
        S.integer_field(st, "$.user.id").alias("user_id"),
        S.status_created_at(st).alias("created"),
        S.string_field(st, "$.user.screen_name").alias("seen_name"),
        S.integer_field(st, "$.user.followers_count").try_cast("int").alias("seen_followers"),
        "timestamp", "partition", "offset",
    ).where("created IS NOT NULL AND seen_name IS NOT NULL")
    placed = seen.select(
        "user_id", "seen_name", "seen_followers", S.utc_wall_clock(F.col("created")).alias("seen_at"),
        F.struct("created", "timestamp", "partition", "offset").alias("place"),
    )
    return keyed.latest_per_key(placed, "user_id", "place").drop("place")


def accounts_feed_refresh(spark: SparkSession, accounts_table: str, feed: DataFrame) -> DataFrame:
    """Bring the accounts table up to date with the feed's newest statuses; the table afterwards.

    An account last updated before its user's newest status takes the screen name
    and, where given, the follower count from there.  Unknown users are added
    with these figures alone.  Running it again changes nothing.
    """
    stored = spark.table(accounts_table)
    both = stored.join(sightings(feed), "user_id", "full")
    newer = F.col("seen_at").isNotNull() & (F.col("updated_at").isNull() | (F.col("updated_at") < F.col("seen_at")))
    taken = {
        "screen_name": F.col("seen_name"),
        "followers_count": F.coalesce("seen_followers", "followers_count"),
        "updated_at": F.col("seen_at"),
    }
    columns = [F.when(newer, taken[c]).otherwise(F.col(c)).alias(c) if c in taken else F.col(c) for c in stored.columns]
    return keyed.replace_rows(spark, accounts_table, both.select(*columns))


def json_lines(df: DataFrame, key: str) -> DataFrame:
    """Each row as one self-contained JSON object line, NULL fields kept.

    Timestamps are ISO-8601 text with all six fraction digits (Spark's
    default keeps only milliseconds); wall-clock timestamps carry no zone.
    Newlines inside strings are escaped, so a line never contains a raw
    newline.
    """
    options = {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    line = F.to_json(F.struct(*[F.col(c) for c in df.columns]), options)
    return df.select(F.col(key), line.alias("line"))


def publish_lines(lines: DataFrame, topic_or_path: str, kafka_servers: str | None = None) -> None:
    """Publish each line without a key: to a Kafka topic, or appended to a text folder."""
    if kafka_servers:
        (
            lines.select(F.col("line").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", topic_or_path)
            .save()
        )
    else:
        lines.select(F.col("line").alias("value")).write.mode("append").option("lineSep", "\n").text(topic_or_path)


def stream_publish_json(spark: SparkSession, base_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Every account as one JSON line, published without a key; returns ``(user_id, line)``."""
    lines = json_lines(load_table(spark, base_dir, "accounts"), "user_id")
    publish_lines(lines, topic_dir or new_run_dir(spark, "published_accounts"))
    return lines


COUNT_COLUMNS = ["followers_count", "friends_count", "statuses_count"]


def describe_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the accounts' count columns, one row each."""
    return aggregate.describe_columns(load_table(spark, base_dir, "accounts"), COUNT_COLUMNS)


DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean,"
    f" CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev,"
    f" min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM accounts"
    for c in COUNT_COLUMNS
)
