"""Status streams: keep each status id's earliest record, in whatever order records arrive.

A status may arrive several times, also after a copy with a later timestamp.
Every micro-batch therefore keeps what it found, with each record's place in
time, in a folder of its own; the earliest record of an id is picked over all
of them.  A replayed batch rewrites its own folder, and nothing is ever too late.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import status as S
from quayside.operators import keyed
from quayside.session import path_exists
from quayside.streaming.positions import POSITION, attempt_dir, own_attempt
from quayside.streaming.topic import run_once

SEEN = "seen struct<timestamp: timestamp, partition: int, offset: long>"
MENTION_SCHEMA = f"status_id long, {SEEN}, hour timestamp, mention boolean"
LANDING_SCHEMA = f"id string, author string, tweet string, rate int, time_extract timestamp_ntz, {SEEN}"


def checked_statuses(records: DataFrame) -> DataFrame:
    """Records with their parsed ``status``, ``status_id``, place in time ``seen``, and a ``reason`` if they are no status.

    A status is one JSON object with a 64-bit whole number ``id`` and a string ``text``.
    """
    parsed = S.with_parsed(records.select(*POSITION, "timestamp", "value"), "status", S.parse_payload(F.col("value")))
    st = F.col("status")
    status_id = F.when(S.is_string(st, "$.text"), S.integer_field(st, "$.id"))
    reason = F.coalesce(S.quarantine_reason(F.col("value"), st), F.when(status_id.isNull(), F.lit("no_status")))
    return parsed.select(
        "*", status_id.alias("status_id"), reason.alias("reason"), F.struct("timestamp", "partition", "offset").alias("seen")
    )


def record_mentions(records: DataFrame, keywords: Sequence[str], out_dir: str, checkpoint: str) -> None:
    """Keep every status's creation hour and whether its text holds a keyword as a whole word."""

    def write(batch: DataFrame, batch_id: int) -> None:
        st = F.col("status")
        hour = F.timestamp_seconds(F.floor(F.unix_seconds(S.status_created_at(st)) / 3600) * 3600)
        mention = S.contains_keyword(S.string_field(st, "$.text"), keywords)
        found = checked_statuses(batch).where("reason IS NULL").select("status_id", "seen", hour.alias("hour"), mention.alias("mention"))
        target = attempt_dir(out_dir, own_attempt(batch.sparkSession, batch_id))
        keyed.earliest_per_key(found, "status_id", "seen").write.mode("overwrite").parquet(target)

    run_once(records.writeStream.foreachBatch(write), checkpoint)


def hourly_mentions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Statuses and mentions per UTC hour of creation, each status id counted once."""
    found = spark.read.schema(MENTION_SCHEMA).parquet(out_dir).select("status_id", "seen", "hour", "mention")
    return keyed.earliest_per_key(found, "status_id", "seen").groupBy("hour").agg(
        F.count(F.lit(1)).alias("statuses"), F.count_if("mention").alias("mentions")
    )


def _rows_to_load(checked: DataFrame, landing: str, root: str, attempt: tuple[str, int]) -> DataFrame:
    """One landing row per status id that the table lacks, or that was loaded before from a later record."""
    spark, st = checked.sparkSession, F.col("status")
    rows = checked.where("reason IS NULL").select(
        F.col("status_id").cast("string").alias("id"),
        S.string_field(st, "$.user.screen_name").alias("author"),
        S.string_field(st, "$.text").alias("tweet"),
        F.lit(None).cast("int").alias("rate"),
        S.utc_wall_clock(F.col("timestamp")).alias("time_extract"),
        "seen",
    )
    first = keyed.earliest_per_key(rows, "id", "seen")
    stored = spark.table(landing).where("id IS NOT NULL").select("id", F.lit(True).alias("_stored")).distinct()
    tagged = first.join(stored, "id", "left").withColumn("_known", F.lit(None).cast(first.schema["seen"].dataType))
    if path_exists(spark, root):
        loads = spark.read.schema(f"{LANDING_SCHEMA}, run string, batch_id long").parquet(root)
        others = loads.where(~((F.col("run") == attempt[0]) & (F.col("batch_id") == attempt[1])))
        tagged = tagged.drop("_known").join(others.groupBy("id").agg(F.min("seen").alias("_known")), "id", "left")
    wanted = F.when(F.col("_known").isNotNull(), F.col("seen") < F.col("_known")).otherwise(F.col("_stored").isNull())
    return tagged.where(wanted).select(*first.columns)


def load_landing(records: DataFrame, landing: str, out_dir: str, checkpoint: str) -> None:
    """Add every new status of the stream to the catalog table ``landing``; rows from elsewhere stay unchanged.

    Each batch first stores its rejected records, with a reason, under
    ``<out_dir>/quarantine`` and the rows to load under ``<out_dir>/loaded``.
    Only then does it put those rows into the table by id, so a batch replayed
    after a failure puts the same rows again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, root = batch.sparkSession, f"{out_dir}/loaded"
        attempt = own_attempt(spark, batch_id)
        target = attempt_dir(root, attempt)
        if not path_exists(spark, f"{target}/_SUCCESS"):
            checked = checked_statuses(batch)
            rejected = checked.where("reason IS NOT NULL").select(*POSITION, "timestamp", "value", "reason")
            rejected.dropDuplicates(POSITION).write.mode("overwrite").parquet(attempt_dir(f"{out_dir}/quarantine", attempt))
            _rows_to_load(checked, landing, root, attempt).write.mode("overwrite").parquet(target)
        rows = spark.read.schema(LANDING_SCHEMA).parquet(target).select(*spark.table(landing).columns)
        if spark.table(landing).join(rows.select("id"), "id", "left_semi").isEmpty():
            rows.write.insertInto(landing)
        else:
            keyed.replace_by_key(spark, landing, rows, "id")

    run_once(records.writeStream.foreachBatch(write), checkpoint)
    records.sparkSession.catalog.refreshTable(landing)
