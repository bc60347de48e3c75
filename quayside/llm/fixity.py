"""Fixity audit of WARC archive replicas with Merkle trees.

Each record is hashed, records that start in the same range of offsets are hashed
together in order, and ranges are hashed in turn until one root covers an archive.
Replicas with equal roots hold the same bytes.  Where roots differ, only the
branches that differ are followed down to the records at fault.  Hashes are all
that is compared, so each replica can be hashed where it is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import shared_dir

RANGE = 1 << 16
FANOUT = 16


def warc_records(pages: DataFrame, records_per_archive: int = 1000) -> DataFrame:
    """Write pages as WARC 1.1 resource records: ``archive``, ``record_id``, ``record`` (bytes).

    A hash of ``page_id`` picks the archive.  A null URL or page is written as an
    empty one.
    """
    archives = pages.count() // records_per_archive + 1
    body = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    record = F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))
    archive = F.pmod(F.xxhash64("page_id"), F.lit(archives))
    return pages.select(archive.alias("archive"), F.col("page_id").alias("record_id"), record.alias("record"))


def record_hashes(records: DataFrame) -> DataFrame:
    """Leaves of the trees: ``archive``, ``offset``, ``record_id``, ``hash`` of every record.

    Records are hashed and measured where they are read.  If they do not say at which
    ``offset`` they stand, they follow each other by ``record_id``, equal ones by hash;
    only these small rows are put in order.  A null record has no hash and no length.
    """
    measured = F.sha2("record", 256).alias("hash")
    if "offset" in records.columns:
        return records.select("archive", "offset", "record_id", measured)
    rows = records.select("archive", "record_id", measured, F.coalesce(F.octet_length("record"), F.lit(0)).cast("long").alias("size"))
    before = Window.partitionBy("archive").orderBy("record_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("archive", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"), "record_id", "hash")


def range_hashes(below: DataFrame, width: int) -> DataFrame:
    """One level up: a hash for each range of ``width`` bytes over what starts there, in order."""
    start = F.col("offset") - F.pmod("offset", F.lit(width))
    parts = F.array_sort(F.collect_list(F.struct("offset", "hash")))
    joined = F.array_join(F.transform(parts, lambda p: F.concat(p["offset"].cast("string"), F.lit(":"), p["hash"])), ",")
    return below.groupBy("archive", start.alias("start")).agg(F.sha2(joined, 256).alias("hash")).withColumnRenamed("start", "offset")


def differing(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose hashes differ or stand on one side only, with both hashes."""
    both = left.withColumnRenamed("hash", "l").join(right.withColumnRenamed("hash", "r"), keys, "full")
    return both.where(~F.col("l").eqNullSafe(F.col("r")))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs from the original.

    Both sides are tables of ``record_hashes``.  Returns
    ``archive``, ``offset``, ``record_id``, ``fault`` (``changed``, ``missing``
    or ``extra`` in the replica) and both hashes.  Several records at one
    offset are compared in the order of their hashes.  A null record has no hash
    and counts as changed against one that is there.  Equal replicas, and empty
    ones, give no rows.
    """
    shared_dir(original.sparkSession)
    same_place = Window.partitionBy("archive", "offset").orderBy("hash")
    sides = [r.withColumn("copy", F.row_number().over(same_place)).checkpoint() for r in (original, replica)]
    size = max((s.agg(F.max("offset")).first()[0] or 0) for s in sides)
    levels, width = [], RANGE
    trees = [s.select("archive", "offset", F.coalesce("hash", F.lit("")).alias("hash")) for s in sides]
    while True:
        trees = [range_hashes(t, width) for t in trees]
        levels.append((width, trees))
        if width > size:
            break
        width *= FANOUT
    faulty, above = None, 0
    for width, (left, right) in reversed(levels):
        if faulty is not None:
            inside = [t.withColumn("up", F.col("offset") - F.pmod("offset", F.lit(above))) for t in (left, right)]
            left, right = [t.join(faulty, ["archive", "up"], "left_semi").drop("up") for t in inside]
        # Few rows: checkpointing them keeps each level's plan apart from the next one's.
        found = differing(left, right, ["archive", "offset"]).select("archive", F.col("offset").alias("up")).checkpoint()
        faulty, above = found, width
    start = F.col("offset") - F.pmod("offset", F.lit(RANGE))
    left, right = [s.withColumn("up", start).join(faulty, ["archive", "up"], "left_semi").drop("up") for s in sides]
    left = left.select("archive", "offset", "copy", F.col("record_id").alias("a"), F.col("hash").alias("original_hash"), F.lit(True).alias("in_l"))
    right = right.select("archive", "offset", "copy", F.col("record_id").alias("b"), F.col("hash").alias("replica_hash"), F.lit(True).alias("in_r"))
    both = left.join(right, ["archive", "offset", "copy"], "full")
    wrong = both.where(~F.col("original_hash").eqNullSafe(F.col("replica_hash")) | F.col("in_l").isNull() | F.col("in_r").isNull())
    fault = F.when(F.col("in_r").isNull(), "missing").when(F.col("in_l").isNull(), "extra").otherwise("changed")
    return wrong.select(
        "archive", "offset", F.coalesce("a", "b").alias("record_id"), fault.alias("fault"), "original_hash", "replica_hash"
    )
