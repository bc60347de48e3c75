"""Keyed writes on Parquet catalog tables: upsert (last write wins) and insert (first wins).

Parquet tables have no MERGE, and Spark refuses to overwrite a table that
the same query reads.  So an upsert builds the new table in a staging table
of its own (a per-run name), overwrites the target's rows from it, and drops
the staging table; an insert only appends, but it stores every row's
outcome before appending, because evaluated afterwards every inserted row
would look like an existing key.

A table made by :func:`create_keyed_table` is partitioned by a hash of its key;
an upsert then reads and rewrites only the partitions that its keys fall into.

Winners per key come from one ``groupBy(key)`` whose ``max``/``min`` of a
struct led by the arrival order merges partially before the shuffle, so a
key that arrives very often is reduced inside each map task.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import shared_dir

OUTCOME = "outcome"
KEY_PART, PARTS_PROPERTY = "key_part", "quayside.key_parts"


def _pick_per_key(df: DataFrame, key: str, order: str, latest: bool, *groups: Column) -> DataFrame:
    rest = [c for c in df.columns if c not in (key, order)]
    agg = F.max if latest else F.min
    best = agg(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_w")
    picked = df.groupBy(key, *groups).agg(best)
    return picked.select(*[F.col(key) if c == key else F.col(f"_w.{c}") for c in df.columns])


def latest_per_key(df: DataFrame, key: str, order: str, keyless: bool = False) -> DataFrame:
    """The row with the largest ``order`` for each non-null key (whole rows, nulls kept).

    With ``keyless``, rows without a key are there too, one for each ``order``.
    """
    if keyless:
        return _pick_per_key(df, key, order, True, F.when(F.col(key).isNull(), F.col(order)).alias("_keyless"))
    return _pick_per_key(df.where(F.col(key).isNotNull()), key, order, latest=True)


def earliest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the smallest ``order`` for each non-null key (whole rows, nulls kept)."""
    return _pick_per_key(df.where(F.col(key).isNotNull()), key, order, latest=False)


def staging_name(target: str, label: str) -> str:
    """A per-run working table name beside ``target``."""
    return f"{target}__{label}_{uuid.uuid4().hex[:10]}"


def _key_part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def create_keyed_table(spark: SparkSession, name: str, rows: DataFrame, key: str, parts: int) -> None:
    """Create the catalog table ``name`` for upserts by ``key``: ``rows`` spread over ``parts`` partitions.

    The partition number is an extra last column, ``key_part``.  Choose
    ``parts`` so that one partition holds about a gigabyte.  Overwriting such a
    table replaces the partitions that get rows and leaves all others alone.
    """
    spread = rows.withColumn(KEY_PART, _key_part(key, parts)).hint("rebalance", KEY_PART)
    spread.write.format("parquet").partitionBy(KEY_PART).option("partitionOverwriteMode", "dynamic").saveAsTable(name)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{PARTS_PROPERTY}' = '{parts}')")


def _beside(spark: SparkSession, target: str, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Stored rows to write again beside ``rows``, which have other keys, and ``rows`` as the table takes them."""
    stored = spark.table(target)
    if KEY_PART in stored.columns:
        parts = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {target}").collect()}[PARTS_PROPERTY]
        rows = rows.withColumn(KEY_PART, _key_part(key, int(parts)))
        touched = [r[0] for r in rows.select(KEY_PART).distinct().collect()]
        stored = stored.where(F.col(KEY_PART).isin(touched))
    return stored.join(rows.select(key), on=key, how="left_anti"), rows


def replace_rows(spark: SparkSession, target: str, kept: DataFrame, fresh: DataFrame | None = None) -> DataFrame:
    """Replace the rows of ``target`` with ``kept`` plus ``fresh``.

    ``kept`` may read ``target`` (typically its untouched rows); it is first
    written to a staging table of this run.  The target is then overwritten
    from the staging table and ``fresh``, which must not read ``target``;
    the target keeps its definition and location, and the staging table is
    dropped.  Only ``kept`` is written twice.  If the overwrite fails, the
    staging table still holds the kept rows under the name in the error.
    """
    staged = staging_name(target, "staged")
    kept.write.format("parquet").saveAsTable(staged)
    columns = spark.table(target).columns
    rows = spark.table(staged).select(*columns)
    if fresh is not None:
        rows = rows.unionByName(fresh.select(*columns))
    if KEY_PART in columns:
        rows = rows.hint("rebalance", KEY_PART)
    try:
        rows.write.insertInto(target, overwrite=True)
    except Exception as exc:
        raise RuntimeError(f"overwriting {target} failed; its kept rows are in {staged}") from exc
    spark.sql(f"DROP TABLE {staged}")
    return spark.table(target)


def _write_rejects(rejects: DataFrame, rejects_table: str | None) -> None:
    if rejects_table is not None:
        rejects.write.mode("append").format("parquet").saveAsTable(rejects_table)


def upsert(
    spark: SparkSession,
    target: str,
    updates: DataFrame,
    key: str,
    order: str,
    rejects_table: str | None = None,
) -> DataFrame:
    """Load ``updates``, read once, into the catalog table ``target`` by ``key``; the latest row wins.

    Exact replays (rows repeating an ``order`` value) count once.  Rows with
    a NULL key are rejected with reason ``null key`` and written to
    ``rejects_table`` first.  For each key, the update with the largest
    ``order`` replaces the whole stored row (NULLs included) or is added;
    untouched rows are kept.  The result is staged and then replaces the
    target's rows, so running the same updates again gives the same table.
    Rows are compared, so no column may hold maps.  Returns the table afterwards.
    """
    shared_dir(spark)
    columns = [c for c in spark.table(target).columns if c != KEY_PART]
    if rejects_table is None:
        updates = updates.where(F.col(key).isNotNull()).select(*columns, order)
    # Columns that the target lacks come last, so they never decide which row is the latest.
    arrived = updates.select(*columns, order, *updates.drop(*columns, order).columns)
    picked = latest_per_key(arrived, key, order, keyless=True).checkpoint()
    rejects = picked.where(F.col(key).isNull()).select(*updates.columns, F.lit("null key").alias("reason"))
    _write_rejects(rejects.hint("rebalance"), rejects_table)
    winners = picked.where(F.col(key).isNotNull()).select(*columns)
    kept, winners = _beside(spark, target, winners, key)
    return replace_rows(spark, target, kept.unionByName(winners)).drop(KEY_PART)


def replace_by_key(spark: SparkSession, target: str, rows: DataFrame, key: str) -> DataFrame:
    """Write ``rows`` (unique keys, not reading ``target``) into ``target`` by key.

    Each row replaces the stored row with its key or is added.  Stored rows
    with other keys are staged, then the target is overwritten with them
    and ``rows``, so ``rows`` is written once.
    """
    kept, rows = _beside(spark, target, rows, key)
    return replace_rows(spark, target, kept, rows).drop(KEY_PART)


def classify_inserts(stored_keys: DataFrame, arrivals: DataFrame, key: str, order: str) -> DataFrame:
    """Outcome of each arrival under insert semantics, first reason that applies.

    ``null_key`` (key NULL), ``key_exists`` (key already stored),
    ``repeated_key`` (an earlier arrival has the key), else ``inserted``.
    The earliest arrival per key comes from a partial aggregation; the
    stored-key test is a join on the key, which the adaptive planner turns
    into a broadcast when the keys turn out small and splits when skewed.
    Rows without a key stay out of the joins, where they would all meet in one task.
    """
    missing = arrivals.where(F.col(key).isNull()).withColumn(OUTCOME, F.lit("null_key"))
    arrivals = arrivals.where(F.col(key).isNotNull())
    first = arrivals.groupBy(key).agg(F.min(order).alias("_first"))
    stored = stored_keys.select(key).distinct().withColumn("_stored", F.lit(True))
    tagged = arrivals.join(first, on=key, how="left").join(stored, on=key, how="left")
    outcome = (
        F.when(F.col("_stored"), "key_exists")
        .when(F.col(order) != F.col("_first"), "repeated_key")
        .otherwise("inserted")
    )
    return tagged.withColumn(OUTCOME, outcome).drop("_first", "_stored").unionByName(missing)


def insert_new(
    spark: SparkSession,
    target: str,
    arrivals: DataFrame,
    key: str,
    order: str,
    outcomes_table: str,
) -> DataFrame:
    """Insert arrivals by key, keeping stored rows, and report every row's outcome.

    Exact replays (rows repeating ``order``) count once.  Every arrival's
    outcome is stored in ``outcomes_table`` *before* anything is appended;
    then the ``inserted`` rows are appended to ``target`` by column
    position.  Returns the stored outcomes.
    """
    columns = spark.table(target).columns
    once = arrivals.dropDuplicates([order])
    classify_inserts(spark.table(target), once, key, order).write.format("parquet").saveAsTable(outcomes_table)
    stored = spark.table(outcomes_table)
    stored.where(F.col(OUTCOME) == "inserted").select(*columns).write.insertInto(target)
    return stored


def rejects_of(outcomes: DataFrame, reasons: Sequence[str] | None = None) -> DataFrame:
    """Rows that were not inserted, with their outcome as ``reason``."""
    rejected = outcomes.where(F.col(OUTCOME) != "inserted")
    if reasons:
        rejected = rejected.where(F.col(OUTCOME).isin(list(reasons)))
    return rejected.withColumnRenamed(OUTCOME, "reason")
