"""Landing and history tables: snapshot, filtered append, reset and rollover.

A landing table receives fresh rows; periodically its rows move into a
history table with the same columns, and landing is reset, optionally
keeping a recent slice.  The rollover here fills history before it touches
landing, inserts only keys that history lacks (so rows kept in landing are
not duplicated on the next run), and can resume after a failure.
Writers into landing must be stopped until a rollover succeeds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class RolloverError(ValueError):
    """A rollover's preconditions do not hold; nothing was changed."""


def snapshot_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy a table's definition and rows under a new name; fails if the name exists."""
    if spark.catalog.tableExists(target):
        raise ValueError(f"table {target} already exists")
    spark.sql(f"CREATE TABLE {target} LIKE {source}")
    spark.table(source).write.insertInto(target)
    return spark.table(target)


def append_where(spark: SparkSession, target: str, source: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """Append the rows of ``source`` matching ``predicate`` to ``target``, by column position.

    No de-duplication: a row already in ``target`` is appended again.  A
    NULL predicate result does not pass.
    """
    rows = source if predicate is None else source.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    if len(rows.columns) != len(spark.table(target).columns):
        raise ValueError("source and target differ in their number of columns")
    rows.write.insertInto(target)
    return spark.table(target)


def _resolve(df: DataFrame, predicate: Column | str | None) -> DataFrame | None:
    """Apply ``predicate`` lazily; analysis errors surface here, before any write."""
    if predicate is None:
        return None
    filtered = df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)
    filtered.schema  # forces analysis
    return filtered


def overwrite_from(spark: SparkSession, table: str, rows: DataFrame | None) -> None:
    """Replace the rows of ``table`` with ``rows`` (or empty it), keeping its definition."""
    if rows is None:
        spark.sql(f"TRUNCATE TABLE {table}")
    else:
        rows.write.insertInto(table, overwrite=True)


def reset_table(spark: SparkSession, table: str, keep_where: Column | str | None = None) -> DataFrame:
    """Empty ``table`` but keep its definition, restoring only rows matching ``keep_where``.

    The predicate is resolved against the table before anything changes.
    The rows to keep are copied to a table named for this run first, because Spark will
    not overwrite a table that the same query reads; the copy is dropped
    afterwards.
    """
    _resolve(spark.table(table), keep_where)
    if keep_where is None:
        overwrite_from(spark, table, None)
        return spark.table(table)
    snap = f"{table}_kept_{uuid.uuid4().hex[:10]}"
    snapshot_table(spark, table, snap)
    overwrite_from(spark, table, _resolve(spark.table(snap), keep_where))
    spark.sql(f"DROP TABLE {snap}")
    return spark.table(table)


#: Property that marks a table as a rollover's complete snapshot.
SNAPSHOT_MARK = "quayside.rollover_snapshot"


def _identity(spark: SparkSession, name: str) -> tuple:
    """Catalog, database and table that a name stands for, however it is written."""
    t = spark.catalog.getTable(name)
    return t.catalog, tuple(t.namespace or ()), t.name


def _is_marked(spark: SparkSession, name: str) -> bool:
    return SNAPSHOT_MARK in {r.key for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def _same_columns(a: DataFrame, b: DataFrame) -> bool:
    return [(f.name, f.dataType) for f in a.schema.fields] == [(f.name, f.dataType) for f in b.schema.fields]


def landing_rollover(
    spark: SparkSession,
    landing: str,
    history: str,
    key: str,
    keep_where: Column | str | None = None,
    force: bool = False,
) -> None:
    """Move ``landing`` into ``history`` without duplicating keys, then reset ``landing``.

    1. Check: the landing name contains "landing" (unless ``force``), both
       tables exist, differ and have the same columns, ``keep_where``
       resolves, and landing has no NULL key.  Nothing is written before.
    2. Snapshot landing under a per-run working name, mark it complete with a
       table property, and rename it to ``<landing>_tmp``.
    3. Insert the snapshot rows whose key history lacks (one per key).
    4. Overwrite landing with the snapshot rows matching ``keep_where``
       (NULL never matches), or empty it.
    5. Drop the snapshot.

    A run that finds a marked snapshot resumes at step 3: steps 3 and 4 are safe
    to repeat, so a failure anywhere loses and duplicates nothing.  A table of
    that name without the mark is somebody else's copy, maybe an old one; the
    rollover refuses it before any write.
    """
    short = landing.split(".")[-1]
    if not force and "landing" not in short:
        raise RolloverError(f"{landing!r} does not look like a landing table; pass force=True")
    for name in (landing, history):
        if not spark.catalog.tableExists(name):
            raise RolloverError(f"table {name} does not exist")
    if _identity(spark, landing) == _identity(spark, history):
        raise RolloverError("landing and history must differ")
    done_snapshot = f"{landing}_tmp"
    resuming = spark.catalog.tableExists(done_snapshot)
    if resuming and not _is_marked(spark, done_snapshot):
        raise RolloverError(f"{done_snapshot} is no snapshot of a rollover; drop or rename it first")
    source_name = done_snapshot if resuming else landing
    source = spark.table(source_name)
    if not _same_columns(source, spark.table(history)):
        raise RolloverError("landing and history have different columns")
    try:
        _resolve(source, keep_where)
    except Exception as exc:
        raise RolloverError(f"keep_where does not resolve: {exc}") from exc
    if not source.where(F.col(key).isNull()).isEmpty():
        raise RolloverError(f"landing has rows with a NULL {key}")

    if not resuming:
        wip = f"{landing}_tmp__wip_{uuid.uuid4().hex[:10]}"
        snapshot_table(spark, landing, wip)
        spark.sql(f"ALTER TABLE {wip} SET TBLPROPERTIES ('{SNAPSHOT_MARK}' = 'complete')")
        spark.sql(f"ALTER TABLE {wip} RENAME TO {done_snapshot}")

    snap = spark.table(done_snapshot)
    absent = snap.dropDuplicates([key]).join(spark.table(history).select(key), on=key, how="left_anti")
    absent.select(*snap.columns).write.insertInto(history)
    overwrite_from(spark, landing, _resolve(spark.table(done_snapshot), keep_where))
    spark.sql(f"DROP TABLE {done_snapshot}")
