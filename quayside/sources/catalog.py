"""Catalog databases over Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import table_path


def register_tables(spark: SparkSession, database: str, base_dir: str, names: Iterable[str]) -> None:
    """Register Parquet tables of ``base_dir`` as external tables of ``database``.

    No data is copied: each table points at its Parquet location, so a
    catalog query reads the files in place with pushdown and pruning.
    """
    for name in names:
        spark.catalog.createTable(f"{database}.{name}", path=table_path(base_dir, name), source="parquet")


def count_tables_by_name(spark: SparkSession, database: str) -> DataFrame:
    """List databases and tables, select ``database``, and count each table's rows by name.

    The session's current database is restored afterwards; the returned
    DataFrame is already resolved against the named tables, and its counts
    run as one job (one partial count per scan, unioned).
    """
    databases = {r[0] for r in spark.sql("SHOW DATABASES").collect()}
    if database not in databases:
        raise ValueError(f"database {database!r} does not exist")
    previous = spark.catalog.currentDatabase()
    spark.sql(f"USE {database}")
    try:
        names = sorted(r.tableName for r in spark.sql("SHOW TABLES").collect() if not r.isTemporary)
        parts = [
            spark.sql(f"SELECT '{n.lower()}' AS table_name, count(*) AS row_count FROM {n}") for n in names
        ]
    finally:
        spark.sql(f"USE {previous}")
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("bigint"))
