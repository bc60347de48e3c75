"""Relational tables over JDBC, read in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None) -> tuple:
    """Smallest and largest value of ``column``, computed by the database (one row back)."""
    row = (
        spark.read.format("jdbc")
        .options(url=url, query=f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}", **(properties or {}))
        .load()
        .first()
    )
    return row[0], row[1]


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int = 8,
    fetch_size: int = 10_000,
    properties: dict | None = None,
) -> DataFrame:
    """Read a whole table in ``num_partitions`` parallel key ranges.

    Bounds come from the database; Spark's range predicates cover every row
    exactly once (the first range also takes NULL keys, the last is open
    ended), and each task streams its range with ``fetchsize`` rows per
    round trip instead of buffering it.
    """
    props = dict(properties or {})
    lo, hi = key_bounds(spark, url, table, partition_column, props)
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, fetchsize=str(fetch_size), **props)
    if lo is None:
        return reader.load()
    return reader.options(
        partitionColumn=partition_column,
        lowerBound=str(lo),
        upperBound=str(hi if hi != lo else lo + 1),
        numPartitions=str(num_partitions),
    ).load()
