"""Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``base_dir``.

    Nothing is selected or cast here, so later filters and projections reach
    the Parquet scan as pushed filters and a pruned read schema.
    """
    return spark.read.parquet(table_path(base_dir, name))
