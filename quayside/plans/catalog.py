"""Catalog job: register the project's tables in one database and query them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.session import new_database
from quayside.sources.catalog import count_tables_by_name, register_tables

PROJECT_TABLES = [
    "posts", "post_updates", "feed_messages", "posts_history", "posts_landing",
    "hotel_prices", "field_rows", "accounts", "archive_files",
]


def catalog_table_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of each project table, queried by name from a new catalog database."""
    db = new_database(spark, "tables")
    register_tables(spark, db, base_dir, PROJECT_TABLES)
    return count_tables_by_name(spark, db)


CATALOG_TABLE_QUERY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in PROJECT_TABLES
)
