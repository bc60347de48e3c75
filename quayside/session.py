"""Session helpers: where shared work files go, and per-run catalog databases.

Jobs that cut lineage or stage data write under the folder that the cluster
names in ``spark.checkpoint.dir``.  It is read from the session and never
invented here: on a cluster it must be shared storage that every executor
can reach, so a machine-local temporary folder would be wrong.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", label)
    return f"{shared_dir(spark)}/quayside/{safe}-{uuid.uuid4().hex[:12]}"


def new_database(spark: SparkSession, label: str) -> str:
    """Create a catalog database stored under the shared folder; return its name.

    Managed tables created in it live in shared storage, not in a local
    ``spark-warehouse`` folder.
    """
    safe = re.sub(r"[^a-z0-9_]+", "_", label.lower())
    name = f"{safe}_{uuid.uuid4().hex[:10]}"
    location = f"{shared_dir(spark)}/quayside/warehouse/{name}.db"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def file_system(spark: SparkSession, path: str) -> tuple:
    """Hadoop's file system for ``path``, and the path as Hadoop takes it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    files, at = file_system(spark, path)
    return files.exists(at)
