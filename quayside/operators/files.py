"""Line-oriented text datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.status import strip_one_newline


def append_lines(df: DataFrame, path: str, value_col: str = "value") -> None:
    """Append each record as one line of the text dataset at ``path``.

    The dataset is created on the first write; later writes only add files.
    One trailing newline of each record is dropped because the writer ends
    every line with one.  Bytes are written as they are, not re-encoded.
    """
    lines = df.select(strip_one_newline(F.col(value_col)).cast("string").alias("value"))
    lines.write.mode("append").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text dataset as bytes (column ``line``)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("line"))
