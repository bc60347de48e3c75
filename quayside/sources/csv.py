"""CSV with a header row and inferred column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType

from quayside.operators.columns import nan_to_null


def read_csv_typed(
    spark: SparkSession,
    path: str,
    widen_integers: bool = True,
    nan_as_null: bool = True,
    schema: str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """Read CSV files with a header row as a typed table.

    Without ``schema`` the types are inferred (an extra pass over the data;
    give a schema for large inputs to save it).  Inference narrows integer
    columns to ``INT`` when the sample fits; ``widen_integers`` turns them
    back into ``BIGINT`` so that identifiers keep a stable type.  ISO dates
    come back as dates.  ``nan_as_null`` makes NaN in floating columns a
    NULL, the library's single form of "missing".  By Spark's CSV
    convention an empty field, quoted or not, reads as NULL; files written
    with a ``null_value`` marker (see :func:`write_csv`) keep empty text
    and NULL apart when read with the same marker.
    """
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    df = reader.csv(path)
    if widen_integers:
        narrow = (ByteType, ShortType, IntegerType)
        df = df.withColumns(
            {f.name: F.col(f.name).cast("bigint") for f in df.schema.fields if isinstance(f.dataType, narrow)}
        )
    return nan_to_null(df) if nan_as_null else df


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", null_value: str | None = None) -> None:
    """Write a DataFrame as CSV files with a header row (ISO dates, plain decimals).

    Leading and trailing spaces of text are kept (Spark trims them by
    default when writing CSV).  ``null_value`` writes NULL as that marker,
    so that empty text survives a round trip.
    """
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)
