"""Jobs over the six-field table ``field_rows``.

``field_rows`` is a generic table of six fields where ``field1``-``field4``
form a repeating key, ``field5`` is numeric with 48 as a "missing" sentinel,
and ``row_no`` is each row's position in the source file (so "first" means
smallest ``row_no``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import aggregate, columns, median, ordering
from quayside.sources.csv import read_csv_typed
from quayside.sources.tables import load_table

KEY4 = ["field1", "field2", "field3", "field4"]
KEY3 = ["field1", "field2", "field3"]
ORDER = "row_no"
SENTINEL = 48


def fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "field_rows")


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and column count of the six-field table."""
    return aggregate.table_shape(fields(spark, base_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, 7 AS column_count FROM field_rows"


def field_drop_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """One whole row per key field1-field4: the first in file order."""
    return aggregate.drop_duplicates(fields(spark, base_dir), KEY4, ORDER)


FIELD_DROP_DUPLICATES_SQL = """
SELECT row_no, field1, field2, field3, field4, field5, field6 FROM (
  SELECT *, row_number() OVER (PARTITION BY field1, field2, field3, field4 ORDER BY row_no) AS rn
  FROM field_rows) WHERE rn = 1
"""


def field_group_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key field1-field4, the first non-missing field5 and field6, separately."""
    return aggregate.group_first(fields(spark, base_dir), KEY4, ORDER, ["field5", "field6"])


FIELD_GROUP_FIRST_SQL = """
SELECT field1, field2, field3, field4,
       arg_min(field5, row_no) FILTER (WHERE field5 IS NOT NULL) AS field5,
       arg_min(field6, row_no) FILTER (WHERE field6 IS NOT NULL) AS field6
FROM field_rows GROUP BY field1, field2, field3, field4
"""


def field_group_multi_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key field1-field3: min, max, first and last field5, count of field6."""
    spec = {"field5": ["min", "max", "first", "last"], "field6": ["count"]}
    return aggregate.group_multi_agg(fields(spark, base_dir), KEY3, spec, ORDER)


FIELD_GROUP_MULTI_AGG_SQL = """
SELECT field1, field2, field3,
       min(field5) AS field5_min, max(field5) AS field5_max,
       arg_min(field5, row_no) FILTER (WHERE field5 IS NOT NULL) AS field5_first,
       arg_max(field5, row_no) FILTER (WHERE field5 IS NOT NULL) AS field5_last,
       count(field6) AS field6_count
FROM field_rows GROUP BY field1, field2, field3
"""


def collect_field_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted array of the non-null field5 values per key field1-field4."""
    return aggregate.collect_values(fields(spark, base_dir), KEY4, "field5", "values")


COLLECT_FIELD_VALUES_SQL = """
SELECT field1, field2, field3, field4,
       coalesce(list_sort(list(field5) FILTER (WHERE field5 IS NOT NULL)), []::INTEGER[]) AS "values"
FROM field_rows GROUP BY field1, field2, field3, field4
"""


def field_exact_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of field5 with the sentinel 48 treated as missing."""
    df = columns.replace_values(fields(spark, base_dir), "field5", SENTINEL)
    return median.exact_median(df, "field5", "field5_median")


FIELD_EXACT_MEDIAN_SQL = """
SELECT median(field5)::DOUBLE AS field5_median FROM field_rows WHERE field5 <> 48
"""


def attach_field_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row plus the table's exact median of field5 (48 counts as a value)."""
    df = fields(spark, base_dir)
    return aggregate.attach_scalar(df, median.exact_median(df, "field5", "field5_median"))


ATTACH_FIELD_MEDIAN_SQL = """
SELECT f.*, m.field5_median FROM field_rows f
CROSS JOIN (SELECT median(field5)::DOUBLE AS field5_median FROM field_rows) m
"""


def missing_field_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column field1..field6, with field5 = 48 counted as missing."""
    names = ["field1", "field2", "field3", "field4", "field5", "field6"]
    return aggregate.missing_counts(fields(spark, base_dir), names, {"field5": SENTINEL})


MISSING_FIELD_COUNT_SQL = """
SELECT 'field1' AS column_name, count(*) FILTER (WHERE field1 IS NULL) AS missing FROM field_rows
UNION ALL SELECT 'field2', count(*) FILTER (WHERE field2 IS NULL) FROM field_rows
UNION ALL SELECT 'field3', count(*) FILTER (WHERE field3 IS NULL) FROM field_rows
UNION ALL SELECT 'field4', count(*) FILTER (WHERE field4 IS NULL) FROM field_rows
UNION ALL SELECT 'field5', count(*) FILTER (WHERE field5 IS NULL OR field5 = 48) FROM field_rows
UNION ALL SELECT 'field6', count(*) FILTER (WHERE field6 IS NULL) FROM field_rows
"""


def sort_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of every row when sorted on field1..field4 ascending, nulls last, then row_no."""
    keys = [(k, True) for k in KEY4] + [(ORDER, True)]
    out = ordering.with_position(fields(spark, base_dir), keys, "pos")
    return out.select("pos", "row_no", *KEY4, "field5", "field6")


SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY field1 ASC NULLS LAST, field2 ASC NULLS LAST,
       field3 ASC NULLS LAST, field4 ASC NULLS LAST, row_no) AS pos,
       row_no, field1, field2, field3, field4, field5, field6
FROM field_rows
"""


def tail_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last 2 rows by field3, field5 (nulls last) and row_no, in ascending order."""
    keys = [("field3", True), ("field5", True), (ORDER, True)]
    df = fields(spark, base_dir).select("row_no", "field3", "field5")
    return ordering.tail_rows(df, keys, 2).select("pos", "row_no", "field3", "field5")


TAIL_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY field3 NULLS LAST, field5 NULLS LAST, row_no)::INTEGER AS pos,
       row_no, field3, field5 FROM (
  SELECT row_no, field3, field5 FROM field_rows
  ORDER BY field3 DESC NULLS FIRST, field5 DESC NULLS FIRST, row_no DESC LIMIT 2)
"""


def select_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep and reorder columns: row_no, field1, field2, field5, field3, field4, field6."""
    names = ["row_no", "field1", "field2", "field5", "field3", "field4", "field6"]
    return columns.select_columns(fields(spark, base_dir), names)


SELECT_COLUMNS_SQL = "SELECT row_no, field1, field2, field5, field3, field4, field6 FROM field_rows"


def update_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """field5 overwritten in place with field5 * 2."""
    return columns.update_column(fields(spark, base_dir), "field5", F.col("field5") * 2)


UPDATE_COLUMN_SQL = """
SELECT row_no, field1, field2, field3, field4, field5 * 2 AS field5, field6 FROM field_rows
"""


def constant_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """All columns plus field5_new = 0 on every row."""
    return columns.constant_column(fields(spark, base_dir), "field5_new", 0, "int")


CONSTANT_COLUMN_SQL = "SELECT *, 0::INTEGER AS field5_new FROM field_rows"


def rename_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """field5 renamed field5_rename in place; other columns kept."""
    return columns.rename_column(fields(spark, base_dir), "field5", "field5_rename")


RENAME_COLUMN_SQL = """
SELECT row_no, field1, field2, field3, field4, field5 AS field5_rename, field6 FROM field_rows
"""


def replace_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """field5 set to NULL where it holds the sentinel 48."""
    return columns.replace_values(fields(spark, base_dir), "field5", SENTINEL)


REPLACE_VALUES_SQL = """
SELECT row_no, field1, field2, field3, field4,
       CASE WHEN field5 = 48 THEN NULL ELSE field5 END AS field5, field6 FROM field_rows
"""


def _measure(step: str, measure: str, before, after) -> F.Column:
    return F.struct(
        F.lit(step).alias("step"),
        F.lit(measure).alias("measure"),
        (before if isinstance(before, F.Column) else F.lit(before)).cast("string").alias("before"),
        (after if isinstance(after, F.Column) else F.lit(after)).cast("string").alias("after"),
    )


def walkthrough_report(df: DataFrame) -> DataFrame:
    """The data-frame walkthrough over the six-field table, before and after each step.

    Steps: shape, de-duplication, first per group, in-place update,
    constant and derived columns, sentinel replacement, rename, sort,
    column selection, grouped aggregates, tail and median.  Every figure
    is a distributed aggregate or top-k; the report is one small DataFrame
    of ``(step, measure, before, after)`` text rows.
    """
    first_row = ordering.head_rows(df, [(ORDER, True)], 1).select("field2", "field5")
    sorted_first = ordering.head_rows(df, [(k, True) for k in KEY4] + [(ORDER, True)], 1).select(
        F.col("field2").alias("sorted_field2")
    )
    deduped = aggregate.drop_duplicates(df, KEY4, ORDER).agg(F.count(F.lit(1)).alias("dedup_rows"))
    groups = aggregate.group_first(df, KEY4, ORDER, ["field5", "field6"]).agg(F.count(F.lit(1)).alias("first_groups"))
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("field5").isNull()).alias("missing_before"),
        F.count_if(F.col("field5").isNull() | (F.col("field5") == SENTINEL)).alias("missing_after"),
    )
    multi = ordering.head_rows(
        aggregate.group_multi_agg(df, KEY3, {"field5": ["min", "max", "first", "last"], "field6": ["count"]}, ORDER),
        [(k, True) for k in KEY3],
        1,
    ).select(F.to_json(F.struct("*")).alias("first_group"))
    tail = ordering.tail_rows(df, [("field3", True), ("field5", True), (ORDER, True)], 2).agg(
        F.to_json(F.collect_list(F.struct("row_no", "field5"))).alias("tail_rows")
    )
    median_value = median.exact_median_value(columns.replace_values(df, "field5", SENTINEL), "field5")
    figures = (
        counts.crossJoin(first_row).crossJoin(sorted_first).crossJoin(deduped)
        .crossJoin(groups).crossJoin(multi).crossJoin(tail)
    )
    renamed = columns.rename_column(df, "field5", "field5_rename").columns
    selected = ["row_no", "field1", "field2", "field5", "field3", "field4", "field6"]
    rows = F.array(
        _measure("shape", "rows", F.col("rows"), F.col("rows")),
        _measure("shape", "columns", len(df.columns), len(df.columns)),
        _measure("drop_duplicates", "rows", F.col("rows"), F.col("dedup_rows")),
        _measure("group_first", "rows", F.col("rows"), F.col("first_groups")),
        _measure("update_column", "first field5", F.col("field5"), F.col("field5") * 2),
        _measure("constant_column", "first field5_new", None, 0),
        _measure("derived_column", "first field5_new", F.col("field5"), F.col("field5") * 2),
        _measure("replace_values", "missing field5", F.col("missing_before"), F.col("missing_after")),
        _measure("rename_column", "columns", ",".join(df.columns), ",".join(renamed)),
        _measure("sort_rows", "first field2", F.col("field2"), F.col("sorted_field2")),
        _measure("select_columns", "columns", ",".join(df.columns), ",".join(selected)),
        _measure("group_multi_agg", "first group", None, F.col("first_group")),
        _measure("tail_rows", "last two", None, F.col("tail_rows")),
        _measure("exact_median", "field5 (48 missing)", None, median_value),
    )
    return figures.select(F.inline(rows))


def field_csv_report(spark: SparkSession, csv_path: str, null_value: str | None = None) -> DataFrame:
    """The walkthrough over the six-field table read from CSV with a header and inferred types."""
    df = read_csv_typed(spark, csv_path, null_value=null_value)
    df = df.withColumns({c: F.col(c).cast("int") for c in ("field3", "field4", "field5")})
    return walkthrough_report(df)
