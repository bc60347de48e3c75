"""Helpers for comparing Spark results with reference SQL run in DuckDB.

Used by the test suite; kept in the package so any user can check a job
against SQL over the same Parquet tables.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame


def _norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.{digits}g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(), digits)
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    return value


def normalized_rows(rows: Iterable[Iterable], digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def register_views(con, base_dir: str, tables: Iterable[str]) -> None:
    for t in tables:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")


def duckdb_rows(sql: str, base_dir: str, tables: Iterable[str]) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    register_views(con, base_dir, tables)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def compare(df: DataFrame, sql: str, base_dir: str, tables: Iterable[str], digits: int = 6) -> list[str]:
    """Differences between a Spark result and the SQL's result, as readable lines.

    Rows are compared as multisets on the Spark result's columns, in order;
    floats are compared to ``digits`` significant digits and NaN equals NULL.
    """
    names, expected = duckdb_rows(sql, base_dir, tables)
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: spark={df.columns} sql={names}")
    got = normalized_rows([tuple(r) for r in df.collect()], digits)
    want = normalized_rows(expected, digits)
    if got != want:
        gs, ws = set(got), set(want)
        problems.append(f"rows differ: spark={len(got)} sql={len(want)}")
        for r in sorted(gs - ws, key=repr)[:5]:
            problems.append(f"  only in spark: {r!r:.300}")
        for r in sorted(ws - gs, key=repr)[:5]:
            problems.append(f"  only in sql:   {r!r:.300}")
    return problems
