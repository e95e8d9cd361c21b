"""Result comparison between a Spark DataFrame and a DuckDB query."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["escola", "turma", "indicadores", "ideb", "saeb", "caged", "rais", "pnad", "municipio", "cbo"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else float(f"{v:.12g}")
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(_norm(v) for v in r) for r in rel.fetchall()), key=_key)


def diff(spark_rows, duck_rows, limit=5):
    """First differing rows, empty when equal."""
    a, b = set(spark_rows), set(duck_rows)
    only_a = [r for r in spark_rows if r not in b][:limit]
    only_b = [r for r in duck_rows if r not in a][:limit]
    if len(spark_rows) != len(duck_rows) and not (only_a or only_b):
        return [("row counts differ", len(spark_rows), len(duck_rows))]
    return [("spark", r) for r in only_a] + [("sql", r) for r in only_b]
