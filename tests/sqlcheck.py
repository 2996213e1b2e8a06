"""Helpers to compare a job's rows with a DuckDB statement over the same tables."""

import math
import os

import duckdb
import pytest

TABLES = ("departures", "weather_events", "stored_examples")


def duck_rows(folder: str | None, sql: str):
    """What DuckDB returns for ``sql`` over the tables of ``folder``, or over the files that it names itself."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES if folder else ():
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict(recursive=True).values())
    return v


def same_rows(spark_rows, duck):
    a = sorted((norm(tuple(r)) for r in spark_rows), key=repr)
    b = sorted((norm(tuple(r)) for r in duck), key=repr)
    return a == b, len(a), len(b)


def tables_in(data_dir: str, name: str) -> str:
    """A table folder under ``data_dir``; tests on the odd tables skip when that copy is absent."""
    folder = f"{data_dir}/{name}"
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables under {data_dir}")
    return folder
