"""Row comparison shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from holdwise.sources.tables import TABLES


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.execute("PRAGMA disable_progress_bar")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=repr)
