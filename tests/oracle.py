"""Comparing a Spark result with the same result stated in DuckDB SQL."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "site_events", "mobile_activity", "canvas_activity", "bingo_activity", "direct_payments",
    "mobile_payments", "web_history", "app_installs", "ad_daily", "studio_metrics",
    "server_events", "holdback_ids", "tournament_results", "tournament_devices", "tournament_activity",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, decimal.Decimal):
        return round(float(value), 2)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of_spark(frame):
    return sorted((tuple(_norm(v) for v in r) for r in frame.collect()), key=_key)


def rows_of_sql(source_dir, sql, columns):
    con = duck(source_dir)
    rel = con.sql(sql)
    found = rel.columns
    got = con.sql(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    assert set(columns) <= set(found), f"SQL lacks columns {set(columns) - set(found)}"
    return sorted((tuple(_norm(v) for v in r) for r in got), key=_key)


def assert_same(frame, source_dir, sql):
    columns = frame.columns
    mine = rows_of_spark(frame)
    theirs = rows_of_sql(source_dir, sql, columns)
    assert len(mine) == len(theirs), f"{len(mine)} rows against {len(theirs)}"
    for a, b in zip(mine, theirs):
        assert a == b, f"{a} != {b}"
