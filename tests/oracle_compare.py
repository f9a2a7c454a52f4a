"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "osm_nodes", "osm_ways", "osm_relations", "osm_points", "osm_lines", "osm_polygons", "map_picks", "viewports",
]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_equal(spark_df, con, sql: str, digits: int = 6):
    cols = spark_df.columns
    got = sorted((tuple(_norm(r[c], digits) for c in cols) for r in spark_df.collect()), key=repr)
    res = con.execute(f"SELECT {', '.join(cols)} FROM ({sql}) q").fetchall()
    want = sorted((tuple(_norm(v, digits) for v in r) for r in res), key=repr)
    return got, want
