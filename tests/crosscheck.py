"""Compare the Spark jobs with their DuckDB statements on one data folder."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from shoplake.plans import  logs
TABLES = ["log_lines", "db_changes", "catalog_changes", "route_rules", "word_dict"]
# Columns whose value is the emission time and therefore not fixed.
UNFIXED = {"province_stats": {"ts"}, "keyword_stats": {"ts"}, "stream_keyword_stats": {"ts"},
           "stream_province_stats": {"ts"}}


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def compare_frame(con, df, sql: str, skip=frozenset()):
    """Compare a DataFrame with a DuckDB statement as multisets of rows."""
    cols = [c for c in df.columns if c not in skip]
    rel = con.execute(sql)
    dcols = [d[0] for d in rel.description]
    drows = rel.fetchall()
    if [c for c in dcols if c not in skip] != cols:
        return False, f"columns differ: spark={cols} duck={dcols}"
    di = [dcols.index(c) for c in cols]
    srows = [tuple(norm(r[c]) for c in cols) for r in df.collect()]
    drows = [tuple(norm(r[i]) for i in di) for r in drows]
    key = lambda r: repr(r)
    srows.sort(key=key)
    drows.sort(key=key)
    if srows == drows:
        return True, f"{len(srows)} rows"
    sset, dset = set(map(repr, srows)), set(map(repr, drows))
    only_s = [r for r in srows if repr(r) not in dset][:3]
    only_d = [r for r in drows if repr(r) not in sset][:3]
    return False, (f"spark={len(srows)} duck={len(drows)}\n  only spark: {only_s}\n"
                   f"  only duck: {only_d}")
