"""Multiset comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

LANDED = ["landing_files", "order_lines", "product_catalog", "customer_profiles",
          "return_requests", "other_file_rows", "order_redeliveries"]


def duck_connection(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landing_dir}/{name}.parquet')")
    return con


def _norm(v, json_cols: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if json_cols and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def _rows(records, columns, json_columns=()):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], c in json_columns) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df, json_columns=()):
    cols = df.columns
    return cols, _rows([row.asDict(recursive=True) for row in df.collect()], cols, json_columns)


def duck_rows(con, sql, columns, json_columns=()):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    recs = [dict(zip(names, r)) for r in res.fetchall()]
    return _rows(recs, columns, json_columns)


def assert_same(df, con, sql, json_columns=(), ignore=()):
    cols, got = spark_rows(df.drop(*ignore), json_columns)
    want = duck_rows(con, sql, cols, json_columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (c, g, w)
            else:
                assert a == b, (c, g, w)
