"""Compare a Spark result with expected-result SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _parse_json_column(rows, idx):
    import json
    out = []
    for r in rows:
        r = list(r)
        r[idx] = json.dumps(json.loads(r[idx]), sort_keys=True) if r[idx] is not None else None
        out.append(tuple(r))
    return out


def assert_same(df, root: str, sql: str, ignore: tuple[str, ...] = (), json_cols=("record",)) -> None:
    cols, expected = duckdb_rows(root, sql)
    keep = [c for c in df.columns if c not in ignore]
    assert [c for c in cols if c not in ignore] == keep, (cols, df.columns)
    got_rows = [tuple(r[c] for c in keep) for r in df.collect()]
    idx = [cols.index(c) for c in keep]
    want_rows = [tuple(r[i] for i in idx) for r in expected]
    for name in json_cols:
        if name in keep:
            got_rows = _parse_json_column(got_rows, keep.index(name))
            want_rows = _parse_json_column(want_rows, keep.index(name))
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want_rows), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
