"""Landed CSV lines parsed by the job and by a plain Python parser must agree
on every line of the test tables."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

from tallyhall.operators import events
from tests.conftest import data_dir

HEADER = events.CSV_HEADER


def _split(line: str) -> list[str]:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def _int(text, bits):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    v = int(text)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def _ts(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None


def _expected(lines: pd.DataFrame):
    good, bad = {}, {}
    for r in lines.itertuples():
        if r.line == HEADER or r.line == "":
            continue
        f = _split(r.line)
        key = (r.file_name, r.line_no)
        if len(f) != 7:
            bad[key] = "field_count"
        elif _int(f[0], 64) is None:
            bad[key] = "bad_id"
        else:
            good[key] = (_int(f[0], 64), _int(f[1], 64), f[2], f[3], _int(f[4], 32), f[5], _ts(f[6]))
    return good, bad


def test_csv_parsing_matches_python(spark):
    for scale in ("sf0.01", "odd"):
        lines = spark.read.parquet(f"{data_dir(scale)}/event_csv.parquet")
        good, bad = _expected(lines.toPandas())
        got = {(r.file_name, r.line_no): (r.id, r.user_id, r.event_type, r.page, r.duration_ms,
                                          r.device, r.created_at)
               for r in events.csv_events(lines).collect()}
        assert got == good
        rejects = {(r.file_name, r.line_no): r.reason for r in events.csv_rejects(lines).collect()}
        assert rejects == bad
