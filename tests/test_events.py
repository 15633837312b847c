"""Landed CSV lines and JSON bodies, including malformed rows."""

from __future__ import annotations

import json

from tallyhall.operators import events

HEADER = events.CSV_HEADER


def _lines(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no int, line string")


def test_csv_split_quotes_and_rejects(spark):
    # made-up landed lines for the test
    lines = [HEADER, "1,7,view,\"/a,b\",12,phone,2025-12-01T10:00:00", "",
             "2,,tap,/,x,tv,01/12/2025 10:00", "3,1,tap,/", "x,1,tap,/,1,tv,2025-12-01T10:00:00",
             HEADER, "4,2,join,/,-5,tv,2025-02-30T10:00:00"]
    good = {r.id: r for r in events.csv_events(_lines(spark, lines)).collect()}
    assert good[1].page == "/a,b" and good[1].duration_ms == 12 and good[1].user_id == 7
    assert good[2].user_id is None and good[2].duration_ms is None and good[2].created_at is None
    assert good[4].duration_ms == -5 and good[4].created_at is None
    rejects = {r.line_no: r.reason for r in events.csv_rejects(_lines(spark, lines)).collect()}
    assert rejects == {5: "field_count", 6: "bad_id"}


def test_json_flatten_types_and_round_trip(spark):
    bodies = ['{"page": "/", "duration_ms": 5, "device": "tv"}', '{"page": "/", "duration_ms": "5"}',
              '{"page": "/x", "duration_ms": 9999999999}', '{"page": "/", "dur', None,
              '{"device": "phone", "extra": 1}']
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                               "id bigint, received_at timestamp_ntz, event_data string")
    out = {r.id: (r.page, r.duration_ms, r.device) for r in events.flatten_bodies(df).collect()}
    assert out == {0: ("/", 5, "tv"), 1: ("/", None, None), 2: ("/x", None, None),
                   3: (None, None, None), 4: (None, None, None), 5: (None, None, "phone")}
    flat = spark.createDataFrame([("f", 1, "/", None, "tv")],
                                 "file_name string, line_no int, page string, duration_ms int, device string")
    body = events.encode_bodies(flat).first().event_data
    assert json.loads(body) == {"page": "/", "duration_ms": None, "device": "tv"}


def test_landed_csv_files_are_numbered_lines(spark, scratch):
    import os
    from tallyhall.sources.csv_landing import read_landed_lines
    # made-up landed file for the test
    body = HEADER + "\n5,1,tap,/,3,tv,2025-12-01T01:02:03\n\n6,1,view\n"
    with open(os.path.join(scratch, "events_2025-12-01_w00.csv"), "w") as fh:
        fh.write(body)
    lines = read_landed_lines(spark, scratch)
    assert [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()] == [
        (1, HEADER), (2, "5,1,tap,/,3,tv,2025-12-01T01:02:03"), (3, ""), (4, "6,1,view")]
    assert [r.id for r in events.csv_events(lines).collect()] == [5]
    assert [r.reason for r in events.csv_rejects(lines).collect()] == ["field_count"]
