"""REST reader: retry policy through an injected getter, and a read of
payload files through the file transport (no server)."""

from __future__ import annotations

import io
import json
import os
import urllib.error

import pytest

from tallyhall.sources import rest


def _http_error(code):
    return urllib.error.HTTPError("http://x", code, "err", {}, io.BytesIO(b""))


def test_retries_then_succeeds():
    replies = [_http_error(503), urllib.error.URLError("timeout"), b"[1]"]
    pauses = []

    def get(url):
        reply = replies.pop(0)
        if isinstance(reply, Exception):
            raise reply
        return reply

    assert rest.fetch_with_retries("u", get, attempts=3, pause=2, sleep=pauses.append) == b"[1]"
    assert pauses == [2, 2]


def test_gives_up_after_attempts_and_skips_unlisted_statuses():
    calls = []

    def failing(url):
        calls.append(url)
        raise _http_error(401)

    with pytest.raises(urllib.error.HTTPError):
        rest.fetch_with_retries("u", failing, attempts=3, pause=0, sleep=lambda s: None)
    assert len(calls) == 3  # 4xx replies are retried by default
    calls.clear()
    with pytest.raises(urllib.error.HTTPError):
        rest.fetch_with_retries("u", failing, attempts=3, pause=0, retry_statuses={500, 503},
                                sleep=lambda s: None)
    assert len(calls) == 1


def test_request_urls():
    assert rest.request_url("https://api.test/v1/", "orders", "2025-12-01") == \
        "https://api.test/v1/orders?date=2025-12-01"
    assert rest.request_url("https://api.test", "customers", None, limit="500") == \
        "https://api.test/customers?limit=500"


def test_reads_payload_files_per_date(spark, scratch):
    # made-up payloads for the test
    os.makedirs(os.path.join(scratch, "orders"))
    days = {"2025-12-01": [{"id": "a", "total": "1.50"}, {"id": "b", "note": "x"}],
            "2025-12-02": []}
    for day, items in days.items():
        with open(os.path.join(scratch, "orders", f"date={day}"), "w") as fh:
            json.dump(items, fh)
    df = rest.read_endpoint(spark, f"file://{scratch}", "orders", list(days), attempts=1)
    rows = sorted((str(r.request_date), r.position, json.loads(r.record)) for r in df.collect())
    assert rows == [("2025-12-01", 0, {"id": "a", "total": "1.50"}),
                    ("2025-12-01", 1, {"id": "b", "note": "x"})]


def test_pages_keep_positions(spark, scratch):
    # made-up payloads for the test; the last page of the second day is full
    sizes = {"2025-12-01": 8, "2025-12-02": 6, "2025-12-03": 0}
    for day, n in sizes.items():
        for page in range(1, max(n - 1, 0) // 3 + 2):
            folder = os.path.join(scratch, "orders", f"date={day}", f"page={page}")
            os.makedirs(folder)
            with open(os.path.join(folder, "part-0"), "w") as file:
                json.dump([{"id": k} for k in range(3 * page - 3, min(3 * page, n))], file)
    for readers in (1, 2, 5):
        df = rest.read_endpoint(spark, f"file://{scratch}", "orders", list(sizes), attempts=1, page_size=3, readers=readers)
        assert df.rdd.getNumPartitions() == 3 * readers
        rows = sorted((str(r.request_date), r.position, json.loads(r.record)["id"]) for r in df.collect())
        assert rows == [(day, k, k) for day, n in sizes.items() for k in range(n)]
    assert rest.request_url("https://api.test", "orders", "2025-12-01", limit="3", page=2) == \
        "https://api.test/orders?date=2025-12-01&limit=3&page=2"
