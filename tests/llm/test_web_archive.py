"""Pages written as WARC files and found again by address."""

import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from tallyhall.llm import jobs
from tallyhall.llm.web_archive import WebArchive, capture_key

LONG = "<p>é</p>" * 100_000
PAGES = [(1, "http://www.example.com/a?b=1", "<p>one</p>"), (2, "https://www.example.com/a?b=1", "<p>one</p>"),
         (3, None, None), (4, "", ""), (5, "not an address\r\nWARC/1.1", "WARC/1.1\r\n\r\nWARC-Type: x"), (6, "http://ü.example/\t", LONG),
         (0, "http://u:p@Example.org", LONG), (7, "http://www.example.com/a", "<p>two</p>")]
PAGES += [(i, "http://many.example/", "copy") for i in range(100, 1700)]


def expected(pages):
    first = {}
    for page, _, html in pages:
        first[html or ""] = min(page, first.get(html or "", page))
    for page, _, html in pages:
        data, to = (html or "").encode(), first[html or ""]
        yield (page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
               "response" if page == to else "revisit", None if page == to else to)


@pytest.mark.parametrize("pages", [PAGES, []], ids=["pages", "none"])
def test_every_page_comes_back(spark, scratch, pages):
    spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, id string").write.parquet(
        f"{scratch}/pages.parquet")
    rows = jobs.archive_pages_job(spark, scratch).collect()
    assert sorted(map(tuple, rows)) == sorted(expected(pages))


def test_lookups_and_files(spark, scratch):
    rows = PAGES + [(None, "http://no.id/", "none"), (None, "http://no.id/", "none"), (7, "http://www.example.com/a", "<p>two</p>")]
    archive = WebArchive(spark, scratch)
    archive.write(spark.createDataFrame(rows, "page_id long, url string, html string"), "2025-01-01T00:00:00Z", min_revisit_bytes=5)
    wanted = [("http://WWW.example.com/a",), ("http://www.example.com/missing",), ("http://www.example.com/a",), ("http://no.id/",),
              ("http://zz.zz/",), ("http://example.org",), ("http://many.example/",)]
    found = archive.find(spark.createDataFrame(wanted, "url string")).collect()
    assert sorted((r.id or "", r.record_type, r.payload) for r in found) == sorted(
        [("7", "response", "<p>two</p>")] * 2 + [("", "response", "none")] * 2 + [("0", "response", LONG)]
        + [(str(i), "response", "copy") for i in range(100, 1700)])  # below the least size of a revisit
    files = spark.read.format("binaryFile").load(f"{scratch}/warc/*.warc.gz").collect()
    whole = b"".join(gzip.decompress(f.content) for f in files)  # members together are one gzip file
    assert whole.count(b"\r\nWARC-Record-ID: ") == len(rows) + len(files)


def test_keys_start_with_the_reversed_host(spark):
    urls = ["http://www.example.com/a?b", "https://u@EXAMPLE.com:80", "mailto:x", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(
        capture_key(F.col("url"))).collect()
    assert [r[0] for r in rows] == ["com,example,www)/a?b", "com,example):80", ")mailto:x", ")"]
