"""Web pages as WARC files, with a two-level index to find single captures again.

Pages are sorted by a key that starts with the reversed host name, so the
captures of a site lie together.  Every task writes one archive, each record a
gzip member of its own, and beside it an index: the captures' keys and places in
compressed blocks, followed by a sparse directory with the first key of each
block.  A lookup finds a block by binary search and then reads only the bytes of
the captures.

Files are opened through Arrow under a folder that all machines share, such as
``spark.checkpoint.dir``.  The table ``files`` names the archives of finished
tasks, so those of a lost or repeated task are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK = 500  # captures in a block of the index
READ_BYTES = 8 << 20  # neighbouring captures are read together up to this size
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "name string, first string, last string, captures long"
PLACES = "key string, name string, start long, size long"
CAPTURES = "id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload string"


def capture_key(url: Column) -> Column:
    """The host's parts in reverse, a bracket, and the rest of the address without its scheme: ``org,example,www)/a?b=1``.

    An address without a host is kept whole after the bracket; null counts as empty.
    """
    url = F.coalesce(url, F.lit(""))
    parts = r"(?s)^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(.*)$"
    host = F.lower(F.regexp_extract(url, parts, 1))
    return F.when(host == "", F.concat(F.lit(")"), url)).otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_extract(url, parts, 2)))


def record_id(page) -> str:
    return f"<urn:page:{quote(page, safe='')}>" if page is not None else f"<urn:uuid:{uuid.uuid4()}>"


def page_of(record: str | None) -> str | None:
    return unquote(record[len("<urn:page:"):-1]) if record and record.startswith("<urn:page:") else None


def warc_record(headers: dict, block: bytes) -> bytes:
    """One record, compressed by itself so that it can be read by itself."""
    lines = [f"{name}: {value}" for name, value in (headers | {"Content-Length": len(block)}).items()]
    return gzip.compress("\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n", 6, mtime=0)


def page_record(page: dict, date: str) -> bytes:
    payload = page["html"].encode()
    first = page["first_id"]
    revisits = first is not None and page["id"] != first
    headers = {"WARC-Type": "revisit" if revisits else "response", "WARC-Record-ID": record_id(page["id"]), "WARC-Date": date,
               "WARC-Target-URI": quote(page["url"] or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
               "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
               "Content-Type": "application/http; msgtype=response"}
    if revisits:
        headers |= {"WARC-Refers-To": record_id(first), "WARC-Profile": REVISIT_PROFILE}
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return warc_record(headers, answer.encode() + (b"" if revisits else payload))


def parse_record(record: bytes) -> dict:
    """The capture in one compressed record.  A revisit has no payload, only its size and digest."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    revisits = headers["WARC-Type"] == "revisit"
    size = int(dict(line.split(b": ", 1) for line in answer.split(b"\r\n")[1:])[b"Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisits and (size, digest) != (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()):
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return {"id": page_of(headers["WARC-Record-ID"]), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
            "refers_to": page_of(headers.get("WARC-Refers-To")), "payload_digest": digest, "payload_bytes": size,
            "payload": None if revisits else payload.decode()}


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 100):
            yield from batch.slice(start, 100).to_pylist()


def batch_of(rows: list[dict], ddl: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))]))


class WebArchive:
    """WARC files and their index under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def write(self, pages: DataFrame, date: str, id_column: str = "page_id", url_column: str = "url",
              text_column: str = "html", min_revisit_bytes: int = 0) -> None:
        """Write a record for each row of ``pages``.

        Of rows with equal payloads of ``min_revisit_bytes`` or more, the one with the
        smallest id is kept as a response; the others only refer to it.  Rows that
        repeat that id as well, and rows without an id where no equal payload has
        one, are responses.  A null text is an empty payload.
        """
        page = pages.select(F.col(id_column).alias("_id"), F.col(url_column).cast("string").alias("url"),
                            F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("html"))
        page = page.withColumn("digest", F.sha1("html"))
        page.groupBy("digest").agg(F.min("_id").cast("string").alias("first_id"), F.count("*").alias("n")).where(
            "n > 1").drop("n").write.parquet(f"{self.folder}/repeated")
        first = self.spark.read.parquet(f"{self.folder}/repeated")
        known = F.when(F.octet_length("html") >= min_revisit_bytes, F.col("first_id")).alias("first_id")
        keyed = page.join(first, "digest", "left").select(
            capture_key(F.col("url")).alias("key"), F.col("_id").cast("string").alias("id"), "url", "html", known)
        order = ["key", "id", F.xxhash64("html")]
        folder = self.folder

        def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = fs.FileSystem.from_uri(folder)
            store.create_dir(f"{base}/warc")
            rows = rows_of(batches)
            if (row := next(rows, None)) is None:
                return
            name, directory, lines, first_key = uuid.uuid4().hex, [], [], row["key"]
            with (store.open_output_stream(f"{base}/warc/{name}.warc.gz", compression=None) as archive,
                  store.open_output_stream(f"{base}/warc/{name}.index", compression=None) as index):
                archive.write(warc_record({"WARC-Type": "warcinfo", "WARC-Record-ID": record_id(None), "WARC-Date": date,
                                           "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))

                def close_block() -> None:
                    block = gzip.compress(json.dumps(lines).encode(), mtime=0)
                    directory.append([lines[0][0], index.tell(), len(block)])
                    index.write(block)
                    lines.clear()

                captures = 0
                while row is not None:
                    record = page_record(row, date)
                    lines.append([row["key"], archive.tell(), len(record)])
                    archive.write(record)
                    captures, last_key = captures + 1, row["key"]
                    if len(lines) == BLOCK:
                        close_block()
                    row = next(rows, None)
                if lines:
                    close_block()
                end = gzip.compress(json.dumps(directory).encode(), mtime=0)
                index.write(end + len(end).to_bytes(8, "big"))
            yield batch_of([{"name": name, "first": first_key, "last": last_key, "captures": captures}], FILES)

        (keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write_archive, FILES)
         .write.parquet(f"{self.folder}/files"))

    def find(self, urls: DataFrame, url_column: str = "url") -> DataFrame:
        """All captures of the addresses in ``urls``; one named twice is looked up once.

        Addresses that differ only in scheme, user or the host's case are the same.
        The list of archives, one short row each, is all that every task is given.
        """
        files = sorted(self.spark.read.parquet(f"{self.folder}/files").select("first", "last", "name").toLocalIterator())
        firsts, lasts = [f["first"] for f in files], [f["last"] for f in files]
        folder = self.folder

        def reader():
            store, base = fs.FileSystem.from_uri(folder)

            def read(name: str, start: int, size: int) -> bytes:
                with store.open_input_file(f"{base}/warc/{name}") as file:
                    return file.read_at(size, start)

            @lru_cache(maxsize=4)
            def directory(name: str) -> tuple[list, list]:
                with store.open_input_file(f"{base}/warc/{name}.index") as file:
                    size = int.from_bytes(file.read_at(8, file.size() - 8), "big")
                    blocks = json.loads(gzip.decompress(file.read_at(size, file.size() - 8 - size)))
                return [b[0] for b in blocks], blocks

            return read, directory

        def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            _, directory = reader()
            found = []
            for row in rows_of(batches):
                key = row["key"]
                for file in files[bisect_left(lasts, key):bisect_right(firsts, key)]:
                    starts, blocks = directory(file["name"])
                    for _, start, size in blocks[max(0, bisect_left(starts, key) - 1):bisect_right(starts, key)]:
                        found.append({"key": key, "name": file["name"], "start": start, "size": size})
                if len(found) >= 5000:
                    yield batch_of(found, PLACES)
                    found = []
            yield batch_of(found, PLACES)

        def read_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            read, _ = reader()
            for (name, start, size), wanted in groupby(rows_of(batches), itemgetter("name", "start", "size")):
                captures = iter(json.loads(gzip.decompress(read(f"{name}.index", start, size))))
                capture, run = next(captures, None), []
                for row in wanted:  # both are in order of their keys
                    while capture and capture[0] <= row["key"]:
                        if capture[0] == row["key"]:
                            if run and (run[-1][1] + run[-1][2] != capture[1] or capture[1] + capture[2] - run[0][1] > READ_BYTES):
                                yield records(read, name, run)
                                run = []
                            run.append(capture)
                        capture = next(captures, None)
                if run:
                    yield records(read, name, run)

        def records(read, name: str, run: list) -> pa.RecordBatch:
            start = run[0][1]
            data = read(f"{name}.warc.gz", start, run[-1][1] + run[-1][2] - start)
            return batch_of([parse_record(data[at - start:at - start + size]) for _, at, size in run], CAPTURES)

        keys = urls.select(capture_key(F.col(url_column).cast("string")).alias("key")).distinct()
        places = keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(find_blocks, PLACES)
        block = ["name", "start"]
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))  # stated, as the rows are small but what they name is large
        return places.repartition(tasks, *block).sortWithinPartitions(*block, "key").mapInArrow(read_captures, CAPTURES)
