"""REST source: a Spark Python data source over a JSON endpoint.

Each request (one business date, or one snapshot) is one input partition,
fetched on an executor with a bearer token, a timeout and a fixed number of
attempts with a pause between them.  Every record of the returned JSON array
becomes a row with its request date, its position in the array and its JSON
text, so nothing of the payload is lost before it is archived or conformed.

An endpoint that returns its records page by page is read so with
``page_size``: pages follow each other until one is short, only one is held at a
time, and positions count on across pages.

Options:

* ``base_url`` (required), ``endpoint`` (required)
* ``dates``: comma-separated business dates; one request each.  Without it,
  one snapshot request is made.
* ``date_param`` (default ``date``), ``limit`` (sent as ``limit=``)
* ``token``: bearer token; ``timeout`` seconds (30); ``attempts`` (3);
  ``pause`` seconds between attempts (2); ``retry_statuses`` (default: any
  status of 400 or more, and timeouts)
* ``page_size``: records of a full page, sent as ``limit``; ``page_param``
  (default ``page``), counted from 1; ``readers`` (1): input partitions that take
  turns at the pages of each request

Base URLs of a file system (``file:``, ``hdfs:``, ``s3:``) read
``<base>/<endpoint>/date=<date>`` (or ``<base>/<endpoint>`` for a snapshot), with
``/page=<n>`` where pages are read: a file or a folder of part files.  So the
reader runs against landed payloads without a server.
"""

from __future__ import annotations

import datetime as _dt
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "request_date date, position int, record string"


class RequestPartition(InputPartition):
    def __init__(self, date: str | None, first_page: int = 1):
        super().__init__((date, first_page))
        self.date, self.first_page = date, first_page


def request_url(base_url: str, endpoint: str, date: str | None, date_param: str = "date",
                limit: str | None = None, page: int | None = None, page_param: str = "page") -> str:
    base = base_url.rstrip("/")
    if not base.startswith(("http:", "https:")):
        return "/".join([base, endpoint, *([f"date={date}"] if date else []), *([f"page={page}"] if page else [])])
    params = {}
    if date:
        params[date_param] = date
    if limit:
        params["limit"] = limit
    if page:
        params[page_param] = page
    query = f"?{urllib.parse.urlencode(params)}" if params else ""
    return f"{base}/{endpoint}{query}"


def file_get(url: str, absent: bytes | None = None) -> bytes:
    """The file at a file system's URL, or the visible part files of a folder; ``absent`` if there is none."""
    from pyarrow import fs
    files, path = fs.FileSystem.from_uri(url)
    kind = files.get_file_info(path).type
    if kind == fs.FileType.NotFound:
        if absent is None:
            raise urllib.error.URLError(f"no payload at {url}")
        return absent
    parts = [path]
    if kind == fs.FileType.Directory:
        parts = sorted(f.path for f in files.get_file_info(fs.FileSelector(path)) if not f.base_name.startswith((".", "_")))
    payload = []
    for part in parts:
        with files.open_input_stream(part, compression=None) as stream:
            payload.append(stream.read())
    return b"".join(payload)


def http_get(url: str, token: str | None, timeout: float) -> bytes:
    req = urllib.request.Request(url, headers={"Accept": "application/json"})
    if token:
        req.add_header("Authorization", f"Bearer {token}")
    with urllib.request.urlopen(req, timeout=timeout) as reply:
        return reply.read()


def fetch_with_retries(url: str, get: Callable[[str], bytes], attempts: int = 3,
                       pause: float = 2.0, retry_statuses: set[int] | None = None,
                       sleep: Callable[[float], None] = time.sleep) -> bytes:
    """``get(url)`` up to ``attempts`` times; HTTP errors whose status is in
    ``retry_statuses`` (None: every status of 400 or more) and timeouts or
    connection errors are retried after ``pause`` seconds; the last error is
    raised."""
    last: Exception | None = None
    for attempt in range(1, attempts + 1):
        try:
            return get(url)
        except urllib.error.HTTPError as err:
            last = err
            if retry_statuses is not None and err.code not in retry_statuses:
                raise
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            last = err
        if attempt < attempts:
            sleep(pause)
    assert last is not None
    raise last


def records(payload: bytes) -> list[str]:
    """JSON text of each element of a JSON array payload, in array order."""
    data = json.loads(payload)
    if not isinstance(data, list):
        raise ValueError("the endpoint did not return a JSON array")
    return [json.dumps(item, ensure_ascii=False) for item in data]


class RestReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        dates = [d.strip() for d in self.options.get("dates", "").split(",") if d.strip()]
        readers = int(self.options.get("readers", 1)) if "page_size" in self.options else 1
        return [RequestPartition(d, k + 1) for d in dates or [None] for k in range(readers)]

    def fetch(self, date: str | None, page: int | None) -> list[str]:
        """Records of one request, or of one of its pages."""
        o = self.options
        url = request_url(o["base_url"], o["endpoint"], date, o.get("date_param", "date"),
                          o.get("page_size", o.get("limit")), page, o.get("page_param", "page"))
        statuses = o.get("retry_statuses")
        retry = {int(s) for s in statuses.split(",")} if statuses else None

        def get(url: str) -> bytes:
            if url.startswith(("http:", "https:")):
                return http_get(url, o.get("token"), float(o.get("timeout", 30)))
            return file_get(url, b"[]" if page and page > 1 else None)  # a full last page has no successor

        return records(fetch_with_retries(url, get, int(o.get("attempts", 3)), float(o.get("pause", 2)), retry))

    def read(self, partition: RequestPartition) -> Iterator[tuple]:
        day = _dt.date.fromisoformat(partition.date) if partition.date else None
        size = int(self.options.get("page_size", 0))
        if not size:
            for position, text in enumerate(self.fetch(partition.date, None)):
                yield (day, position, text)
            return
        for page in itertools.count(partition.first_page, int(self.options.get("readers", 1))):
            found = self.fetch(partition.date, page)
            for position, text in enumerate(found, (page - 1) * size):
                yield (day, position, text)
            if len(found) < size:
                return


class RestDataSource(DataSource):
    """``spark.read.format("tallyhall_rest")`` after ``register(spark)``."""

    @classmethod
    def name(cls) -> str:
        return "tallyhall_rest"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return RestReader(dict(self.options))


def register(spark) -> None:
    import sys
    from tallyhall.session import ship_by_value
    ship_by_value(sys.modules[__name__])
    spark.dataSource.register(RestDataSource)


def read_endpoint(spark, base_url: str, endpoint: str, dates: list | None = None, **options):
    """Records of an endpoint: (request_date, position, record JSON text)."""
    register(spark)
    reader = (spark.read.format("tallyhall_rest").option("base_url", base_url)
              .option("endpoint", endpoint))
    if dates:
        reader = reader.option("dates", ",".join(str(d) for d in dates))
    for key, value in options.items():
        if value is not None:
            reader = reader.option(key, str(value))
    return reader.load()
