"""The warehouse on plain Parquet: layers, one-step replacement of dates, snapshots.

* A date-partitioned table (staging, fact, KPIs) has a manifest that names the
  folder of each of its dates.  A load writes its rows to a new folder and then
  publishes a new manifest, so all its dates are replaced, or cleared, in one
  step: readers see the table as it was before the load or after it, and an
  interrupted load leaves no trace in it.  Earlier manifests stay, and the table
  can be read as any of them had it.  Loads that run at the same time both count.
* Dimensions are written as numbered snapshots; a snapshot becomes current
  when its commit marker lands, so readers see the old or the new dimension,
  never a half-written one, and a failed write leaves the old one current.
* The date dimension only ever appends dates that are not present yet.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections import Counter
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhall.schemas import WAREHOUSE, columns, table_spec

SNAPSHOT_PREFIX = "snapshot-"
TURN = 1 << 32  # manifest n + k * TURN is the table after the k-th turn that manifest n published


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single
    file as a one-name glob (the source lists folders, not files)."""
    fs, p = _hadoop(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def file_count(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        return 0
    return sum(1 for s in fs.listStatus(p) if s.getPath().getName().endswith(suffix))


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the duration of one write."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def observed_dates(obs: Observation, df: DataFrame, part: str) -> list:
    """Dates seen while writing.  A plan that the optimizer proved empty never
    runs its observation; then the dates are computed from the frame itself."""
    try:
        return list(obs.get.get("dates") or [])
    except Exception:
        return [r[0] for r in df.select(part).distinct().collect()]


def clear_folders(spark: SparkSession, targets: list[str], write_empty) -> None:
    """Overwrite each folder with an empty result.  The writes are independent
    small jobs, so they run concurrently from a few driver threads."""
    if not targets:
        return
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=min(8, len(targets))) as pool:
        list(pool.map(write_empty, targets))


def parallel_dates(spark: SparkSession):
    """Keeps small shuffle partitions apart, so that many small dates are written by parallel tasks."""
    return _settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def make_dirs(spark: SparkSession, paths: list[str]) -> None:
    for path in paths:
        fs, p = _hadoop(spark, path)
        fs.mkdirs(p)


def _date_text(d) -> str:
    return d.isoformat() if isinstance(d, (_dt.date, _dt.datetime)) else str(d)


def read_file(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that appears whole or not at all; False if there is one of that name."""
    jvm = spark.sparkContext._jvm
    parent, name = path.rsplit("/", 1)
    fs, draft = _hadoop(spark, f"{parent}/.{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(draft, jvm.org.apache.hadoop.fs.Path(path), options)
        return True
    except Py4JJavaError as err:
        fs.delete(draft, False)
        if "FileAlreadyExists" in str(err.java_exception):
            return False
        raise


def after_turns(dates: dict[str, str], turns: list) -> dict[str, str]:
    """Folder of each date once every (date, load) took its turn; without a load, the date is cleared."""
    last = dict(turns)
    return {d: load for d, load in (dates | last).items() if load}


@dataclass
class Manifest:
    """Which load's folder holds each date of a table, and how many dates each load wrote.

    ``source`` is the manifest of the table that the rows were last derived from, if the writer named it.
    """

    number: int = 0
    dates: dict[str, str] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    source: int = 0


class Warehouse:
    """Tables of the three layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # set once the layers are registered in the catalog (see ``create``)
        self.catalog_prefix = catalog_prefix
        self._newest: dict[str, int] = {}  # last manifest seen of each table

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    @staticmethod
    def spec(layer: str, table: str) -> tuple[T.StructType, str | None]:
        return table_spec(layer, table)

    def _empty(self, schema: T.StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    # partitioned tables ---------------------------------------------------
    def manifest(self, layer: str, table: str, number: int | None = None) -> Manifest:
        """The newest manifest of a table, or an earlier one."""
        folder = f"{self.path(layer, table)}/_manifests"
        if number is None:
            number = self._newest[folder] = self._last_number(folder, self._newest.get(folder, 0))
        if not number:
            return Manifest()
        turn, whole = divmod(number, TURN)
        noted = json.loads(read_file(self.spark, f"{folder}/{whole:012d}.json"))
        turns = noted.pop("turns", [])
        if not turn:
            return Manifest(number, **noted)
        before = self.manifest(layer, table, whole - 1)
        dates = after_turns(before.dates, turns[:turn])
        return Manifest(number, dates, before.loads | dict.fromkeys((load for _, load in turns[:turn] if load), 1), before.source)

    def _last_number(self, folder: str, known: int) -> int:
        """The highest manifest number.  There are no gaps, so it is found in a few steps from a ``known`` one."""
        exists = lambda n: path_exists(self.spark, f"{folder}/{n:012d}.json")
        step = 1
        while exists(known + step):
            known, step = known + step, 2 * step
        while step := step // 2:
            known += step * exists(known + step)
        return known

    def dates(self, layer: str, table: str) -> list[str]:
        """The dates that a table holds rows of, as text."""
        return sorted(self.manifest(layer, table).dates)

    def changed_dates(self, layer: str, table: str, since: int) -> list[str]:
        """Dates that were replaced or cleared after the manifest ``since``."""
        old, new = self.manifest(layer, table, since).dates, self.manifest(layer, table).dates
        return sorted(d for d in old | new if old.get(d) != new.get(d))

    def read(self, layer: str, table: str, number: int | None = None) -> DataFrame:
        """A table as it is now, or as the manifest ``number`` had it."""
        schema, part = self.spec(layer, table)
        if part is None:
            return self.read_snapshot(layer, table)
        return self._read(layer, table, self.manifest(layer, table, number))

    def _read(self, layer: str, table: str, manifest: Manifest) -> DataFrame:
        schema, part = self.spec(layer, table)
        path, used = self.path(layer, table), Counter(manifest.dates.values())
        whole = [load for load, n in used.items() if n == manifest.loads[load]]
        folders = whole + [f"{load}/{part}={d}" for d, load in manifest.dates.items() if load not in whole]
        if not folders:
            return self._empty(schema)
        given = T.StructType([*schema.fields, T.StructField("load", T.StringType())])
        return (self.spark.read.schema(given).option("basePath", path).parquet(*(f"{path}/{f}" for f in folders))
                .select(*columns(schema)))

    def _publish(self, layer: str, table: str, change: Callable[[dict], dict], written: dict[str, int],
                 source: int | None = None, turns: list | None = None) -> Manifest:
        """Publish the newest manifest with ``change`` applied to its dates.  Where
        another load came first, the change is applied to that load's manifest.

        ``written`` has the number of dates in each new load; ``turns`` are noted if the change has several.
        """
        while True:
            old = self.manifest(layer, table)
            dates = change(dict(old.dates))
            used = set(dates.values())
            loads = {name: n for name, n in (old.loads | written).items() if name in used}
            new = Manifest(old.number + 1, dates, loads, old.source if source is None else source)
            make_dirs(self.spark, [f"{self.path(layer, table)}/_manifests"])
            if create_file(self.spark, f"{self.path(layer, table)}/_manifests/{new.number:012d}.json",
                           json.dumps({"dates": dates, "loads": loads, "source": new.source} | ({"turns": turns} if turns else {}))):
                self._sync_dates(layer, table, old, new)
                return new

    def _write_load(self, df: DataFrame, layer: str, table: str) -> tuple[str, list[str]]:
        """Write rows to a new folder; return its name and the dates in it.

        Rows are rebalanced by date: adaptive execution splits a heavy date over
        several files.  Merging of small shuffle partitions is off for this write
        only, so many small dates are written by parallel tasks.  The dates are
        observed during the same pass.
        """
        schema, part = self.spec(layer, table)
        load = f"load={_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        obs = Observation(f"written_{layer}_{table}_{load}")
        observed = df.select(*columns(schema)).observe(obs, F.collect_set(F.col(part)).alias("dates"))
        with parallel_dates(self.spark):
            observed.hint("rebalance", part).write.partitionBy(part).parquet(f"{self.path(layer, table)}/{load}")
        return load, sorted(_date_text(d) for d in observed_dates(obs, df, part))

    def replace_dates(self, df: DataFrame, layer: str, table: str, dates: list, source: int | None = None) -> dict:
        """Replace exactly ``dates`` of a partitioned table with ``df``'s rows, in one step.

        Dates without rows are cleared; other dates are never touched.  ``source`` is
        kept in the manifest, for writers that follow another table's changes.
        """
        load, written = self._write_load(df, layer, table)
        replaced = {_date_text(d) for d in dates} | set(written)
        before = self.manifest(layer, table).dates
        self._publish(layer, table, lambda current: {d: name for d, name in current.items() if d not in replaced}
                      | dict.fromkeys(written, load), {load: len(written)}, source)
        return {"written": written, "cleared": sorted(d for d in replaced.difference(written) if d in before)}

    def replace_in_turn(self, df: DataFrame, layer: str, table: str, turns: list[tuple[str, object]]) -> list[int]:
        """Replace one date after another with rows that are written in one go.

        ``turns`` are (name, date) in order; the column ``turn`` of ``df`` names the turn of
        each row, and a turn without rows clears its date.  One manifest publishes all
        turns and lists them, so it grows with their number only.  Returns a number for
        each turn, by which the table can be read as it was right after it.
        """
        if not turns:
            return []
        schema, part = self.spec(layer, table)
        path, run = self.path(layer, table), uuid.uuid4().hex[:8]
        with parallel_dates(self.spark):
            (df.select(*columns(schema), F.concat(F.lit(f"{run}-"), F.col("turn").cast("string")).alias("load"))
             .hint("rebalance", "load").write.mode("append").partitionBy("load", part).parquet(path))
        written = set(list_dirs(self.spark, path))
        loads = [(_date_text(date), load if (load := f"load={run}-{turn}") in written else None) for turn, date in turns]
        new = self._publish(layer, table, lambda current: after_turns(current, loads),
                            {load: 1 for _, load in loads if load}, turns=loads)
        return [new.number + k * TURN for k in range(1, len(turns) + 1)]

    def rewrite(self, layer: str, table: str) -> list[str]:
        """Write all rows of a partitioned table to new files and publish them.

        A date that another load replaces meanwhile keeps that load's rows.
        Returns the rewritten dates.
        """
        old = self.manifest(layer, table)
        load, written = self._write_load(self._read(layer, table, old), layer, table)
        new = self._publish(layer, table, lambda current: {
            d: load if name == old.dates.get(d) else name for d, name in current.items()}, {load: len(written)})
        return sorted(d for d, name in new.dates.items() if name == load)

    # snapshot tables --------------------------------------------------------
    def _snapshots(self, layer: str, table: str) -> list[str]:
        base = self.path(layer, table)
        return [d for d in list_dirs(self.spark, base) if d.startswith(SNAPSHOT_PREFIX)]

    def current_snapshot(self, layer: str, table: str) -> str | None:
        base = self.path(layer, table)
        for name in reversed(self._snapshots(layer, table)):
            if path_exists(self.spark, f"{base}/{name}/_SUCCESS"):
                return f"{base}/{name}"
        return None

    def read_snapshot(self, layer: str, table: str) -> DataFrame:
        schema, _ = self.spec(layer, table)
        current = self.current_snapshot(layer, table)
        if current is None:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(current)

    def write_snapshot(self, df: DataFrame, layer: str, table: str, note: dict | None = None) -> str:
        """Write a new numbered snapshot; it is current once committed.  ``note`` is kept with it."""
        schema, _ = self.spec(layer, table)
        base = self.path(layer, table)
        names = [*self._snapshots(layer, table), *list_dirs(self.spark, f"{base}/_notes")]
        number = max((int(name[len(SNAPSHOT_PREFIX):]) for name in names), default=0) + 1
        name = f"{SNAPSHOT_PREFIX}{number:012d}"
        if note is not None:  # first, so that no snapshot is ever current without it
            make_dirs(self.spark, [f"{base}/_notes/{name}"])
            create_file(self.spark, f"{base}/_notes/{name}/note.json", json.dumps(note))
        df.select(*columns(schema)).write.mode("errorifexists").parquet(f"{base}/{name}")
        self._sync_catalog(layer, table, f"{base}/{name}")
        return f"{base}/{name}"

    def snapshot_note(self, layer: str, table: str) -> dict:
        """What was noted with the current snapshot."""
        current = self.current_snapshot(layer, table)
        if current is None:
            return {}
        base, name = current.rsplit("/", 1)
        path = f"{base}/_notes/{name}/note.json"
        return json.loads(read_file(self.spark, path)) if path_exists(self.spark, path) else {}

    def _sync_catalog(self, layer: str, table: str, location: str) -> None:
        """Point a dimension's catalog table at its new snapshot."""
        if self.catalog_prefix is None or layer not in WAREHOUSE:
            return
        name = f"`{self.catalog_prefix}{layer}`.`{table}`"
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        self.spark.sql(f"REFRESH TABLE {name}")

    def _sync_dates(self, layer: str, table: str, old: Manifest, new: Manifest) -> None:
        """Point the changed dates of a catalog table at their new folders."""
        if self.catalog_prefix is None or layer not in WAREHOUSE:
            return
        name, part = f"`{self.catalog_prefix}{layer}`.`{table}`", self.spec(layer, table)[1]
        folder = lambda d: f"PARTITION (`{part}`='{d}') {{}}LOCATION '{self.path(layer, table)}/{new.dates[d]}/{part}={d}'"
        if added := [d for d in new.dates if d not in old.dates]:
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS " + " ".join(folder(d).format("") for d in added))
        for d in [d for d in new.dates if old.dates.get(d, new.dates[d]) != new.dates[d]]:
            self.spark.sql(f"ALTER TABLE {name} {folder(d).format('SET ')}")
        if cleared := [d for d in old.dates if d not in new.dates]:
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(f"PARTITION (`{part}`='{d}')" for d in cleared))
        self.spark.sql(f"REFRESH TABLE {name}")

    def append_new(self, df: DataFrame, layer: str, table: str, key: str) -> None:
        """Append rows whose key is not present; an existing row is never changed.

        The date dimension is small (one row per run date), so it is kept as
        snapshots too: current rows plus new keys form the next snapshot.
        """
        current = self.read_snapshot(layer, table)
        new = df.join(current.select(key), key, "left_anti")
        schema, _ = self.spec(layer, table)
        self.write_snapshot(current.select(*columns(schema))
                            .unionByName(new.select(*columns(schema))), layer, table)

    # catalog ------------------------------------------------------------------
    def create(self, database_prefix: str = "") -> DataFrame:
        """Create the three layers and their tables if absent.

        Tables are external Parquet tables at this warehouse's folders, so SQL
        users and dashboards can query them by name; existing tables are left
        alone.  From then on every write keeps the catalog current: new date
        partitions are registered, and a dimension's catalog table moves to
        each new snapshot.
        """
        created = []
        for layer, tables in WAREHOUSE.items():
            db = f"{database_prefix}{layer}"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` "
                           f"LOCATION '{self.root}/{layer}'")
            for table, (schema, part) in tables.items():
                cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                                 for f in schema.fields)
                location = self.path(layer, table)
                if part is None:
                    location = (self.current_snapshot(layer, table)
                                or self.write_snapshot(self._empty(schema), layer, table))
                parted = f" PARTITIONED BY (`{part}`)" if part else ""
                self.spark.sql(f"CREATE TABLE IF NOT EXISTS `{db}`.`{table}` ({cols}) "
                               f"USING parquet{parted} LOCATION '{location}'")
                created.append((layer, db, table, part, location))
        self.catalog_prefix = database_prefix
        for layer, db, table, part, _ in created:  # dates that were loaded before
            if part is not None:
                self._sync_dates(layer, table, Manifest(), self.manifest(layer, table))
        return self.spark.createDataFrame(
            created, "layer string, database string, table string, partition_column string, "
                     "location string")
