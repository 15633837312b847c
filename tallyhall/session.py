"""Spark session settings and the shared work folder.

Written tables live under the folder that the cluster names in
``spark.checkpoint.dir``, so every executor sees them and they survive the
loss of any one machine.  Only a local session without that setting gets a
fresh temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time, adaptive execution for skewed
# or tiny shuffles, Arrow for the few pandas steps, no web UI.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tallyhall",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` as the cluster sets it.  Only a local
    session without that setting gets a fresh temporary folder, registered
    as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base and sc.getCheckpointDir() is not None:
        # the context's checkpoint folder is a per-application subfolder
        base = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="tallyhall-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/tallyhall/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def ship_by_value(module) -> None:
    """Serialise a module's functions and classes by value, so Python workers
    run them even where the library is not installed on the executors."""
    from pyspark import cloudpickle
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass  # already registered
