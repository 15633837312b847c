"""Landed CSV files of app events, read as (file_name, line_no, line).

A landed file is small (one day of one landing worker), so each is read whole
by one task and split into numbered lines; line numbers are what the reject
report points at.  ``operators.events`` turns the lines into typed events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_landed_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    files = (spark.read.text(folder, wholetext=True, recursiveFileLookup=True,
                             pathGlobFilter=pattern)
             .select(F.col("_metadata.file_path").alias("file_name"), "value"))
    lines = F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n", -1)
    return files.select("file_name", F.posexplode(lines).alias("pos", "line")).select(
        "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")
