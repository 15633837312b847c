"""JDBC connector: staged orders to a relational database and results back.

Reads are split into parallel range queries over a numeric column, so a large
table is not pulled through one connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict | None = None, batch_size: int = 10_000,
                column_types: str | None = None) -> None:
    """Insert rows into ``table`` over ``url`` (one connection per partition)."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size).mode(mode))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_query(spark: SparkSession, url: str, query: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None,
               upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Results of ``query``; with a partition column and bounds, read in
    ``partitions`` parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url)
    if partition_column:
        reader = (reader.option("dbtable", f"({query}) AS q")
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    else:
        reader = reader.option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
