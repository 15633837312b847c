"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Scratch:
    """Tables written under one new folder of the shared work folder.

    Reading a written table back cuts the lineage, and survives lost executors.
    """

    def __init__(self, spark, folder: str):
        self.spark, self.folder, self.count = spark, folder, 0

    def save(self, table: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


EDGES_AT_ONCE = 500_000


def stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that join the same nodes, each from a node to the smallest one that it reaches in these rows.

    This shortens long chains before any shuffle.
    """
    parent: dict = {}

    def top(node):
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[up]
        return node

    def found() -> pa.RecordBatch:
        nodes = [node for node in parent if top(node) != node]
        return pa.RecordBatch.from_arrays([pa.array(nodes, kind), pa.array(map(top, nodes), kind)], names=["a", "b"])

    for batch in batches:
        kind = batch.schema.field("a").type
        for one, two in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            one, two = sorted((top(one), top(two)))
            parent[two] = one
        if len(parent) >= EDGES_AT_ONCE:
            yield found()
            parent.clear()
    if parent:
        yield found()


def connected_components(edges: DataFrame, scratch: Scratch, shortened: bool = False) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); the component is its smallest node.

    ``shortened`` edges went through ``stars`` where they were found.  Edges that a
    Python step finds should, as each Python step of a task takes a worker with
    its own memory.

    In each round a node takes the smallest label next to it and passes it on to
    the node that its old label names, so whole trees join at once; then every
    label is followed one step.  The rounds end when no label changes, and grow
    slowly with the longest chain.
    """
    edges = edges.select("a", "b")
    edges = scratch.save(edges if shortened else edges.mapInArrow(stars, edges.schema))
    both = scratch.save(edges.union(edges.select("b", "a")).distinct())
    labels = scratch.save(both.groupBy("a").agg(F.min("b").alias("near"))
                          .select(F.col("a").alias("node"), F.least("a", "near").alias("label")))
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        told = labels.join(near, labels.node == near.a).withColumn("least", F.least("label", "near"))
        own = F.struct("node", F.col("label").alias("old"), F.col("least").alias("label"))
        passed_on = F.struct(F.col("label").alias("node"), F.lit(None).alias("old"), F.col("least").alias("label"))
        linked = scratch.save(told.select(F.inline(F.array(own, passed_on)))
                              .groupBy("node").agg(F.max("old").alias("old"), F.min("label").alias("label")))
        target = linked.select(F.col("node").alias("to"), F.col("label").alias("next"))
        followed = scratch.save(linked.join(target, F.col("label") == F.col("to"))
                                .select("node", "old", F.least("label", "next").alias("label")))
        labels = followed.select("node", "label")
        if followed.where("label != old").isEmpty():
            return labels.withColumnRenamed("label", "component")
