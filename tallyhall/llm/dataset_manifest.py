"""A Merkle manifest of a table: one root digest vouches for all rows, and a short path proves each.

Rows are the leaves.  Those of one branch (such as a language) stand in order,
and every ``FANOUT`` neighbours become one parent until a single node is left:
the branch's own root.  The branches' roots are joined up to the root in the
same way.  A level is one aggregation with a column for each slot of a parent.
Its hash covers all slot columns; a child's siblings are all but its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyhall.llm.components import Scratch

FANOUT = 8
SLOTS = [f"slot{k}" for k in range(FANOUT)]
LINE_BITS = 33  # monotonically_increasing_id counts the rows of a partition in these bits
STEPS = "array<struct<left: string, right: string>>"


def row_digest(values: list[Column]) -> Column:
    """Digest of a row: each value as its size in bytes, a colon and its text; a dash for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def in_order(rows: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """``rows`` with their ``place`` in their branch, from 0, and the branch's ``width``.

    Rows are sorted over all tasks, so a branch may be of any size.  Only the
    number of rows that each task holds of a branch is added up.
    """
    keys = ["branch", *order, "_tie"]
    line = F.monotonically_increasing_id().bitwiseAND((1 << LINE_BITS) - 1)
    placed = scratch.save(
        rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
        .select("branch", "node", F.spark_partition_id().alias("part"), line.alias("line")))
    branch = Window.partitionBy("branch")
    earlier = F.sum("rows").over(branch.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = (placed.groupBy("branch", "part").agg(F.count("*").alias("rows"), F.min("line").alias("first"))
             .select("branch", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("rows").over(branch).alias("width")))
    return placed.join(parts, ["branch", "part"]).select(
        "branch", "width", (F.col("line") + F.col("shift")).alias("place"), "node")


def parents_of(nodes: DataFrame) -> DataFrame:
    """One row for every ``FANOUT`` neighbours, which fill its slots, with its own digest."""
    slot = F.col("place") % FANOUT
    spread = (nodes.groupBy("branch", F.col("width").alias("below"), F.expr(f"place div {FANOUT}").alias("place"))
              .agg(*(F.max(F.when(slot == k, F.col("node"))).alias(name) for k, name in enumerate(SLOTS))))
    digests = [F.coalesce(f"{name}.digest", F.lit("")) for name in SLOTS]
    return spread.select("*", F.expr(f"(below + {FANOUT - 1}) div {FANOUT}").alias("width"),
                         F.struct(F.sha2(F.concat(*digests), 256).alias("digest")).alias("node"))


def children_of(parents: DataFrame, above: DataFrame) -> DataFrame:
    """Every node in the parents' slots, with the steps from it up to the root."""
    digests = [F.coalesce(f"{name}.digest", F.lit("")) for name in SLOTS]

    def child(k: int) -> Column:
        step = F.struct(F.concat(F.lit(""), *digests[:k]).alias("left"),
                        F.concat(F.lit(""), *digests[k + 1:]).alias("right"))
        return F.struct((F.col("place") * FANOUT + k).alias("place"), F.col(SLOTS[k]).alias("node"),
                        F.concat(F.array(step), F.col("path")).alias("path"))

    joined = parents.join(above, ["branch", "width", "place"])
    return (joined.select("branch", F.col("below").alias("width"), "top", F.inline(F.array(*map(child, range(FANOUT)))))
            .where(F.col("node").isNotNull()))


class Tree:
    """The levels above ordered rows (branch, node), of which each branch ends in one top node."""

    def __init__(self, rows: DataFrame, order: list[str], scratch: Scratch):
        self.leaves = nodes = scratch.save(in_order(rows, order, scratch))
        self.levels = []
        tops = []
        widest = nodes.agg(F.max("width")).first()[0] or 0
        while True:
            tops.append(nodes.where("width = 1").select("branch", "node.digest"))
            if widest <= 1:
                break
            self.levels.append(scratch.save(parents_of(nodes.where("width > 1"))))
            nodes = self.levels[-1]
            widest = -(-widest // FANOUT)
        self.tops = tops[0]
        for more in tops[1:]:
            self.tops = self.tops.union(more)

    def paths(self, tops: DataFrame) -> DataFrame:
        """(node, top, path) of each leaf.  ``tops`` has for each branch what to hand down as ``top``, and the path above."""
        tops = tops.select("branch", F.lit(1).cast("long").alias("width"), F.lit(0).cast("long").alias("place"), "top", "path")
        above = tops
        for parents in reversed(self.levels):
            above = children_of(parents, above).select(*tops.columns, "node")
            leaves = above
            above = above.drop("node").union(tops)
        alone = self.leaves.where("width = 1").join(tops.drop("width", "place"), "branch").select("node", "top", "path")
        return leaves.select("node", "top", "path").union(alone) if self.levels else alone


def build_manifest(rows: DataFrame, scratch: Scratch, branch: str = "lang", order: str = "id",
                   digest: str = "leaf") -> DataFrame:
    """Columns of ``rows`` (as the struct ``row``) with ``subroot``, ``root`` and the ``path`` of siblings to the root.

    ``digest`` names the column with a row's own digest (see ``row_digest``).
    Rows of a branch stand by ``order``, nulls first, then by digest; a null
    branch is one of its own and comes first.  Repeated rows are leaves of their
    own.  A branch of one row has that row's digest as its root.  An empty table
    gives no rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(branch).cast("string")), F.lit(""))
    node = F.struct(F.col(digest).alias("digest"), F.struct(*rows.columns).alias("row"))
    documents = Tree(rows.select(name.alias("branch"), F.col(order).alias("_order"), F.col(digest).alias("_digest"), node.alias("node")),
                     ["_order", "_digest"], scratch)
    subroots = documents.tops.select(F.lit("").alias("branch"), F.col("branch").alias("_order"),
                                     F.struct("digest", F.col("branch").alias("name")).alias("node"))
    branches = Tree(subroots, ["_order"], scratch)
    root = branches.tops.select("branch", F.col("digest").alias("top"), F.array().cast(STEPS).alias("path"))
    tops = branches.paths(root).select(
        F.col("node.name").alias("branch"),
        F.struct(F.col("node.digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")
    return documents.paths(scratch.save(tops)).select("node.row", "top.subroot", "top.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its siblings; equal to the real one only if the row is unchanged."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def siblings(path: Column) -> Column:
    """All siblings of a path as one text, from the row up to the root."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), "")
