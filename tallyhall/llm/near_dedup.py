"""Near-duplicate texts by a forest of sorted MinHash signatures.

Texts with the same set of shingles are one class from the start.  Each class
has several short signatures, one per order.  In each order the classes are
sorted by signature, and a class is joined with the neighbour whose signature
agrees for longest, if the two look alike by all their hashes.  Sorting makes the
depth follow the region: crowded regions are told apart by later values, sparse
ones by the first.  What is joined in any order is a family.

Families hold the links, and also texts just below the limit that stand between
linked ones.  So the full shingle sets of a family are compared, all with all,
in one matrix product.  A family too large for that is cut along its sorted orders
into blocks.  What they leave apart from its main group is then compared with
the whole family, block by block, so no link is lost in a crowd.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from math import sqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.components import Scratch, connected_components, stars
from tallyhall.llm.hashing import ODD, mix, shingles, word_hashes
from tallyhall.llm.text_batches import map_texts
from tallyhall.session import new_run_dir

ORDERS, DEPTH = 12, 4  # texts of similarity 0.85 share no first value in any order once in 10**9
FACTORS = ODD[8:8 + ORDERS * DEPTH]
LOOK_BACK = 8  # neighbours looked at in each order until one is alike
BLOCK = 2048  # classes compared with each other in one task
BLOCK_SHINGLES = 4_000_000  # and their shingles together; a larger class is a block of its own
CUTS = 3  # orders along which a large family is cut
COLUMNS = 4096  # shingles in one matrix product
TASKS = "task string, node binary, asks boolean, text string"
LINKS = "task string, a binary, b binary"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    words, bounds = word_hashes(texts)
    return [np.unique(shingles(words[a:b], size)) for a, b in zip(bounds[:-1], bounds[1:])]


def set_key(own: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    return b"".join(np.add.reduce(mix(own * ODD[k])).tobytes() for k in (3, 4))


def describe(texts: pa.Array, size: int) -> dict:
    """Size and key of each set, its signature, and the last byte of each value as a ``sketch`` for estimates."""
    sets = shingle_sets(texts, size)
    signatures = [np.array([(own * factor >> np.uint64(32)).min() for factor in FACTORS] if own.size else [], ">u4") for own in sets]
    return {"n_shingles": pa.array([s.size for s in sets], pa.int64()), "set_id": [set_key(s) for s in sets],
            "signature": [s.tobytes() for s in signatures],  # big-endian bytes sort like the values
            "sketch": [s.astype(np.uint8).tobytes() for s in signatures]}


def least_agreement(percent: int) -> int:
    """Hashes that two linked sets have in common, but for one pair in ten million."""
    n, share = ORDERS * DEPTH, percent / 100
    return int(n * share - 5.2 * sqrt(n * share * (1 - share)))


def alike_neighbours(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Each row with the nearest row above it that shares its order and first value and looks alike."""
    above = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if above is None else pa.concat_tables([above, pa.Table.from_batches([batch])])
        skip = 0 if above is None else len(above)
        above = table.slice(max(0, len(table) - LOOK_BACK))
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(table), -1)
        first = np.array([tree << 32 | int.from_bytes(s[:4], "big") for tree, s in zip(table["tree"].to_pylist(), table["signature"].to_pylist())])
        partner = np.full(len(table), -1)
        for back in range(1, min(LOOK_BACK, len(table) - 1) + 1):
            near = (first[back:] == first[:-back]) & (partner[back:] < 0)
            rows = np.flatnonzero(near) + back
            alike = rows[(sketches[rows] == sketches[rows - back]).sum(axis=1) >= least]
            partner[alike] = alike - back
        found = np.flatnonzero(partner >= 0)
        found = found[found >= skip]
        nodes = table["node"].combine_chunks()
        yield pa.RecordBatch.from_arrays([nodes.take(pa.array(found)), nodes.take(pa.array(partner[found]))], names=["a", "b"])


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    sizes = [s.size for s in sets]
    _, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[at] > 1  # the others are in one set only
    rows, columns = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(times > 1) - 1)[at[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(columns[-1]) + 1 if columns.size else 0, COLUMNS):
        part = slice(*np.searchsorted(columns, (start, start + COLUMNS)))
        marks = np.zeros((len(sets), COLUMNS), np.float32)
        marks[rows[part], columns[part] - start] = 1
        common += marks @ marks.T
    return common


def linked_to(sets: list[np.ndarray], asks: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that links lead to.  Only links of a set that asks count."""
    sizes = np.array([s.size for s in sets])
    common = common_counts(sets).astype(np.int64)
    links = 100 * common >= percent * (sizes[:, None] + sizes - common)
    links &= asks[:, None] | asks
    np.fill_diagonal(links, True)
    labels = np.arange(len(sets))
    while True:
        least = np.where(links, labels, len(sets)).min(axis=1)
        least = least[least]
        if (least == labels).all():
            return labels
        labels = least


def compare(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """(task, a, b): each class of a task with the first one that links lead to, itself included.

    Texts whose set is not that of their class, and repeated ones, are passed over.
    """
    rows = (row for batch in batches for row in zip(*(batch.column(k).to_pylist() for k in range(4))))
    for task, members in groupby(rows, itemgetter(0)):
        found = {}
        for _, node, asks, text in members:
            if node not in found:
                own = shingle_sets(pa.array([text]), size)[0]
                if set_key(own) == node:
                    found[node] = (own, asks)
        nodes = list(found)
        to = linked_to([s for s, _ in found.values()], np.array([asks for _, asks in found.values()], bool), percent) if nodes else []
        yield pa.RecordBatch.from_arrays([pa.array([task] * len(nodes), pa.string()), pa.array(nodes, pa.binary()),
                                          pa.array([nodes[k] for k in to], pa.binary())], names=["task", "a", "b"])


def blocks_in_order(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """(node, task): runs of at most ``most`` neighbours of one family and order, each small enough for one task."""
    last, n_rows, n_shingles, block, part = None, 0, 0, 0, np.random.default_rng().bytes(8).hex()
    for batch in batches:
        tasks = []
        for family, tree, n in zip(*(batch.column(name).to_pylist() for name in ("family", "tree", "n"))):
            if (family, tree) != last or n_rows == most or n_shingles + n > BLOCK_SHINGLES:
                last, n_rows, n_shingles, block = (family, tree), 0, 0, block + 1
            n_rows, n_shingles = n_rows + 1, n_shingles + n
            tasks.append(f"{part}-{block}")
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(tasks, pa.string())], names=["node", "task"])


def tree_rows(classes: DataFrame, orders: int, *others: str) -> DataFrame:
    """A row for each class and order, with the signature that it is sorted by."""
    slices = F.array(*(F.struct(F.lit(k).alias("tree"), F.substring("signature", 4 * DEPTH * k + 1, 4 * DEPTH).alias("signature"))
                       for k in range(orders)))
    return classes.select(F.explode(slices).alias("s"), "node", *others).select("s.tree", "s.signature", "node", *others)


def find_groups(docs: DataFrame, percent: int = 85, size: int = 5, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Groups of texts linked by at least ``percent`` percent of common shingles of ``size`` words.

    Returns the id column, ``n_shingles`` and ``component_id``, the smallest id
    that links lead to, a row per row.  A null, empty or blank text has no
    shingles and no links.  Repeated rows are copies like any others.  A null
    id is never the smallest, unless no text of the group has an id.
    """
    scratch = Scratch(docs.sparkSession, new_run_dir(docs.sparkSession, "near-dedup"))
    row = F.xxhash64(F.col(id_column), F.col(text_column))  # finds a class's text again, with or without an id
    keyed = docs.select(F.struct(F.col(id_column).alias("id"), row.alias("row")).alias("_key"), F.col(text_column).alias("text"))
    described = scratch.save(map_texts(keyed, "_key", "text", lambda texts: describe(texts, size),
                                       "n_shingles long, set_id binary, signature binary, sketch binary"))
    classes = scratch.save(described.where("n_shingles > 0").groupBy(F.col("set_id").alias("node")).agg(
        F.min("_key.id").alias("first_id"), F.min("_key.row").alias("row"), F.first("n_shingles").alias("n"),
        F.first("signature").alias("signature"), F.first("sketch").alias("sketch")))

    order = ["tree", "signature", "node"]
    least = least_agreement(percent)
    alike = (tree_rows(classes, ORDERS, "sketch").repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(lambda batches: stars(alike_neighbours(batches, least)), "a binary, b binary"))
    families = connected_components(alike, scratch, shortened=True).withColumnRenamed("component", "family")
    sizes = families.join(classes, "node").groupBy("family").agg(F.count("*").alias("members"), F.sum("n").alias("weight"))
    large = (F.col("members") > BLOCK) | (F.col("weight") > BLOCK_SHINGLES)
    members = scratch.save(families.join(sizes.select("family", "members", large.alias("large")), "family").join(classes, "node"))

    texts = (keyed.select("_key.row", "text").join(members.select("row", "node", "family", "large"), "row")
             .select("node", "family", "large", "text"))
    texts = scratch.save(texts)

    def links(tasks: DataFrame) -> DataFrame:
        names = [field.split()[0] for field in TASKS.split(", ")]
        return scratch.save(tasks.select(*names).repartition("task").sortWithinPartitions("task").mapInArrow(
            lambda batches: compare(batches, size, percent), LINKS))

    of_family = F.hex("family").alias("task")
    groups = links(texts.where("NOT large").select(of_family, "node", F.lit(True).alias("asks"), "text")).select(
        F.col("a").alias("node"), F.col("b").alias("component"))
    crowd = members.where("large")
    if not crowd.isEmpty():
        groups = groups.union(large_groups(crowd, texts.where("large").drop("large"), links, scratch))

    grouped = classes.join(groups, "node", "left").select("node", "first_id", F.coalesce("component", "node").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_class = grouped.join(smallest, "component").select(F.col("node").alias("set_id"), "component_id")
    return described.join(of_class, "set_id", "left").select(
        F.col("_key.id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("_key.id")).otherwise(F.col("component_id")).alias("component_id"))


def large_groups(crowd: DataFrame, texts: DataFrame, links, scratch: Scratch) -> DataFrame:
    """(node, component) of the classes in families that are too large for one task."""
    order, most = ["family", "tree", "signature", "node"], BLOCK
    tasks = (tree_rows(crowd, CUTS, "family", "n").repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInArrow(lambda batches: blocks_in_order(batches, most), "node binary, task string"))
    found = links(texts.join(scratch.save(tasks), "node").withColumn("asks", F.lit(True))).select("a", "b")
    groups = crowd.select("node", "family", "n").join(
        connected_components(found, scratch), "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = scratch.save(groups)

    # All classes outside a family's main group ask the whole family, a block of them at a time.
    counted = groups.groupBy("family", "component").agg(F.count("*").alias("members"), F.sum("n").alias("weight"))
    parts = lambda members, weight: F.ceil(F.greatest(members / (BLOCK // 2), weight / (BLOCK_SHINGLES // 2))).cast("int")
    whole = counted.groupBy("family").agg(
        F.max_by("component", F.struct("members", "component")).alias("main"), F.sum("members").alias("all_members"),
        F.sum("weight").alias("all_weight"), F.max(F.struct("members", "component", "weight")).alias("first"))
    whole = whole.select("family", "main", parts(F.col("all_members"), F.col("all_weight")).alias("targets"),
                         parts(F.col("all_members") - F.col("first.members"), F.col("all_weight") - F.col("first.weight")).alias("askers"))
    dealt = groups.join(whole.where("askers > 0"), "family").select(
        "node", "family", "targets", "askers", (F.col("component") != F.col("main")).alias("apart"), F.xxhash64("node").alias("hash"))
    task = lambda one, two: F.concat_ws("-", F.hex("family"), one, two)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    asking = dealt.where("apart").withColumn("to", each("targets")).select(
        "node", task(F.pmod("hash", "askers"), F.col("to")).alias("task"), F.lit(True).alias("asks"))
    asked = dealt.withColumn("by", each("askers")).select(
        "node", task(F.col("by"), F.pmod("hash", "targets")).alias("task"), F.lit(False).alias("asks"))
    pairs = asking.union(asked).groupBy("node", "task").agg(F.max("asks").alias("asks"))
    more = links(texts.join(pairs, "node")).where("a != b").select("a", "b")
    ends = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"))
    between = more.join(ends("a"), "a").join(ends("b"), "b").where("of_a != of_b").select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))
    joined = connected_components(between, scratch).select(F.col("node").alias("component"), F.col("component").alias("into"))
    return groups.join(joined, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
