"""Long byte strings that occur more than once, by a suffix array per group of likely repeats.

Every window of ``least`` bytes is named by its smallest short hash.  Equal
windows have equal names, so windows that can repeat meet in one group, and
runs of neighbouring windows with one name travel as one piece of text.  Equal
pieces are counted, not moved; only pieces that share their name with a
different piece go on to the suffix array.

Where very many different pieces share a name, as around a passage that many
texts quote, they are cut again and named by longer strings, so that each task
gets a bounded group.

There, suffixes are sorted, and a stack scan over their common prefixes walks
the interval tree.  An interval whose suffixes are preceded by different bytes
is a maximal repeat, and all its members are its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.components import Scratch
from tallyhall.llm.hashing import BYTE_VALUES, mix, powers, raw_bytes
from tallyhall.llm.text_batches import map_texts
from tallyhall.session import new_run_dir

SHORT = 64  # bytes under a short hash
CROWD = 512  # different pieces of one name that are sorted together; more are cut again
PLACE_BITS = 21  # low bits of a short hash hold its place, so the leftmost of equal hashes names a window
CHUNK_BYTES = 1 << 18  # pieces of several names sorted together


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    blocks = np.full((-(-values.size // width), width), np.iinfo(np.uint64).max)
    blocks.ravel()[:values.size] = values
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = values.size - width + 1
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def cut_pieces(texts: pa.Array, least: int, short: int = SHORT) -> dict:
    """For each text, its pieces: (start, windows, name, content); a piece covers windows + least - 1 bytes."""
    data, bounds = raw_bytes(texts)
    kind = pa.struct([("start", pa.int32()), ("windows", pa.int32()), ("name", pa.int64()), ("content", pa.int64())])
    if data.size < least:
        return {"pieces": pa.array([[]] * len(texts), pa.list_(kind))}
    up, down = powers(max(21, int(data.size).bit_length()))
    sums = np.zeros(data.size + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:data.size], out=sums[1:])
    hashes = mix((sums[short:] - sums[:-short]) * down[:data.size - short + 1])
    low = np.uint64((1 << PLACE_BITS) - 1)
    places = np.arange(hashes.size, dtype=np.uint64) & low
    names = sliding_min(hashes & ~low | places, least - short + 1)
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    whole = text_of[:names.size] == text_of[least - 1:]  # windows within one text
    change = np.flatnonzero((names[1:] != names[:-1]) | (text_of[1:names.size] != text_of[:names.size - 1])
                            | (whole[1:] != whole[:-1])) + 1
    starts = np.concatenate(([0], change))
    ends = np.concatenate((change, [names.size]))
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    last = ends + least - 1
    content = mix((sums[last] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    owner = text_of[starts]
    pieces = pa.StructArray.from_arrays(
        [pa.array((starts - bounds[owner]).astype(np.int32)), pa.array((ends - starts).astype(np.int32)),
         pa.array((names[starts] >> np.uint64(PLACE_BITS)).astype(np.int64)), pa.array(content.view(np.int64))],
        fields=list(kind))
    offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return {"pieces": pa.ListArray.from_arrays(pa.array(offsets), pieces)}


def maximal_repeats(pieces: list[bytes], least: int) -> Iterator[tuple[int, np.ndarray]]:
    """(length, places) of every maximal repeat of at least ``least`` bytes in the joined pieces.

    Repeats end where a piece ends.  Only suffixes whose first ``least`` bytes
    occur again are sorted; the others are in no repeat.
    """
    sizes = np.array([len(p) for p in pieces])
    joined = b"".join(pieces)
    data = np.frombuffer(joined, np.uint8)
    until = np.repeat(np.cumsum(sizes), sizes)  # where the piece of each byte ends
    up, down = powers(max(21, int(data.size).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * up[:data.size])))

    def same(one: np.ndarray, two: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (sums[one + length] - sums[one]) * down[one] == (sums[two + length] - sums[two]) * down[two]

    starts = np.flatnonzero(until - np.arange(data.size) >= least)
    own = (sums[starts + least] - sums[starts]) * down[starts]
    order = np.argsort(own)
    equal = np.concatenate(([False], own[order[1:]] == own[order[:-1]], [False]))
    starts = np.sort(starts[order[equal[1:] | equal[:-1]]])
    if not starts.size:
        return
    suffixes = [joined[a:b] for a, b in zip(starts.tolist(), until[starts].tolist())]
    order = starts[sorted(range(starts.size), key=suffixes.__getitem__)]
    del suffixes
    one, two = order[:-1], order[1:]
    room = np.minimum(until[one] - one, until[two] - two)
    common = np.zeros(one.size, np.int64)
    for bit in reversed(range(int(room.max()).bit_length())):
        longer = common + (1 << bit)
        common = np.where((longer <= room) & same(one, two, np.minimum(longer, room)), longer, common)
    # changes[i]: how many neighbours up to i are preceded by different bytes, or start a piece
    first = np.isin(order, np.cumsum(sizes) - sizes)
    before = data[order - 1]
    changes = np.concatenate(([0], np.cumsum((before[1:] != before[:-1]) | first[1:] | first[:-1])))
    opened: list[tuple[int, int]] = []  # (common prefix, first suffix) of the intervals that are still open
    depths = np.concatenate((np.where(common >= least, common, 0), [0]))
    for i in np.flatnonzero(depths | np.concatenate(([0], depths[:-1]))).tolist():
        depth, start = int(depths[i]), i
        while opened and opened[-1][0] > depth:
            length, start = opened.pop()
            if changes[i] > changes[start]:
                yield length, order[start:i + 1]
        if depth and (not opened or opened[-1][0] < depth):
            opened.append((depth, start))


def repeated_spans(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Spans (hash, size, start, end) of maximal repeats in pieces (name, hash, size, start, body) that are sorted by name."""
    rows, n_bytes = [], 0

    def search() -> pa.RecordBatch:
        _, hashes, sizes, starts, bodies = zip(*rows)
        bounds = np.cumsum([0, *map(len, bodies)])
        covered = np.zeros(bounds[-1], np.int64)  # longest repeat that starts at each byte
        for length, places in maximal_repeats(bodies, least):
            covered[places] = np.maximum(covered[places], length)
        at = np.flatnonzero(covered)
        ends = np.maximum.accumulate(at + covered[at])
        piece = np.searchsorted(bounds, at, "right") - 1
        new = np.flatnonzero((at[1:] > ends[:-1]) | (piece[1:] != piece[:-1])) + 1
        first, last = (np.concatenate(([0], new)), np.concatenate((new - 1, [at.size - 1]))) if at.size else (new, new)
        piece = piece[first]
        offset = np.array(starts)[piece] - bounds[piece]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(hashes)[piece], pa.int64()), pa.array(np.array(sizes)[piece], pa.int32()),
             pa.array(at[first] + offset, pa.int32()), pa.array(ends[last] + offset, pa.int32())],
            names=["hash", "size", "start", "end"])

    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if n_bytes >= CHUNK_BYTES and row[0] != rows[-1][0]:
                yield search()
                rows, n_bytes = [], 0
            rows.append(row)
            n_bytes += len(row[-1])
    if rows:
        yield search()


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the bytes of sorted, possibly overlapping spans from (id, n_bytes, text, spans)."""
    for batch in batches:
        ids, sizes, texts, spans = batch.columns
        removed, merged, kept = [], [], []
        for text, own in zip(texts, spans):
            data, at, parts, runs = text.as_py(), 0, [], 0
            gone = 0
            for span in own.as_py() or ():
                if span["start"] > at or not runs:
                    parts.append(data[at:span["start"]])
                    runs += 1
                gone += max(0, span["end"] - max(at, span["start"]))
                at = max(at, span["end"])
            removed.append(gone)
            merged.append(runs)
            kept.append(b"".join([*parts, data[at:]]))
        yield pa.RecordBatch.from_arrays(
            [ids, sizes, pa.array(removed, pa.int64()), pa.array(merged, pa.int64()), pa.array(kept, pa.binary())],
            names=[batch.schema.names[0], "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, least: int = 400, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Each text without the bytes covered by a string of ``least`` bytes that starts anywhere else as well.

    Returns the id column, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes, which may split a
    character), a row per row.  A null text counts as empty.  Of equal texts of
    at least ``least`` bytes nothing is left.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, new_run_dir(spark, "repeats"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("hash"), F.octet_length(text).alias("size"),
                        text.cast("binary").alias("text"))
    place = ["hash", "size", "at"]  # of a stretch of text that pieces are cut from
    stretches = keyed.groupBy("hash", "size").agg(F.first("text").alias("text")).withColumn("at", F.lit(0))
    cut_from, spans = keyed.withColumn("at", F.lit(0)), []
    for short in (SHORT, 9 * least // 10, least):
        pieces = scratch.save(map_texts(
            cut_from.select(F.struct(*place).alias("of"), "text"), "of", "text", lambda texts, short=short: cut_pieces(texts, least, short),
            "pieces array<struct<start:int,windows:int,name:long,content:long>>")).select("of.*", F.inline("pieces"))
        same = ["name", "content", "windows"]
        contents = scratch.save(pieces.groupBy(same).agg(
            F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in (*place, "start"))))
        begin = F.col("at") + F.col("start")
        spans.append(pieces.join(contents.where("n > 1").select(same), same, "left_semi").select(
            "hash", "size", begin.alias("start"), (begin + F.col("windows") + (least - 1)).alias("end")))

        names = contents.groupBy("name").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        wanted = contents.join(names, "name").select(*place, "start", "windows", "name", (F.col("members") > CROWD).alias("crowded"))
        bodies = scratch.save(stretches.join(wanted, place).select(
            "name", "hash", "size", begin.alias("at"), "crowded",
            F.substring("text", F.col("start") + 1, F.col("windows") + (least - 1)).alias("text")))
        spans.append(bodies.where("NOT crowded").select("name", *place, "text").repartition("name").sortWithinPartitions("name")
                     .mapInArrow(lambda batches: repeated_spans(batches, least), "hash long, size int, start int, end int"))
        cut_from = stretches = bodies.where("crowded").select(*place, "text")
        if cut_from.isEmpty():
            break

    found = reduce(DataFrame.union, spans).groupBy("hash", "size").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    given = keyed.join(found, ["hash", "size"], "left").select(
        F.col("id").alias(id_column), F.col("size").cast("long").alias("n_bytes"), "text", "spans")
    return given.mapInArrow(cut_out, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, "
                                     "n_bytes long, n_removed long, n_spans long, kept binary")
