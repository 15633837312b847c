"""Text that repeats across documents, by sliding spans of sentences.

Texts are cut at the ends of sentences, clauses and lines.  Runs of up to
``SPAN`` consecutive parts are hashed and counted over all texts; where a run
occurs more than once, its parts are removed from every text but the first.

A run of fewer parts counts once it has ``LONG_WORDS`` words, or is a whole text.
Of long runs only those are hashed that no two shorter ones cover, so a repeated
passage is covered to both its ends by about one run for each of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.components import Scratch
from tallyhall.llm.hashing import ODD, SPACE, mix, raw_bytes, word_hashes
from tallyhall.llm.text_batches import map_texts
from tallyhall.session import new_run_dir

SPAN = 4  # consecutive parts of a run
MIN_WORDS, LONG_WORDS = 10, 20  # shorter runs repeat by chance, those of fewer than SPAN parts sooner
ENDS, CLOSERS = ".!?;:,", "\"')]}"
# The same in other scripts.  Some of these write no space after them.
OTHER_ENDS, OTHER_CLOSERS = "。、！，．：；？｡､…؟،؛۔।॥։።", "”’“»›」』）］】》〉"


def codes(characters: str) -> np.ndarray:
    """The UTF-8 bytes of characters of two or three bytes, as numbers of three bytes."""
    return np.array([int.from_bytes(c.encode().ljust(3, b"\0"), "big") for c in characters])


def end_marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Last bytes of the marks that end a part, with closing quotes and brackets; and bytes that start a word after one."""
    ended, wide, begins = np.isin(data, list(ENDS.encode())), np.zeros(data.size, bool), np.zeros(data.size + 1, bool)
    lead = np.flatnonzero(data >= 0xC2)
    width = np.where(data[lead] >= 0xE0, 3, 2)
    code = np.zeros(lead.size, np.int64)
    for k in range(3):
        code = code << 8 | np.where(k < width, data[np.minimum(lead + k, data.size - 1)], 0)
    other, closing = np.isin(code, codes(OTHER_ENDS)), np.isin(code, codes(OTHER_CLOSERS))
    wide[lead[other] + width[other] - 1] = True
    ended |= wide
    plain = np.flatnonzero(np.isin(data, list(CLOSERS.encode())))
    first = np.concatenate((plain, lead[closing]))
    last = np.concatenate((plain, lead[closing] + width[closing] - 1))
    inner = ~np.isin(first, bounds)
    first, last = first[inner], last[inner]
    for marks in (ended, wide):
        while (more := last[marks[first - 1] & ~marks[last]]).size:
            marks[more] = True
    begins[1:] = wide
    begins[lead[other]] = begins[first[wide[last]]] = False
    return ended, begins


def parts_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For all parts of all texts: text, start and end byte in the text, number of words, and a hash."""
    data, bounds = raw_bytes(texts)
    ended, cut = end_marks(data, bounds)
    hashes, _ = word_hashes(texts, cut)
    inside = np.concatenate(([False], ~SPACE[data], [False]))
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    if not starts.size:
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),)
    lines = np.concatenate(([0], np.cumsum(data == ord("\n"))))
    text_of = np.searchsorted(bounds, starts, "right") - 1
    last = ended[ends - 1] | np.concatenate(
        ((lines[starts[1:]] > lines[ends[:-1]]) | (text_of[1:] != text_of[:-1]), [True]))
    until = np.flatnonzero(last) + 1  # word after each part
    first = np.concatenate(([0], until[:-1]))
    owner = text_of[first]
    # Chinese and Japanese have no spaces between words; two characters count as one.
    signs = np.concatenate(([0], np.cumsum((data >= 0xE3) & (data <= 0xE9))))
    words = until - first + (signs[ends[until - 1]] - signs[starts[first]]) // 2
    # A part's hash depends on its words and their order.
    place = np.arange(hashes.size, dtype=np.uint64) - np.repeat(first, until - first).astype(np.uint64)
    part = np.add.reduceat(mix(hashes + place * ODD[5]), first)
    return owner, starts[first] - bounds[owner], ends[until - 1] - bounds[owner], words, part


def describe(texts: pa.Array) -> dict:
    """For each text its runs: (first part, number of parts, hash)."""
    owner, _, _, words, part = parts_of(texts)
    total = np.concatenate(([0], np.cumsum(words)))
    edge = np.concatenate(([True], owner[1:] != owner[:-1], [True]))
    runs, shorter, found = np.zeros(owner.size, np.uint64), np.zeros(owner.size + 1, bool), []
    for k in range(1, min(SPAN, owner.size) + 1):
        n = owner.size - k + 1
        runs = mix(runs[:n] * ODD[6] + part[k - 1:])
        size, within = total[k:] - total[:n], owner[:n] == owner[k - 1:]
        long = within & (size >= LONG_WORDS)
        whole = edge[:n] & edge[k:] if k < SPAN else True
        wanted = np.flatnonzero(np.where(long, ~(shorter[:-1] & shorter[1:]), within & whole & (size >= MIN_WORDS)))
        found.append((wanted, np.full(wanted.size, k), runs[wanted]))
        shorter = long
    at, parts, run = map(np.concatenate, zip(*found)) if found else (owner, owner, part)
    order = np.argsort(at, kind="stable")
    at, first = at[order], np.searchsorted(owner, np.arange(len(texts) + 1))
    kind = pa.struct([("place", pa.int32()), ("parts", pa.int8()), ("run", pa.int64())])
    made = pa.StructArray.from_arrays(
        [pa.array((at - first[owner[at]]).astype(np.int32)), pa.array(parts[order].astype(np.int8)),
         pa.array(run[order].view(np.int64))], fields=list(kind))
    return {"runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(at, first).astype(np.int32)), made)}


def cut_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the parts of the given runs, (first part, number of parts), from (id, text, runs)."""
    for batch in batches:
        kept, removed = [], []
        for i, places in enumerate(batch.column(2).to_pylist()):
            data = batch.column(1)[i].as_py()
            gone = set()
            if places:
                _, starts, ends, _, _ = parts_of(pa.array([data]))
                gone = {run["place"] + k for run in places for k in range(run["parts"])}
                raw, at, pieces = data.encode(), 0, []
                for p in sorted(gone):
                    pieces.append(raw[at:starts[p]])
                    at = int(ends[p])
                data = b"".join([*pieces, raw[at:]]).decode()
            kept.append(data)
            removed.append(len(gone))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(removed, pa.int64())],
                                         names=[batch.schema.names[0], "kept_text", "n_removed"])


def remove_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each text without the sentence spans that another text, or an earlier place, has first.

    Returns the id column, ``kept_text`` and ``n_removed`` (parts removed), a
    row per row.  The first place is that of the smallest id, nulls first.
    Rows with equal id and text count as one text.  A null text counts as empty.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, new_run_dir(spark, "sentence-spans"))
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text, F.octet_length(text)).alias("check")).alias("doc"), text.alias("text"))
    described = scratch.save(map_texts(keyed, "doc", "text", describe, "runs array<struct<place:int,parts:tinyint,run:long>>"))
    runs = described.select("doc", F.inline("runs"))
    first = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "place")).alias("first")).where("n > 1")
    later = (runs.join(first.drop("n"), "run").where(F.struct("doc", "place") != F.col("first"))
             .groupBy("doc").agg(F.collect_set(F.struct("place", "parts")).alias("places")))
    given = keyed.join(later.withColumnRenamed("doc", "of"), F.col("doc").eqNullSafe(F.col("of")), "left").select(
        F.col("doc.id").alias(id_column), "text", "places")
    return given.mapInArrow(cut_parts, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, "
                                       "kept_text string, n_removed long")
