"""Whitening of embeddings: rotated and scaled so that their components are uncorrelated, with variance 1.

Entries are rounded to whole steps, so sums over any number of rows are exact
and do not depend on how the rows are dealt.  Cross-products come from bit
planes: the entries of one dimension, less their smallest, are split into bits,
and each bit's values over many rows are packed into machine words.  The product
sum of two dimensions is then the number of common set bits of each two planes,
times the planes' weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm.components import Scratch

ROWS_AT_ONCE = 4096
LIMB = 32  # exact sums leave a task in parts of so many bits, which Spark adds up without overflow
MOST_DIGITS = 38


def whole_steps(vector: Column, per_unit: int, offset: int) -> Column:
    """``floor(per_unit * entry) + offset`` of each entry; null for a vector that is null or has an entry that is null,
    not finite or beyond a long."""
    scaled = F.transform(vector, lambda entry: entry.cast("double") * per_unit)
    fits = F.forall(scaled, lambda entry: F.coalesce(F.abs(entry) < 2.0 ** 62, F.lit(False)))
    return F.when(fits, F.transform(scaled, lambda entry: F.floor(entry).cast("long") + offset))


def matrices(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a column, some thousand rows at a time."""
    for start in range(0, len(column), ROWS_AT_ONCE):
        part = column.slice(start, ROWS_AT_ONCE)
        yield part.flatten().to_numpy().reshape(len(part), -1)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Words with the bits of each column of non-negative integers: (column, bit, word), 64 rows to a word."""
    n_bits = max(1, int(values.max()).bit_length())
    packed = np.zeros((n_bits, -(-len(values) // 64) * 8, values.shape[1]), np.uint8)
    for bit in range(n_bits):
        packed[bit, :-(-len(values) // 8)] = np.packbits((values >> bit) & 1 == 1, axis=0)
    return np.ascontiguousarray(packed.transpose(2, 0, 1)).view(np.uint64)


def exact_sums(steps: np.ndarray) -> np.ndarray:
    """Product sums of each two columns, with the columns' sums and the number of rows as last row and column, in Python integers."""
    n, size = steps.shape
    least = steps.min(axis=0)
    planes = bit_planes(steps - least)
    n_bits = planes.shape[1]
    flat = planes.reshape(size * n_bits, -1)
    common = np.stack([np.bitwise_count(flat & plane).sum(axis=1, dtype=np.int64) for plane in flat])
    weights = np.array([1 << bit for bit in range(n_bits)], object)
    shifted = (common.reshape(size, n_bits, size, n_bits).astype(object) @ weights).transpose(0, 2, 1) @ weights
    sums = np.bitwise_count(planes).sum(axis=2, dtype=np.int64).astype(object) @ weights
    least = least.astype(object)
    block = np.empty((size + 1, size + 1), object)
    block[:size, :size] = shifted + np.outer(least, sums) + np.outer(sums, least) + n * np.outer(least, least)
    block[size, :size] = block[:size, size] = sums + n * least
    block[size, size] = n
    return block


def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The exact sums over all rows of a task, in parts (i, j, limb, part) with i <= j."""
    blocks = (exact_sums(steps) for batch in batches for steps in matrices(batch.column(0)))
    if (first := next(blocks, None)) is None:
        return
    found = []
    for (i, j), rest in np.ndenumerate(sum(blocks, first)):
        limb = 0
        while i <= j and rest:
            part = rest if rest == -1 else rest & ((1 << LIMB) - 1)  # a negative number ends in -1
            found.append((i, j, limb, part))
            rest, limb = 0 if rest == -1 else rest >> LIMB, limb + 1
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["i", "j", "limb", "part"])


@dataclass
class Whitening:
    """Exact count and sums of the fitted rows, unit eigenvectors of their covariance (as columns) and its eigenvalues."""

    count: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def apply(self, steps: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Whitened components of each row, and its exact squared distance from the mean, times the squared count."""
        mean = np.array([s // self.count for s in self.sums])
        near = steps - mean
        most = self.count * (int(np.abs(near).max()) + 1)
        exact = np.int64 if most ** 2 * len(mean) < 2 ** 63 else object
        away = near.astype(exact) * self.count - np.array([s % self.count for s in self.sums], exact)
        whitened = (away / self.count).astype(float) @ self.components / np.sqrt(self.variances)
        return whitened, (away ** 2).sum(axis=1).tolist()


def fit(vectors: DataFrame, most: int) -> Whitening | None:
    """The first ``most`` components of ``vectors`` (one column of equally long integer arrays); None without rows.

    Only the sums reach this process, as many as a vector has pairs of entries.
    Components without variance are left out.
    """
    parts = (vectors.mapInArrow(task_sums, "i long, j long, limb long, part long").groupBy("i", "j", "limb")
             .agg(F.sum(F.col("part").cast("decimal(20,0)")).alias("part")).collect())
    if not parts:
        return None
    size = max(p.i for p in parts)
    total = np.zeros((size + 1, size + 1), object)
    for p in parts:
        total[p.i, p.j] += int(p.part) << (LIMB * p.limb)
    count, sums = total[size, size], total[:size, size].tolist()
    centred = np.array([[(count * total[min(i, j), max(i, j)] - sums[i] * sums[j]) / count ** 2 for j in range(size)] for i in range(size)])
    variances, components = np.linalg.eigh(centred)
    order = np.argsort(-variances)[:most]
    order = order[variances[order] > np.trace(centred) * size * np.finfo(float).eps]
    return Whitening(count, sums, components[:, order], variances[order], float(np.trace(centred)))


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, measured on the rows themselves."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for steps in matrices(batch.column(0)):
                values = np.column_stack([whitening.apply(steps)[0], np.ones(len(steps))])
                yield pa.RecordBatch.from_arrays([pa.array((values.T @ values).ravel())], names=["sum"]).append_column(
                    "place", pa.array(np.arange(values.shape[1] ** 2)))

    size = len(whitening.variances)
    rows = vectors.mapInArrow(sums, "sum double, place long").groupBy("place").agg(F.sum("sum").alias("sum")).collect()
    total = np.zeros((size + 1) ** 2)
    total[[r.place for r in rows]] = [r["sum"] for r in rows]
    mean = total.reshape(size + 1, -1) / whitening.count
    return float(np.abs(mean[:size, :size] - np.outer(mean[size, :size], mean[size, :size]) - np.eye(size)).max(initial=0))


def whiten(table: DataFrame, scratch: Scratch, id_column: str = "vec_id", vector_column: str = "embedding", most: int = 16,
           per_unit: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitened components of each vector: the id, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    The fit counts equal rounded vectors once, so copies do not pull the result.
    Vectors that are null, empty, not as long as the longest, or hold null or
    non-finite entries are left out.  ``deviation`` is the squared distance from
    the mean times the squared count ``n``; it is null beyond 38 digits.
    ``explained`` has each component's share of the variance.  A table whose
    vectors are all equal has no components, so its arrays are empty.
    """
    steps = table.select(F.col(id_column).alias("id"), whole_steps(F.col(vector_column), per_unit, offset).alias("steps")).where(
        F.size("steps") > 0)
    longest = steps.agg(F.max(F.size("steps"))).first()[0] or 0
    steps = steps.where(F.size("steps") == longest)
    distinct = scratch.save(steps.select("steps").distinct())
    whitening = fit(distinct, most)
    kind = table.schema[id_column].dataType.simpleString()
    results = f"`{id_column}` {kind}, n long, deviation decimal({MOST_DIGITS},0), whitened array<double>"
    if whitening is None:
        return table.sparkSession.createDataFrame([], f"{results}, explained array<double>, identity_error double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for rows in matrices(batch.column(1)):
                values, squares = whitening.apply(rows)
                exact = [Decimal(s) if s < 10 ** MOST_DIGITS else None for s in squares]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(rows)), pa.array([whitening.count] * len(rows), pa.int64()),
                     pa.array(exact, pa.decimal128(MOST_DIGITS, 0)), pa.array(list(values), pa.list_(pa.float64()))],
                    names=[id_column, "n", "deviation", "whitened"])
                start += len(rows)

    shares = (whitening.variances / whitening.total_variance).tolist() if len(whitening.variances) else []
    return steps.mapInArrow(run, results).select(
        "*", F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"),
        F.lit(identity_error(distinct, whitening)).alias("identity_error"))
