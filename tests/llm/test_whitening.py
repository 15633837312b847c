"""Whitened embeddings against plain integer sums and a direct eigendecomposition."""

import math
import os

import numpy as np
import pytest

from tallyhall.llm import jobs, whitening


def expected(vectors):
    """(n, sums, covariance) over the distinct rounded vectors, with Python integers."""
    steps = sorted({tuple(math.floor(64 * c) + 1_000_000 for c in v) for v in vectors})
    n, size = len(steps), len(steps[0])
    sums = [sum(s[i] for s in steps) for i in range(size)]
    cross = [[sum((n * s[i] - sums[i]) * (n * s[j] - sums[j]) for s in steps) / n ** 3 for j in range(size)] for i in range(size)]
    return n, sums, np.array(cross)


def check(rows, vectors, most=16):
    """``vectors`` maps each id to its embedding."""
    n, sums, covariance = expected(vectors.values())
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1], axes[:, ::-1]
    found = {(r.vec_id, r.component): r for r in rows}
    components = {c for _, c in found}
    assert len(rows) == len(found) == len(vectors) * len(components) and components == set(range(1, len(components) + 1))
    for c in components:
        ratio = []
        for key, vector in vectors.items():
            row = found[key, c]
            away = [n * (math.floor(64 * x) + 1_000_000) - s for x, s in zip(vector, sums)]
            assert row.n == n and row.deviation == sum(a * a for a in away)
            assert row.explained == pytest.approx(values[c - 1] / np.trace(covariance)) and row.identity_error < 1e-4
            ratio.append((row.whitened, np.dot(np.array(away) / n, axes[:, c - 1]) / math.sqrt(values[c - 1])))
        got, want = np.array(ratio).T
        assert np.allclose(got, want, atol=1e-6) or np.allclose(got, -want, atol=1e-6)
    return len(components)


def test_given_embeddings(spark, small_dir):
    table = spark.read.parquet(os.path.join(small_dir, "embeddings.parquet")).collect()
    rows = jobs.whiten_embeddings_job(spark, small_dir).collect()
    assert check(rows, {r.vec_id: r.embedding for r in table}) == 16


@pytest.mark.parametrize("vectors, components", [
    ([[1.0, 2.0, 3.0], [1.0, 2.0, 3.0], [0.5, -2.0, 1e4], [4.0, 0.0, -7.5], [1.001, 2.0, 3.0]], 2),
    ([[1.0, 2.0], [1.0, 2.0]], 0), ([[0.5, 1.0]], 0), ([], 0)], ids=["odd", "equal", "one", "none"])
def test_odd_vectors(spark, scratch, vectors, components):
    left_out = [None, [], [1.0], [1.0] * (len(vectors[0]) - 1) + [None], [math.nan] * len(vectors[0]), [math.inf] * len(vectors[0]),
                [1e30] * len(vectors[0])] if vectors else [None, []]
    rows = [(i, v, "extra") for i, v in enumerate(vectors + left_out)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string").write.parquet(f"{scratch}/embeddings.parquet")
    found = jobs.whiten_embeddings_job(spark, scratch).collect()
    assert (check(found, dict(enumerate(vectors))) if found else 0) == components


def test_sums_from_bit_planes():
    rng = np.random.default_rng(5)
    for n, low, high in [(1, 0, 1), (63, -5, 5), (64, -2 ** 61, 2 ** 61), (1000, 10 ** 6, 10 ** 6 + 90), (129, -7, -7 + 1)]:
        steps = rng.integers(low, high, (n, 5))
        whole = np.column_stack([steps.astype(object), np.full(n, 1, object)])
        assert (whitening.exact_sums(steps) == whole.T @ whole).all()
