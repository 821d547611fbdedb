"""Whitened coordinates against exact fractions and numpy."""

import random
from fractions import Fraction

import numpy as np
import pytest

from retailscope.llm.whitening import centred_exactly, cross_products, whiten

SCHEMA = "vec_id long, embedding array<float>, n int, point string"


def rows(n: int, width: int) -> list:
    pick = random.Random(n)
    made = [(i, [pick.gauss(0, 0.2) + (j == 0) * pick.gauss(0, 1) for j in range(width)], 1, None) for i in range(n)]
    return made + [made[0], made[0]]


def test_cross_products_are_exact():
    values = np.random.default_rng(1).integers(-(2**40), 2**40, (131, 5))
    values[:, 3] = 7
    found = cross_products(values)
    for i in range(5):
        for j in range(i, 5):
            assert found[i, j] == sum(a * b for a, b in zip(values[:, i].tolist(), values[:, j].tolist()))


def test_large_tables_stay_exact():
    values = np.array([[100_000, 100_128], [99_000, 100_001]])
    n, sums = 10**12, [10**17, 10**17 + 5]
    assert centred_exactly(values, n, sums).tolist() == [[n * v - s for v, s in zip(row, sums)] for row in values.tolist()]


def test_whitened_rows(spark):
    odd = [(900, None, 1, None), (901, [None] * 6, 1, None), (902, [float("nan")] * 6, 1, None), (903, [float("inf")] + [0.0] * 5, 1, None)]
    usable = rows(300, 6)
    got = whiten(spark.createDataFrame(usable + odd, SCHEMA).repartition(4), components=4).collect()
    x = np.floor(1024 * np.array([r[1] for r in usable], np.float32).astype(float)).astype(int) + 100_000
    n = len(x)
    sums = [int(s) for s in x.sum(axis=0)]
    spread = np.array([[float(Fraction(n * int((x[:, i] * x[:, j]).sum()) - sums[i] * sums[j], n * n)) for j in range(6)] for i in range(6)])
    variance, directions = np.linalg.eigh(spread)
    assert len(got) == 4 * n and {r.n for r in got} == {n}
    by_component = {c: sorted((r.vec_id, r.deviation, r.whitened) for r in got if r.component == c) for c in range(1, 5)}
    order = sorted(range(n), key=lambda i: usable[i][0])
    for c, found in by_component.items():
        expected = (x - np.array(sums) / n) @ directions[:, -c] / np.sqrt(variance[-c])
        sign = np.sign(expected[order[0]] * found[0][2])
        assert np.allclose([f[2] for f in found], sign * expected[order], atol=1e-9)
        assert [int(f[1]) for f in found] == [sum((n * int(v) - s) ** 2 for v, s in zip(x[i], sums)) for i in order]
    assert all(abs(r.explained - variance[-r.component] / variance.sum()) < 1e-9 and r.identity_error < 1e-9 for r in got)


def test_tables_without_variance(spark):
    empty = spark.createDataFrame([], SCHEMA)
    same = spark.createDataFrame([(i, [0.5, 0.25], 1, None) for i in range(3)], SCHEMA)
    flat = spark.createDataFrame([(i, [0.5, i / 8], 1, None) for i in range(3)], SCHEMA)
    assert whiten(empty).count() == whiten(same).count() == 0
    assert {r.component for r in whiten(flat).collect()} == {1}
    for parts in (1, 2):
        with pytest.raises(Exception, match="one length"):
            whiten(spark.createDataFrame([(1, [0.5], 1, None), (2, [0.5, 1.0], 1, None)], SCHEMA).repartition(parts, "vec_id")).collect()
