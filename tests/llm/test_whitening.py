"""Whitened components against a direct eigensolver on small made-up vectors."""

import math

import numpy as np
import pytest

from clipmetrics.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, white int"


def frame(spark, vectors):
    return spark.createDataFrame([(k, v, 1) for k, v in enumerate(vectors)], SCHEMA).repartition(3)


@pytest.mark.parametrize("size,count", [(30, 6), (5, 8)])
def test_components_equal_a_direct_solver(spark, size, count):
    draw = np.random.default_rng(size)
    good = (draw.standard_normal((300, size)) * np.linspace(1, 3, size) + 5).astype(np.float32)
    good[200:260] = good[7]
    odd = [None, [], [None] * size, [math.nan] * size, [math.inf] + [0.0] * (size - 1), [1.0, 2.0]]
    got = whitening.whiten(frame(spark, odd + good.tolist()), count=count).collect()
    x = np.floor(64 * good.astype(float)).astype(int)
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
    want = centred @ directions / np.sqrt(values)
    have = np.array([r.white.whitened for r in sorted(got, key=lambda r: r.vec_id)])
    assert sorted(r.vec_id for r in got) == list(range(len(odd), len(odd) + len(good)))
    assert np.allclose(have * np.sign((have * want).sum(0)), want, atol=1e-9)
    far = np.square(len(x) * x - x.sum(0)).sum(1)
    assert {r.vec_id: r.white.deviation for r in got} == {k + len(odd): int(f) for k, f in enumerate(far)}
    assert all(r.white.n == len(x) and r.white.identity_error < 1e-9 for r in got)
    assert np.allclose(got[0].white.explained, values / np.trace(centred.T @ centred / len(x)), rtol=1e-9)


def test_few_directions_and_none(spark):
    line = [[float(k), 2.0 * k, 0.0] for k in range(9)]
    assert {len(r.white.whitened) for r in whitening.whiten(frame(spark, line)).collect()} == {1}
    for vectors in ([], [None], [[1.0, 2.0]] * 4):
        assert whitening.whiten(frame(spark, vectors)).count() == 0
