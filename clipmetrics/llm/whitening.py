"""Whitened principal components of vectors by Chebyshev-filtered subspace iteration.

The covariance V of the centred vectors is never formed. A block of some more directions than are wanted is improved
step by step: a Chebyshev polynomial of V damps what lies between zero and the block's smallest variance, QR makes the
block orthonormal again, and Rayleigh-Ritz turns it into the best eigenvectors within its span. Each product V Q is one
pass over the vectors, in which tasks add up Xt(XQ) for their own; only these small matrices leave them. It ends when
every wanted eigenvector is certified by its residual.

Vectors are rounded to whole steps first, so that sums and distances are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clipmetrics.session import new_work_dir

STEPS = 64  #: to the unit
GUARD = 16  #: directions in the block beyond those wanted
#: How much more a filter may lift the first direction than the last one wanted, so that rounding can't drown that one.
LIFT = 1e8
DEGREE = 20
#: A wanted eigenvector is certified if V moves it off its own line by less than this share of the greatest variance.
RESIDUAL = 3e-14
#: Variances below this share of the greatest one are rounding errors.
RANK = 1e-12
FARTHEST = 2**44
REDUCERS = 16


@dataclass
class Components:
    """Unit eigenvectors (columns) of the covariance of ``n`` vectors with the sums ``sums``, by falling variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    passes: int
    residual: float

    def whiten(self, steps: np.ndarray) -> np.ndarray:
        return (steps - self.sums / self.n) @ (self.directions / np.sqrt(self.variances))


def _blocks(vectors: DataFrame, vector: str, key: str) -> DataFrame:
    """The usable vectors in whole steps, as a written table of blocks."""
    spark, own = vectors.sparkSession, F.col(vector).cast("array<double>")
    usable = F.forall(own, lambda x: x.isNotNull() & (F.abs(x) < math.inf))  # NaN is greater than infinity
    rows = vectors.filter(usable & (F.size(own) > 0)).select(F.col(key).alias("key"), own.alias("vector"))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.filter(F.size("vector") == (common["size"] if common else 0))
    schema = T.StructType().add("keys", T.ArrayType(vectors.schema[key].dataType)).add("steps", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                steps = np.floor(STEPS * b["vector"].flatten().to_numpy()).clip(-FARTHEST, FARTHEST).astype("<i8")
                keys = pa.ListArray.from_arrays(pa.array([0, len(b)], pa.int32()), b["key"])
                yield pa.record_batch([keys, pa.array([steps.tobytes()], pa.binary())], names=schema.names)

    path = new_work_dir(spark, "vectors")
    rows.mapInArrow(run, schema).write.parquet(path)
    return spark.read.parquet(path)


def _summed(blocks: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part`` (an array of float or whole numbers) over all blocks of vectors, each given as one flat array."""

    def add(column: str, turn: Callable[[np.ndarray], np.ndarray], kind: str) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for b in batches:
                for x in b[column]:
                    own = turn(np.frombuffer(x.as_buffer(), kind))
                    total = own if total is None else total + own
            if total is not None:
                yield pa.record_batch([pa.array([total.tobytes()], pa.binary()), pa.array([total.dtype.str])], names=["part", "kind"])

        return run

    parts = blocks.select("steps").mapInArrow(add("steps", part, "<i8"), "part binary, kind string")
    kind = part(np.zeros(0, "<i8")).dtype.str
    rows = parts.repartition(REDUCERS).mapInArrow(add("part", np.asarray, kind), "part binary, kind string").collect()
    return np.sum([np.frombuffer(r["part"], kind) for r in rows], axis=0) if rows else None


def _filter(times: Callable[[np.ndarray], np.ndarray], q: np.ndarray, values: np.ndarray, wanted: int) -> np.ndarray:
    """``q`` under a Chebyshev polynomial of V that is at most 1 on what the block doesn't hold, scaled at the last direction wanted."""
    half = values[-1] / 2
    first, last = (math.acosh(max(1.0, v / half - 1)) for v in (values[0], values[wanted - 1]))
    degree = int(min(DEGREE, max(2, math.log(LIFT) / max(first - last, 1e-9))))
    before, now = q, times(q) / half - q
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) / half - now) - before
    return now / math.cosh(degree * last)


def fit(blocks: DataFrame, count: int) -> Components | None:
    """Up to ``count`` components of the vectors in ``blocks``; None if there are no vectors or all are equal."""
    first = blocks.selectExpr("length(steps) div 8 div size(keys) as size").first()
    if first is None:
        return None
    size = int(first["size"])
    whole = _summed(blocks, lambda x: np.concatenate([[len(x) // size], x.reshape(-1, size).sum(0)]))
    n, sums = int(whole[0]), whole[1:]
    mean, passes = sums / n, 0

    def times(q: np.ndarray) -> np.ndarray:
        nonlocal passes
        passes += 1

        def part(x: np.ndarray) -> np.ndarray:
            centred = x.reshape(-1, size) - mean
            return (centred.T @ (centred @ q)).ravel()

        return _summed(blocks, part).reshape(q.shape) / n

    total = float(_summed(blocks, lambda x: np.square(x.reshape(-1, size) - mean).sum(0)).sum()) / n
    if not total > 0:
        return None
    width = min(size, count + GUARD)
    q, _ = np.linalg.qr(np.random.default_rng(0).standard_normal((size, width)))
    residual = math.inf
    while True:
        vq = times(q)
        inner = q.T @ vq
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        wanted = int(np.count_nonzero(values[:count] > RANK * values[0]))
        last, residual = residual, float(np.linalg.norm(vq - q * values, axis=0)[:wanted].max() / values[0])
        if residual < RESIDUAL or width == size or (residual < 100 * RESIDUAL and residual > last / 2):
            return Components(n, sums, q[:, :wanted], values[:wanted], total, passes, residual)
        q, _ = np.linalg.qr(_filter(times, q, np.maximum(values, RANK * values[0]), wanted))


def whiten(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", count: int = 32) -> DataFrame:
    """The first ``count`` whitened components of each vector: the ``key`` column, and a struct ``white``.

    ``white`` holds n (vectors fitted), deviation (n * n times the squared distance from the mean, in steps; null if it
    doesn't fit a long), whitened and explained (arrays, one entry for each component) and identity_error, the largest
    difference between the covariance of all whitened vectors and the identity.

    Vectors that are null or empty, or hold a null or an entry that isn't finite, are left out, and so are those of
    another length than most (of equally common lengths, the greater counts). Repeated rows count each. There are fewer
    components if the vectors span fewer directions. Vectors that are all equal, or none, give no rows.
    """
    blocks = _blocks(vectors, vector, key)
    inner = "n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    schema = T.StructType([vectors.schema[key]]).add("white", T.StructType.fromDDL(inner))
    model = fit(blocks, count)
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, sums, size, wanted = model.n, model.sums, len(model.sums), len(model.variances)

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x.reshape(-1, size))
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    found = _summed(blocks, moments) / n
    spread = found[wanted:].reshape(wanted, wanted) - np.outer(found[:wanted], found[:wanted])
    error = float(np.abs(spread - np.eye(wanted)).max())
    explained = model.variances / model.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for keys, steps in zip(b["keys"], b["steps"]):
                x = np.frombuffer(steps.as_buffer(), "<i8").reshape(-1, size)
                far = n * x - sums  # wraps around, which leaves every result that fits a long exact
                fits = np.square(n * x.astype(float) - sums).sum(1) < 2.0**63
                ends = pa.array(np.arange(len(x) + 1, dtype=np.int32) * wanted)
                columns = {
                    "n": pa.array(np.full(len(x), n)), "deviation": pa.array((far * far).sum(1), mask=~fits),
                    "whitened": pa.ListArray.from_arrays(ends, pa.array(model.whiten(x).ravel())),
                    "explained": pa.ListArray.from_arrays(ends, pa.array(np.tile(explained, len(x)))),
                    "identity_error": pa.array(np.full(len(x), error)),
                }
                white = pa.StructArray.from_arrays(list(columns.values()), list(columns))
                yield pa.record_batch([keys.values, white], names=schema.names)

    return blocks.mapInArrow(run, schema)
