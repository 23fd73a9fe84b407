"""Whitening of embeddings: their strongest components, scaled to equal spread.

The covariance matrix is never built. Its leading eigenvectors are found by
subspace iteration: a block of directions is multiplied by the centred vectors
and back (one pass over the data, which returns only the small product), a
Chebyshev polynomial of such passes damps the part of the spectrum that isn't
wanted, and after each filter the block is made orthogonal and turned to the
best directions inside it (QR and Rayleigh-Ritz). This goes on until the
directions are certified: what a pass makes of each differs from a multiple of
it by no more than rounding.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.llm.vectors import finite_vector
from tableshift.session import shared_dir

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
# Largest remainder of a certified direction, as a share of the largest eigenvalue.
CERTIFIED = 1e-12
MAX_FILTERS = 60
# A filter stops before the strongest direction outgrows the others by so much.
MOST_GROWTH = 1e10
BLOCK_BYTES = 1 << 24

# Components count up to this size, so that sums of them fit 64 bits.
_MOST = 1 << 40


def _totals(blocks: DataFrame, width: int, size: int, what: Callable[[np.ndarray], np.ndarray], kind: type) -> list:
    """The sum of ``what`` over all blocks of vectors: ``size`` numbers."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            for block in batch.column(0):
                total += what(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["at", "total"])

    name, exact = ("bigint", "decimal(38,0)") if kind is np.int64 else ("double", "double")
    rows = blocks.mapInArrow(add, f"at bigint, total {name}").groupBy("at").agg(F.sum(F.col("total").cast(exact)))
    found = dict(rows.collect())
    return [found.get(i, 0) for i in range(size)]


def leading_directions(multiply: Callable[[np.ndarray], np.ndarray], width: int,
                       components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix without negative ones, their
    unit eigenvectors as columns, and the matrix times these.

    ``multiply`` gives the matrix times a block of columns.
    """
    block = min(width, 2 * components)
    filtered, low, last = np.random.default_rng(0).standard_normal((width, block)), math.inf, math.inf
    for _ in range(MAX_FILTERS):
        basis, _ = np.linalg.qr(filtered)
        product = multiply(basis)
        inside = basis.T @ product
        values, turn = np.linalg.eigh((inside + inside.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        rest = np.linalg.norm(product - basis * values, axis=0)
        worst, top = rest[:components].max(), max(values[0], 0)
        # Certified directions are improved for as long as that is possible.
        if worst <= CERTIFIED * top and (worst > last / 2 or worst <= 1e-15 * top):
            return values[:components], basis[:, :components], product[:, :components]
        last = worst
        # What isn't wanted lies between about the smallest eigenvalue and the weakest direction of the block.
        low = max(0, min(low, values[-1] - rest[-1]))
        centre, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-8 * top)
        degree = max(1, int(math.log(MOST_GROWTH) / math.acosh(max((top - centre) / half, 1.1))))
        before, filtered = basis, (product - centre * basis) / half
        for _ in range(degree - 1):
            before, filtered = filtered, 2 * (multiply(filtered) - centre * filtered) / half - before
    raise RuntimeError(f"no certified directions after {MAX_FILTERS} filters")


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """The whitened components of all usable rows of ``vectors`` (vec_id, embedding).

    Entries are first scaled by 64 and rounded down. The fit uses each distinct
    vector once. Returns a row for each input row and component, numbered from 1
    by falling variance: vec_id, component, n (distinct vectors), deviation (the
    squared distance of n times the vector from the sum of all, exact; null
    beyond 64 bits), whitened (the centred vector along the component, over the
    component's standard deviation), explained (the component's share of the
    variance) and identity_error (how far the covariance of the whitened fit
    vectors is from the identity, at most).

    Vectors that are null or hold a null or non-finite entry are left out, and so
    are empty ones. Shorter vectors count as if zeros followed. Directions
    without variance are no components, so equal vectors alone give no rows.
    Repeated rows give repeated results. Other columns are ignored.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    finite = vectors.where(finite_vector("embedding")).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    width = finite.agg(F.max(F.size("embedding"))).first()[0] or 0
    whole = F.transform(F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding"))), lambda c: (
        F.floor(F.greatest(F.least(c * SCALE, F.lit(float(_MOST))), F.lit(-float(_MOST)))) + SHIFT).cast("bigint"))
    rows = finite.where(F.size("embedding") > 0).select("vec_id", whole.alias("x"))
    empty = spark.createDataFrame([], "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                      "explained double, identity_error double")
    if not width:
        return empty

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column(0).flatten().to_numpy()
            size = max(1, BLOCK_BYTES // (8 * width)) * width
            cut = [flat[i:i + size] for i in range(0, len(flat), size)]
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes() for c in cut], pa.binary()),
                                              pa.array([len(c) // width for c in cut], pa.int64())], names=["block", "n"])

    blocks = rows.select("x").distinct().mapInArrow(pack, "block binary, n bigint").checkpoint()
    n = blocks.agg(F.sum("n")).first()[0] or 0
    # Small tables take few tasks, as there are many passes.
    blocks = blocks.select("block").coalesce(max(1, n * width * 8 // BLOCK_BYTES))
    if not n:
        return empty
    sums = [int(s) for s in _totals(blocks, width, width, lambda x: x.sum(axis=0), np.int64)]
    mean = np.array([s // n for s in sums])
    beyond = np.array([s % n for s in sums])
    fraction = beyond / n

    def multiply(columns: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``columns``."""
        def part(x: np.ndarray) -> np.ndarray:
            centred = (x - mean) - fraction
            return (centred.T @ (centred @ columns)).ravel()
        return np.array(_totals(blocks, width, columns.size, part, np.float64)).reshape(columns.shape) / n

    spread = _totals(blocks, width, 1, lambda x: np.square((x - mean) - fraction).sum(keepdims=True).ravel(), np.float64)[0] / n
    if not spread:
        return empty
    values, basis, product = leading_directions(multiply, width, components)
    found = values > 1e-12 * values[0]
    values, basis, product = values[found], basis[:, found], product[:, found]
    scaled = basis / np.sqrt(values)
    identity_error = float(np.abs(scaled.T @ (product / np.sqrt(values)) - np.eye(len(values))).max())

    def deviations(x: np.ndarray) -> pa.Array:
        apart = x - mean
        rough = np.square(apart * float(n)).sum(axis=1)
        # Rows near the limit may use the 64th bit; far beyond it, the exact number doesn't matter.
        exact = np.square(apart * n - beyond).sum(axis=1)
        return pa.array(exact, mask=(exact < 0) | (rough > 1.5 * 2.0 ** 63))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(values)
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, width)
            each = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 deviations(x).take(each), pa.array((((x - mean) - fraction) @ scaled).ravel()),
                 pa.array(np.tile(values / spread, len(x)))],
                names=["vec_id", "component", "deviation", "whitened", "explained"])

    out = rows.mapInArrow(project, "vec_id bigint, component int, deviation bigint, whitened double, explained double")
    return out.select("vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained",
                      F.lit(identity_error).alias("identity_error"))
