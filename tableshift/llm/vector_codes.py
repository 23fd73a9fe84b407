"""Vector compression: eight short indexes instead of all components.

Vectors are cut into parts, and each part is replaced by the nearest entry of a
codebook learned for its position by Lloyd's rounds. All arithmetic is on
integers and exact: components are scaled and rounded down, and the products
behind the distances are taken by ``exact_product``. So results don't depend on
how rows are dealt to tasks, and a repeated task changes nothing.

Each round reads the vectors where they are; a task returns only sums and counts
by codebook entry, whose number is fixed, and Spark adds them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.llm.pair_blocks import join_sized
from tableshift.llm.vectors import finite_vector, padded_matrix
from tableshift.session import shared_dir

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6


def _limbs(x: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """Matrices of numbers below 2**bits in size; x is the sum of them, each
    shifted by ``bits`` more than the one before."""
    while x.size and (x.max() >= 1 << bits or x.min() < -(1 << bits)):
        yield (x & ((1 << bits) - 1)).astype(np.float64)
        x = x >> bits
    yield x.astype(np.float64)


def exact_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for integer matrices at the speed of floating point.

    Both are split into limbs so short that no sum of their products reaches
    2**53, up to which floats hold every integer. The result must fit 64 bits.
    """
    bits = (53 - a.shape[1].bit_length()) // 2
    right = list(_limbs(b, bits))
    total = np.zeros((a.shape[0], b.shape[1]), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(right):
            total += (x @ y).astype(np.int64) << (bits * (i + j))
    return total


def nearest_entries(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` the nearest entry (the first of equals) and its
    squared distance."""
    partial = (entries * entries).sum(axis=1) - 2 * exact_product(x, entries.T)
    nearest = partial.argmin(axis=1)
    return nearest, (x * x).sum(axis=1) + partial[np.arange(len(x)), nearest]


def _integers(column: pa.Array, width: int) -> np.ndarray:
    """Scaled components, rounded down, in rows of ``width``."""
    most = 1 << ((62 - width.bit_length()) // 2 - 1)
    return np.clip(np.floor(SCALE * padded_matrix(column, width)), -most, most).astype(np.int64)


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry the mean of its parts, rounded down."""
    parts, entries, length = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, length + 1), np.int64)
        for batch in batches:
            x = _integers(batch.column(0), parts * length)
            for p in range(parts):
                part = x[:, p * length:(p + 1) * length]
                chosen = np.arange(entries)[:, None] == nearest_entries(part, books[p])[0]
                total[p, :, :length] += exact_product(chosen.astype(np.int64), part)
                total[p, :, length] += chosen.sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "total"])

    added = vectors.select("embedding").mapInArrow(sums, "at bigint, total bigint").groupBy("at").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    total = np.zeros(parts * entries * (length + 1), object)
    for at, value in added.collect():
        total[at] = int(value)
    total = total.reshape(parts, entries, length + 1)
    used = total[:, :, length:] > 0
    return np.where(used, total[:, :, :length] // np.where(used, total[:, :, length:], 1), books).astype(np.int64)


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """The codes of all usable rows of ``vectors`` (vec_id, embedding, label).

    Returns vec_id, code (two hexadecimal digits for each part), error (squared
    distance to the chosen entries, in units of 1/4096), label_error (the errors
    of all rows with the same label, nulls together; null beyond 64 bits) and
    codebooks_sha256 (of all entries' components, joined by commas).

    Vectors that are null or hold a null or non-finite component are left out.
    Shorter vectors count as if zeros followed, also where the parts don't
    divide the longest. Components beyond a limit (16,384 for 64 of them) count
    as the limit, so that distances fit 64 bits. Codebooks start from the
    vectors with the smallest vec_id (nulls last, then by components), and have
    fewer entries if there are fewer vectors. Repeated rows count as often as
    they stand there. Other columns are ignored.
    """
    shared_dir(vectors.sparkSession)
    usable = vectors.where(finite_vector("embedding")).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.to_json(F.struct("label")).alias("label"))
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    length = max(1, -(-longest // parts))
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").collect()
    start = _integers(pa.array([row[0] for row in first], pa.list_(pa.float64())), parts * length)
    books = start.reshape(len(first), parts, length).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        books = _moved(usable, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _integers(batch.column(1), parts * length)
            found = [nearest_entries(x[:, p * length:(p + 1) * length], books[p]) for p in range(parts if len(x) else 0)]
            codes = np.array([nearest for nearest, _ in found], np.uint8).T.tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([codes[i:i + 2 * parts] for i in range(0, len(codes), 2 * parts)], pa.string()),
                 pa.array(sum((far for _, far in found), np.zeros(len(x), np.int64))), batch.column(2)],
                names=["vec_id", "code", "error", "label"])

    coded = usable.mapInArrow(encode, "vec_id bigint, code string, error bigint, label string").checkpoint()
    by_label = coded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return join_sized(coded, by_label, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
