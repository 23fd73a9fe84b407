"""Near-duplicate embeddings: pairs with a cosine of at least a threshold.

Random hyperplanes turn a vector into a string of sign bits; vectors at a small
angle agree on most of them. The bits are cut into several tables, and vectors
that agree on all bits of a table meet in a bucket. The number of tables follows
from the bits so that a pair right at the threshold meets with probability
``RECALL``, and closer pairs more surely.

Buckets hold only the sign bits. Pairs that differ in too many of all bits are
dropped there; the others connect their vectors to candidate clusters. Only the
members of these fetch their vectors, once each, and all pairs inside a cluster are
compared exactly. Equal vectors are merged beforehand, so a vector that fills a
third of the table is compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.llm.components import components
from tableshift.llm.pair_blocks import (
    BLOCK_ROWS,
    compare_groups,
    join_counted,
    join_sized,
    link_summary,
    linked_groups,
    pair_positions,
    with_blocks,
)
from tableshift.llm.vectors import finite_vector
from tableshift.llm.words import mixed
from tableshift.session import shared_dir

MIN_COSINE = 0.9
RECALL = 0.95
# Bits per table grow with the data, so that a bucket keeps about this many vectors.
BUCKET_VECTORS = 64
MAX_BITS = 24
# With so many sign bits, pairs well below the threshold hardly ever pass for candidates.
SIGN_BITS = 384


def table_count(bits: int, min_cosine: float, recall: float) -> int:
    """Tables needed to find a pair at the threshold with the given probability."""
    same = (1 - math.acos(min_cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - same))


def most_differing(bits: int, min_cosine: float) -> int:
    """How many of so many sign bits a pair at the threshold differs in at most:
    four standard deviations above what is expected."""
    share = math.acos(min_cosine) / math.pi
    return math.ceil(share * bits + 4 * math.sqrt(share * (1 - share) * bits))


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of one length, scaled to length 1 without overflow."""
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _signs(column: pa.Array, count: int) -> pa.Array:
    """The sign bits of vectors of any lengths, packed."""
    lengths = column.value_lengths().to_numpy()
    packed = np.empty((len(column), -(-count // 8)), np.uint8)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        planes = np.random.default_rng(int(length)).standard_normal((length, count))
        packed[at] = np.packbits(_unit(column.take(pa.array(at))) @ planes > 0, axis=1)
    return pa.array([row.tobytes() for row in packed], pa.binary())


def embedding_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Links and groups of all rows of ``vectors`` (vec_id, embedding).

    Returns one row per input row: vec_id, n_links (other rows with a cosine of
    ``min_cosine`` or more, in double precision), component_id (the smallest
    vec_id reachable over links) and kept (vec_id is the component's id).
    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, nor do vectors of different lengths with each other.
    Rows that share a vec_id are judged one by one. Other columns are ignored.
    """
    shared_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding",
                          (finite_vector("embedding") & F.exists("embedding", lambda x: x != 0)).alias("usable"))
    # 128 bits tell vectors apart wherever they aren't needed themselves.
    same = ["hash_a", "hash_b"]
    rows = rows.withColumns({"hash_a": F.xxhash64("embedding"), "hash_b": F.xxhash64(F.lit(1), "embedding")})
    usable = rows.where(F.col("usable") & F.col("vec_id").isNotNull())
    bits = min(MAX_BITS, max(4, round(math.log2(max(1, usable.count()) / BUCKET_VECTORS))))
    tables = table_count(bits, min_cosine, recall)
    signs = max(SIGN_BITS, bits * tables)
    most = most_differing(signs, min_cosine)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], _signs(batch.column(4), signs)],
                                             names=["vec_id", *same, "length", "signs"])

    signed = usable.select("vec_id", *same, F.size("embedding").alias("length"), "embedding").mapInArrow(
        sign, "vec_id bigint, hash_a bigint, hash_b bigint, length int, signs binary")
    classes = (signed.groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("size"),
                                         F.first("length").alias("length"), F.first("signs").alias("signs"))
                     .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each vector and table, with a hash of the bucket."""
        for batch in batches:
            packed = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(batch), -1)
            codes = np.unpackbits(packed, axis=1)[:, :bits * tables].reshape(-1, tables, bits) @ (1 << np.arange(bits))
            codes += (np.arange(tables) + batch.column(2).to_numpy()[:, None] * tables) << MAX_BITS
            each = pa.array(np.repeat(np.arange(len(batch)), tables))
            yield pa.RecordBatch.from_arrays([pa.array(mixed(codes.ravel().astype(np.uint64)).view(np.int64)),
                                              *(c.take(each) for c in batch.columns[:2])], names=["bucket", "node", "signs"])

    placed = classes.select("node", "signs", "length").mapInArrow(place, "bucket bigint, node bigint, signs binary")
    large = placed.groupBy("bucket").agg(F.count("*").alias("members")).where(F.col("members") > BLOCK_ROWS).checkpoint()
    sized = join_sized(placed, large, "bucket", "left").withColumn("members", F.coalesce("members", F.lit(1)))

    def read_signs(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(*(column.to_pylist() for column in batch.columns[1:]))

    def compare_signs(members: list) -> pa.RecordBatch | None:
        ids, packed, blocks = zip(*members)
        packed = np.frombuffer(b"".join(packed), np.uint8).reshape(len(ids), -1)
        words = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)

        def close(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            differing = np.zeros((len(x), len(y)), np.int32)
            for word in words.T:
                differing += np.bitwise_count(word[x][:, None] ^ word[y])
            return differing <= most

        a, b = pair_positions(np.array(blocks), close)
        return link_summary(np.array(ids), np.ones(len(ids)), a, b) if len(a) else None

    met = compare_groups(with_blocks(sized, "node", "members"), ["bucket", "block_a", "block_b"],
                         ["node", "signs", "block"], "node", read_signs, compare_signs).checkpoint()
    clusters = components(met.select(F.col("root").alias("a"), F.col("node").alias("b"))).withColumnRenamed("component", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    wanted = clusters.join(sizes, "cluster").join(classes.select("node", "first", "size", *same), "node").checkpoint()
    gathered = join_sized(usable.select("vec_id", "embedding", *same), wanted.withColumnRenamed("first", "vec_id"), ["vec_id", *same])

    def read_vectors(batch: pa.RecordBatch) -> Iterator[tuple]:
        # Neighbouring clusters may hold vectors of different lengths.
        vectors = batch.column(4)
        unit = [_unit(vectors.slice(i, 1))[0] for i in range(len(batch))]
        return zip(*(column.to_pylist() for column in batch.columns[1:4]), unit)

    def compare_vectors(members: list) -> pa.RecordBatch | None:
        ids, sizes, blocks, unit = map(np.array, zip(*members))
        # Repeated rows bring their vector several times.
        ids, own = np.unique(ids, return_index=True)
        sizes, blocks, unit = sizes[own], blocks[own], unit[own]
        a, b = pair_positions(blocks, lambda x, y: unit[x] @ unit[y].T >= min_cosine)
        return link_summary(ids, sizes, a, b) if len(a) else None

    links = compare_groups(with_blocks(gathered, "node", "members"), ["cluster", "block_a", "block_b"],
                           ["node", "size", "block", "embedding"], "node", read_vectors, compare_vectors)
    linked = classes.select("node", "first", "size", *same).join(linked_groups(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node")).checkpoint()
    lowest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    found = linked.join(lowest, "component").select(
        *same, "size", "component_id", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).cast("bigint").alias("n_links"))
    judged = rows.select("vec_id", *[F.when(F.col("usable") & F.col("vec_id").isNotNull(), F.col(c)).alias(c) for c in same])
    component = F.coalesce("component_id", "vec_id")
    return join_counted(judged, found, same, "size", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"))
