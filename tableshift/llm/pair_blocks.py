"""Comparing all pairs inside groups of any size, spread over many tasks.

A large group is cut into blocks of bounded size and every pair of blocks
becomes a group of its own. A task therefore never holds more than two blocks,
and a group that holds a large share of all rows is compared by many tasks.
The pairs themselves are not written: each comparison returns, per member, how
many rows it is linked with and the smallest member it is connected to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.llm.components import components

BLOCK_ROWS = 512
# A side of at most so many rows of a few numbers (about 30 MB) is sent to all tasks.
SENT_ROWS = 500_000
LARGE_GROUPS = 10_000
LINK_SCHEMA = "node bigint, links bigint, root bigint"


def join_sized(left: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a table of a few numbers per row, which is counted first: it is
    broadcast while small and shuffled otherwise."""
    return left.join(F.broadcast(small) if small.count() <= SENT_ROWS else small, on, how)


def join_counted(rows: DataFrame, groups: DataFrame, on: list[str], members: str, how: str = "inner") -> DataFrame:
    """Join each row with its group in ``groups`` (one row per group, with the
    number of its members, which is dropped). ``how`` is inner or left.

    Few groups are broadcast. Otherwise the largest are, so that their rows stay
    where they are, and only the rows of smaller ones are shuffled.
    """
    groups = groups.checkpoint()
    if groups.count() <= SENT_ROWS:
        return rows.join(F.broadcast(groups.drop(members)), on, how)
    # No more than LARGE_GROUPS groups can have so many members.
    least = groups.agg(F.sum(members)).first()[0] / LARGE_GROUPS
    large = groups.where(F.col(members) > least).drop(members)
    rest = rows.join(F.broadcast(large.select(on)), on, "left_anti")
    small = groups.where(F.col(members) <= least).drop(members)
    return rows.join(F.broadcast(large), on).unionByName(rest.join(small, on, how))


def with_blocks(rows: DataFrame, node: str, members: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Repeat each row once per pair of blocks it takes part in.

    ``members`` is the column with the size of the row's group. Adds the row's
    own ``block`` and the compared ``block_a`` and ``block_b``.
    """
    blocks = F.ceil(F.col(members) / block_rows).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    return (rows.withColumn("block", F.pmod(F.xxhash64(node), blocks).cast("int"))
                .withColumn("_other", other)
                .withColumn("block_a", F.least("block", "_other"))
                .withColumn("block_b", F.greatest("block", "_other"))
                .drop("_other"))


def link_summary(ids: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray,
                 counted: np.ndarray | None = None) -> pa.RecordBatch:
    """What linked pairs (positions a and b in ``ids``) say about each member.

    ``sizes`` tells how many rows a member stands for; only ``counted`` pairs
    add to the number of links, all of them connect.
    """
    order = np.argsort(ids, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(ids))
    low, before = rank.copy(), None
    while before is None or (low != before).any():
        before = low.copy()
        np.minimum.at(low, a, before[b])
        np.minimum.at(low, b, before[a])
        low = np.minimum(low, low[order[low]])
    ca, cb = (a, b) if counted is None else (a[counted], b[counted])
    links = np.bincount(ca, sizes[cb], len(ids)) + np.bincount(cb, sizes[ca], len(ids))
    touched = np.union1d(a, b)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[touched]), pa.array(links[touched].astype(np.int64)),
         pa.array(ids[order[low[touched]]])], names=["node", "links", "root"])


def pair_positions(blocks: np.ndarray, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple:
    """Positions of all linked pairs of a group: across its two blocks, or
    inside the only one. ``linked`` maps two lists of positions to a matrix."""
    first = np.flatnonzero(blocks == blocks.min())
    second = np.flatnonzero(blocks != blocks.min())
    if len(second):
        a, b = np.nonzero(linked(first, second))
        return first[a], second[b]
    a, b = np.nonzero(np.triu(linked(first, first), 1))
    return a, b


def compare_groups(rows: DataFrame, keys: list[str], columns: list[str], node: str, read: Callable,
                   compare: Callable[[list], pa.RecordBatch | None]) -> DataFrame:
    """Gather the rows of each group and compare them.

    ``read`` turns an Arrow batch of ``columns`` into one object per row and
    ``compare`` gets the objects of one group. Groups follow each other in
    sorted partitions, so a small group costs no task or batch of its own.
    """
    key = F.xxhash64(*keys)
    held = (rows.select(F.struct(*keys).alias("group"), key.alias("part"), *columns)
                .repartition("part").sortWithinPartitions("part", "group", node)
                .select(F.to_json("group").alias("group"), *columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = ((group, item) for batch in batches
                 for group, item in zip(batch.column(0).to_pylist(), read(batch)))
        for _, members in groupby(items, key=lambda x: x[0]):
            members = [item for _, item in members]
            if len(members) > 1 and (found := compare(members)) is not None:
                yield found

    return held.mapInArrow(run, LINK_SCHEMA)


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, links, component) for all nodes of compared groups."""
    links = links.checkpoint()
    total = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = components(links.select(F.col("root").alias("a"), F.col("node").alias("b")))
    return total.join(found, "node")
