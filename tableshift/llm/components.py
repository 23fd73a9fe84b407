"""Connected components of a graph given as a table of links.

Works by large-star and small-star steps: every node is relinked to the
smallest node around it until only stars are left. The links stay in Spark all
along; only their count and a checksum reach the driver, to tell when a step
changed nothing. Each step ends in a checkpoint, which keeps the plan short
and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.session import shared_dir

MAX_STEPS = 100


def _star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = links.union(links.select(F.col("b"), F.col("a")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.where("b > a").join(lowest, "a")
                .select(F.col("low").alias("a"), "b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(lowest, "b").select(F.col("low").alias("a"), F.col("a").alias("b"))
    return moved.union(lowest.select(F.col("low").alias("a"), "b")).where("a < b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b); the
    component is its smallest node. Links to itself or to null are ignored."""
    shared_dir(links.sparkSession)
    links = (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct())
    before = None
    for _ in range(MAX_STEPS):
        links = _small_star(_star(links)).checkpoint()
        now = tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"links did not settle in {MAX_STEPS} steps")
    return (links.select(F.col("b").alias("node"), F.col("a").alias("component"))
                 .union(links.select("a", "a").distinct()))
