"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, as often as they may be
repeated. A document's virtual finish time is the number of tokens its source
has served up to its end, divided by the source's target. Served in the order
of these times, all sources approach their targets together, and the mix ends
where the total budget is used up.

Running totals over whole sources and over the whole queue are taken in two
steps, totals of many slices first and then inside each slice, so that neither
a source nor the queue has to be sorted by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableshift.session import shared_dir

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_COPIES = 2
# Slices of each source's order, and of the time in which it meets its target.
SLICE_BITS = 12

_TOKEN = r"[^\x20\x09-\x0D]+"


def token_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_TOKEN)), F.lit(0)).cast("bigint")


def _before(order: Window) -> Window:
    return order.rowsBetween(Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: Sequence[float], budget_share: float, max_copies: int) -> DataFrame:
    """Add the target of every source to its size (one row per source).

    Weights repeat over the sources in code-point order, null last. A target
    ends at ``max_copies`` times the source's size; what is cut off goes to the
    others by weight. The sources full at a common level of tokens per weight
    are those with the least room per weight, so one ordered pass finds it.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int")))
    room = F.col("source_size") * float(max_copies)
    by_room = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(everything) * budget_share
    level = ((budget - F.coalesce(F.sum(room).over(_before(by_room)), F.lit(0.0)))
             / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)))
    return (ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
                  .select("source", "source_size", F.least(room, F.col("weight") * F.col("level")).alias("target")))


def mix_schedule(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                 max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, source, text).

    Returns one row per input row: doc_id, size (tokens), source, source_size,
    target (of its source), taken (tokens, repeats counted) and finish_times
    (one for each copy taken). Documents are taken whole; each source's total
    differs from its target by about one document. The shuffle follows from the
    doc_id and ``seed``, so reruns agree. Null texts have no tokens and, like
    all documents without tokens, are not taken; null sources form one source.
    """
    shared_dir(docs.sparkSession)
    shuffled = F.xxhash64(F.lit(seed), "doc_id")
    sized = (docs.select("doc_id", F.col("source").cast("string").alias("source"), token_count(F.col("text")).alias("size"))
                 .withColumn("place", shuffled)
                 .withColumn("slice", F.shiftrightunsigned("place", 64 - SLICE_BITS))
                 .withColumn("row", F.monotonically_increasing_id()).checkpoint())

    # Null sources must meet in joins, so sources are keyed by a string that only null lacks.
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))

    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("tokens"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, budget_share, max_copies)
    served = F.coalesce(F.sum("tokens").over(_before(Window.partitionBy("source").orderBy("slice"))), F.lit(0))
    starts = (keyed(slices).withColumn("served", served).drop("source", "tokens")
              .join(keyed(targets).drop("source"), "key"))
    inside = F.sum("size").over(Window.partitionBy("key", "slice").orderBy("place", "doc_id", "row"))
    queued = keyed(sized).join(starts, ["key", "slice"]).withColumn("served", F.col("served") + inside)
    copies = (queued.where("size > 0 and target > 0")
                    .withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_copies - 1))))
                    .select("row", "size", "key", "copy", ((F.col("copy") * F.col("source_size") + F.col("served"))
                                                           / F.col("target")).alias("finish"))
                    .withColumn("part", F.floor(F.col("finish") * (1 << SLICE_BITS))))
    # Times grow with the reciprocal of the target; later than twice the target time is never reached.
    copies = copies.where("finish <= 2")
    parts = copies.groupBy("part").agg(F.sum("size").alias("tokens")).withColumn(
        "used", F.coalesce(F.sum("tokens").over(_before(Window.orderBy("part"))), F.lit(0))).drop("tokens")
    budget = targets.agg(F.sum("target").alias("budget"))
    timed = copies.join(F.broadcast(parts), "part").join(F.broadcast(budget))
    used = F.col("used") + F.sum("size").over(Window.partitionBy("part").orderBy("finish", "key", "row", "copy"))
    taken = (timed.withColumn("used", used).where("used <= budget + 1e-6 * budget")
                  .groupBy("row").agg(F.sum("size").alias("taken"), F.sort_array(F.collect_list("finish")).alias("times")))
    return queued.join(taken, "row", "left").select(
        "doc_id", "size", "source", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"),
        F.coalesce("times", F.array().cast("array<double>")).alias("finish_times"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix in the order of their finish times, each with
    all its columns, as many times as it is taken. Rows that share a doc_id all
    follow the one with the earliest times."""
    times = mix_schedule(docs, **options).where("taken > 0").select(
        F.col("doc_id").alias("mixed_doc"), "finish_times").groupBy("mixed_doc").agg(F.min("finish_times").alias("finish_times"))
    joined = docs.join(times, docs["doc_id"] == times["mixed_doc"])
    finish = F.explode(times["finish_times"]).alias("finish_time")
    ordered = joined.select(*[docs[c] for c in docs.columns if c != "finish_time"], finish)
    return ordered.orderBy("finish_time", "doc_id")
