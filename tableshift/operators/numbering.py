"""Gap-free sequence numbers over a whole table, without a global window.

A window with no partition key sorts every row in one task. Instead, rows are
range-partitioned and sorted, and a number is the count of rows in the ranges
before plus the row's place in its own. Ranges are cut by the ordering key,
then by a hash of the row and its place in the input, so a key that holds a
large share of the table is spread over several ranges.

The sorted rows are checkpointed: the numbers need ranges that stay as they
are, whatever executors are lost later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableshift.session import shared_dir

# monotonically_increasing_id() holds the partition above these bits.
_PLACE_BITS = 33


def sequence_number(df: DataFrame, name: str, order_by: str) -> DataFrame:
    """Add ``name`` numbering all rows 1..N in ascending ``order_by``.

    NULL keys sort first. Every row keeps its own values; rows that share a key
    are ordered by a hash of their content, so the numbers do not depend on how
    the input is split.
    """
    shared_dir(df.sparkSession)
    order = [F.col(order_by).asc_nulls_first(), F.col("_content"), F.col("_place")]
    placed = df.withColumn("_content", F.xxhash64(
        *df.columns, *[F.col(c).isNull() for c in df.columns])).withColumn("_place", F.monotonically_increasing_id())
    ranged = (placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_content", "_place")
                    .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_at", _PLACE_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    starts = (ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
                    .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    place = F.col("_at").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
    return (ranged.withColumn("_part", part).join(F.broadcast(starts), "_part")
                  .select(*df.columns, (F.col("_start") + place + 1).cast("bigint").alias(name)))
