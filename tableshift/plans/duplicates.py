"""Repeated reports: tickets about the same problem at the same spot.

Two migrated tickets are linked when they share category and exact
coordinates (0/0 counts as unknown) and were created at most ``gap`` apart;
groups are the connected components of these links.

Within one spot the links only depend on time, so the components are the
runs of tickets whose consecutive creation times differ by at most ``gap``
(a sessionisation). It is computed without ever sorting a whole spot in one
task, so a spot holding a large share of all tickets costs no more:

1. Tickets are cut into day buckets per spot. Consecutive tickets inside one
   day are at most a day apart, so each (spot, day) is already linked
   together; it is summarised by an aggregate (first and last time, smallest
   id, count) with a map-side partial step.
2. The day summaries of a spot are sessionised in time order. A spot has at
   most one summary per day of the covered period, so this window is bounded
   by the time span, not by the number of tickets.
3. Each ticket takes its group's smallest id and size through a join on
   (spot, day) against the summaries, which are unique per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableshift.operators import keyed_join
from tableshift.plans.tickets import MIGRATED_TICKETS_SQL, migrate_tickets

DAY_MICROS = 86_400_000_000
DEFAULT_GAP_HOURS = 48


def _wall_micros(column: str) -> F.Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock, with no time
    zone applied, so a daylight-saving change never shifts a gap."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', "
                  f"CAST(`{column}` AS TIMESTAMP_NTZ))")


def _spot_key() -> F.Column:
    # Adding 0.0 folds -0.0 into 0.0, so the text form matches numeric equality.
    return F.concat_ws("|", F.col("category_id").cast("string"),
                       (F.col("latitude") + F.lit(0.0)).cast("string"),
                       (F.col("longitude") + F.lit(0.0)).cast("string"))


def duplicate_groups(migrated: DataFrame, gap_hours: int = DEFAULT_GAP_HOURS) -> DataFrame:
    """``id``, ``group_id`` (smallest id of the group) and ``group_size`` of
    every migrated ticket that belongs to a group of two or more."""
    if gap_hours < 24:
        raise ValueError("day buckets need a gap of at least 24 hours")
    gap = gap_hours * 3_600_000_000
    located = (migrated
               .where(F.col("category_id").isNotNull() & F.col("latitude").isNotNull()
                      & F.col("longitude").isNotNull() & F.col("created_at").isNotNull())
               .where(~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
               .select("id", _spot_key().alias("spot"),
                       _wall_micros("created_at").alias("t")))
    located = located.withColumn("day", F.floor(F.col("t") / DAY_MICROS))
    located = located.withColumn("cell", F.concat_ws("#", "spot", F.col("day").cast("string")))

    days = located.groupBy("spot", "day", "cell").agg(
        F.min("t").alias("first_t"), F.max("t").alias("last_t"),
        F.min("id").alias("min_id"), F.count(F.lit(1)).alias("n"))
    in_time = Window.partitionBy("spot").orderBy("day")
    sessions = (days
                .withColumn("starts", F.when(
                    F.lag("last_t").over(in_time).isNull()
                    | (F.col("first_t") - F.lag("last_t").over(in_time) > F.lit(gap)), 1).otherwise(0))
                .withColumn("session", F.sum("starts").over(
                    in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    per_session = Window.partitionBy("spot", "session")
    cells = (sessions
             .withColumn("group_id", F.min("min_id").over(per_session))
             .withColumn("group_size", F.sum("n").over(per_session))
             .where(F.col("group_size") >= 2)
             .select("cell", "group_id", F.col("group_size").cast("bigint").alias("group_size")))
    joined = keyed_join(located.select("id", "cell"), cells, "cell", "cell", "inner")
    return joined.select("id", "group_id", "group_size")


def duplicate_report_groups(tickets: DataFrame, gap_hours: int = DEFAULT_GAP_HOURS) -> DataFrame:
    """Groups of repeated reports among the tickets that the migration keeps."""
    return duplicate_groups(migrate_tickets(tickets), gap_hours)


DUPLICATE_GROUPS_SQL = f"""
WITH t AS ({MIGRATED_TICKETS_SQL}),
located AS (
  SELECT * FROM t
  WHERE category_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND created_at IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)),
marked AS (
  SELECT id, category_id, latitude, longitude, created_at,
         CASE WHEN lag(created_at) OVER w IS NULL
                OR epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > 172800000000
              THEN 1 ELSE 0 END AS starts
  FROM located
  WINDOW w AS (PARTITION BY category_id, latitude, longitude ORDER BY created_at, id)),
sessions AS (
  SELECT *, sum(starts) OVER (PARTITION BY category_id, latitude, longitude
                              ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS session
  FROM marked),
grouped AS (
  SELECT id, min(id) OVER g AS group_id, count(*) OVER g AS group_size
  FROM sessions
  WINDOW g AS (PARTITION BY category_id, latitude, longitude, session))
SELECT id, group_id, group_size FROM grouped WHERE group_size >= 2
"""
