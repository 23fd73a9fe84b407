"""Jobs over the log of ticket changes.

Each row of the log is a ticket's whole new row: ``ticket_id`` names the ticket,
``changed_at`` and then ``id`` order its versions. Rows may repeat and arrive in
any order. The jobs here bring a loaded target up to date with the log, compare
a target with it, and report what happened to the tickets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableshift.functions.expressions import recode
from tableshift.operators import keyed_join
from tableshift.plans import constants as C
from tableshift.plans.constants import CLOSED_STATUS
from tableshift.plans.tickets import (
    CATEGORY_ID_SQL,
    MIGRATED_TICKET_COMMENTS_SQL,
    MIGRATED_TICKET_IMAGES_SQL,
    MIGRATED_TICKETS_SQL,
    migrate_ticket_comments,
    migrate_ticket_images,
    migrate_tickets,
)
from tableshift.sources.targets import Load, ParquetTarget, TargetTable


def _version() -> Column:
    return F.struct("changed_at", "id")


def latest_changes(changes: DataFrame) -> DataFrame:
    """The newest row of every ticket in the log, with the log's columns."""
    row = F.struct(*[c for c in changes.columns if c != "ticket_id"])
    return (changes.groupBy("ticket_id").agg(F.max_by(row, _version()).alias("row"))
                   .select("ticket_id", "row.*").select(changes.columns))


def as_tickets(latest: DataFrame) -> DataFrame:
    """Rows of the log in the shape of the ticket table."""
    return latest.drop("id", "changed_at").withColumnRenamed("ticket_id", "id")


def current_tickets(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """Every ticket's current row: its newest change, else its own row."""
    changed = as_tickets(latest_changes(changes)).select(tickets.columns)
    return keyed_join(tickets, changed.select("id"), "id", "id", "left_anti").unionByName(changed)


# Comparing and updating targets ------------------------------------------

def table_drift(loaded: DataFrame, expected: DataFrame, key: str = "id") -> DataFrame:
    """The keys on which two tables with unique keys differ.

    ``difference`` is ``missing`` (only expected), ``extra`` (only loaded) or
    ``changed``, and ``changed_columns`` names the columns with other values, in
    alphabetical order. NULL equals NULL and NaN equals NaN.
    """
    names = sorted(c for c in expected.columns if c != key)
    old = loaded.select(key, F.struct(*names).alias("old"))
    new = expected.select(key, F.struct(*names).alias("new"))
    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in names]))
    one_sided = F.col("old").isNull() | F.col("new").isNull()
    return (old.join(new, key, "full_outer")
               .select(key, F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "extra")
                             .otherwise("changed").alias("difference"),
                       F.when(one_sided, F.array().cast("array<string>")).otherwise(differs).alias("changed_columns"))
               .where((F.col("difference") != "changed") | (F.size("changed_columns") > 0)))


def _contents(rows: DataFrame, key: str, columns: list[str], name: str) -> DataFrame:
    """Number of rows of each key and a checksum over them, repeats included."""
    values = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    return rows.groupBy(F.col(key).alias("changed_key")).agg(F.struct(F.count("*"), F.sum(values)).alias(name))


def _replaced(target: ParquetTarget, table: TargetTable, rows: DataFrame, key: str,
              touched: DataFrame) -> Load | None:
    """The table with ``rows`` in place of what it holds for the ``touched``
    keys; None if it holds the same rows already."""
    current = target.read(table.name)
    held = keyed_join(current, touched, key, "id", "left_semi")
    compared = (_contents(held, key, rows.columns, "old")
                .join(_contents(rows, key, rows.columns, "new"), "changed_key", "full_outer"))
    changed = compared.where(~F.col("old").eqNullSafe(F.col("new"))).select("changed_key").checkpoint()
    if changed.isEmpty():
        return None
    kept = keyed_join(current, changed, key, "changed_key", "left_anti")
    fresh = keyed_join(rows, changed, key, "changed_key", "left_semi")
    if table.generates_keys:
        fresh = fresh.withColumn(table.key, F.lit(target.next_key(table)) + F.monotonically_increasing_id())
    return Load(table, kept.unionByName(fresh))


def sync_tickets(target: ParquetTarget, changes: DataFrame, comments: DataFrame, images: DataFrame) -> list[str]:
    """Bring the loaded tickets, comments and images up to date with the log.

    Only the rows of tickets whose contents differ are replaced; all tables
    change together or none does. Returns the names of the changed tables, so
    a second run returns none.
    """
    latest = as_tickets(latest_changes(changes)).checkpoint()
    touched = latest.select("id")
    loads = [_replaced(target, C.TICKET, migrate_tickets(latest), "id", touched),
             _replaced(target, C.TICKET_COMMENT, migrate_ticket_comments(comments, latest), "ticket_id", touched),
             _replaced(target, C.TICKET_IMAGE, migrate_ticket_images(images, latest), "ticket_id", touched)]
    wanted = [load for load in loads if load]
    if wanted:
        target.refresh(wanted)
    return [load.table.name for load in wanted]


def loaded_rows_per_ticket(target: ParquetTarget) -> DataFrame:
    """For each ticket id in the target: whether its row is there (``migrated``)
    and its number of comments and images."""
    def rows(table: TargetTable, key: str, *flags: int) -> DataFrame:
        marks = [F.lit(f).cast("bigint").alias(n) for f, n in zip(flags, ("ticket", "comment", "image"))]
        return target.read(table.name).select(F.col(key).alias("id"), *marks)

    every = (rows(C.TICKET, "id", 1, 0, 0).union(rows(C.TICKET_COMMENT, "ticket_id", 0, 1, 0))
             .union(rows(C.TICKET_IMAGE, "ticket_id", 0, 0, 1)))
    return every.groupBy("id").agg((F.max("ticket") > 0).alias("migrated"), F.sum("comment").alias("comments"),
                                   F.sum("image").alias("images"))


def merge_changes(target: ParquetTarget, changes: DataFrame) -> None:
    """Merge a batch of the log into the loaded tickets.

    The newest version of every changed ticket is kept in a table beside them,
    also of those that left, so an older change that arrives late has no effect.
    Both tables change together, and merging a batch again changes nothing. Only
    the buckets of the changed tickets are read and written.
    """
    batch = latest_changes(changes).checkpoint()
    ids = batch.select("ticket_id")
    loaded, versions = target.part(C.TICKET, "id", ids), target.part(C.TICKET_VERSION, "ticket_id", ids)
    if not loaded.buckets:
        return
    seen = changes.limit(0) if versions.rows is None else versions.rows
    known = keyed_join(seen, ids, "ticket_id", "ticket_id", "left_semi")
    latest = latest_changes(batch.unionByName(known)).checkpoint()
    target.replace_parts([
        (loaded, keyed_join(loaded.rows, ids, "id", "ticket_id", "left_anti")
         .unionByName(migrate_tickets(as_tickets(latest)))),
        (versions, keyed_join(seen, ids, "ticket_id", "ticket_id", "left_anti").unionByName(latest))])


# History -----------------------------------------------------------------

def _stretches(points: DataFrame) -> DataFrame:
    """(id, status, from_run, to_run) from the status at some runs of each ticket
    (id, run, status), leaving out runs that found nothing new."""
    in_order = Window.partitionBy("id").orderBy(F.col("run").asc_nulls_first())
    before = F.lag(F.struct("status")).over(in_order)
    news = points.withColumn("before", before).where(
        F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status")))
    return news.select("id", "status", F.col("run").alias("from_run"), F.lead("run").over(in_order).alias("to_run"))


def record_first_load(target: ParquetTarget, tickets: DataFrame) -> None:
    """Start the status history with the tickets as first loaded."""
    target.overwrite(C.TICKET_STATUS_HISTORY, tickets.select(
        "id", "status", F.lit(None).cast("date").alias("from_run"), F.lit(None).cast("date").alias("to_run")))


def record_runs(target: ParquetTarget, changes: DataFrame) -> None:
    """Extend the status history by the nightly runs that saw ``changes``.

    A run at midnight sees the changes of the days before it. Recording the
    same changes again changes nothing. Only the buckets of the changed tickets
    are read and written.
    """
    run = F.date_add(F.col("changed_at").cast("date"), 1)
    seen = (changes.groupBy(F.col("ticket_id").alias("id"), run.alias("run"))
                   .agg(F.max_by(F.struct("status"), _version())["status"].alias("status"))).checkpoint()
    history = target.part(C.TICKET_STATUS_HISTORY, "id", seen.select("id"))
    if not history.buckets:
        return
    known = history.rows.select("id", F.col("from_run").alias("run"), "status")
    earlier = known.join(seen.select("id", "run"), ["id", "run"], "left_anti")
    target.replace_parts([(history, _stretches(earlier.unionByName(seen)))])


def service_times(tickets: DataFrame, changes: DataFrame, report_types: DataFrame) -> DataFrame:
    """When each ticket closed after the first load was closed, and whether that
    met its category's service time.

    ``closed_at`` is the start of the closed versions that end its history;
    tickets that were closed from the first load on are left out. ``due_at`` is
    ``created_at`` plus the hours of the category with the ticket's label (the
    lowest id if several), and NULL, like ``late``, if either is missing.
    """
    closed = F.col("status").eqNullSafe(CLOSED_STATUS)
    ends = changes.groupBy(F.col("ticket_id").alias("id")).agg(
        F.max_by(F.struct("status", "created_at", "report_id"), _version()).alias("last"),
        F.max(F.when(~closed, _version())).alias("last_open"))
    ends = ends.where(F.col("last.status") == CLOSED_STATUS)
    always = keyed_join(ends.where("last_open is null"), tickets.where(closed).select("id"), "id", "id", "left_semi")
    ends = ends.join(always.select("id"), "id", "left_anti").checkpoint()
    runs = keyed_join(changes.where(closed).select("ticket_id", "changed_at", "id"),
                      ends.select(F.col("id").alias("ticket"), "last_open"), "ticket_id", "ticket", "inner")
    since = (runs.where(F.col("last_open").isNull() | (_version() > F.col("last_open")))
                 .groupBy(F.col("ticket_id").alias("id")).agg(F.min("changed_at").alias("closed_at")))
    hours = report_types.groupBy("name").agg(F.min_by("sla", "id").alias("sla"))
    rows = keyed_join(since.join(ends, "id").select("id", "closed_at", "last.created_at", "last.report_id"),
                      hours, "report_id", "name", "left")
    due = F.col("created_at") + F.make_dt_interval(hours=F.col("sla"))
    return rows.select("id", "closed_at", due.alias("due_at"), (F.col("closed_at") > due).alias("late"))


def backlog_by_day(tickets: DataFrame, changes: DataFrame) -> DataFrame:
    """How many tickets of each category are open at the end of each day.

    Covers all days from the first to the last change, and all categories (NULL
    is one) with an open ticket at the end of any of them or before the first.
    ``entered`` and ``left_tickets`` count tickets open in the category at the end
    of the day but not a day earlier, and the other way round. A ticket counts by
    its newest version so far, open if its status is known and not closed.

    A ticket is reduced to one version a day before anything is sorted, so a
    ticket that changes all the time costs no more than one row a day.
    """
    first, last = changes.agg(F.min(F.to_date("changed_at")), F.max(F.to_date("changed_at"))).first()
    shape = "day date, category_id int, open_tickets bigint, entered bigint, left_tickets bigint"
    if first is None:
        return changes.sparkSession.createDataFrame([], shape)
    # The category of an open ticket, in a struct that is NULL for any other.
    category = F.when(F.col("status") != CLOSED_STATUS, F.struct(recode("report_id", C.TICKET_CATEGORIES).alias("category_id")))
    daily = (changes.select(F.col("ticket_id").alias("ticket"), F.to_date("changed_at").alias("day"), category.alias("open"), _version().alias("version"))
                    .groupBy("ticket", "day").agg(F.max_by(F.struct("open"), "version")["open"].alias("open")))
    loaded = tickets.select(F.col("id").alias("ticket"), F.lit(None).cast("date").alias("day"), category.alias("open"))
    changed = keyed_join(loaded, changes.select(F.col("ticket_id").alias("changed")).distinct(), "ticket", "changed", "left_semi")
    before = F.lag("open").over(Window.partitionBy("ticket").orderBy(F.col("day").asc_nulls_first()))
    moves = (daily.unionByName(changed).withColumn("before", before)
                  .where(F.col("day").isNotNull() & ~F.col("open").eqNullSafe(F.col("before"))))

    def counted(rows: DataFrame, state: str, *counts: int) -> DataFrame:
        names = ("loaded", "entered", "left_tickets")
        return rows.where(F.col(state).isNotNull()).groupBy("day", F.col(f"{state}.category_id").alias("category_id")).agg(
            *[(F.count("*") * n).alias(name) for name, n in zip(names, counts)])

    steps = (counted(loaded, "open", 1, 0, 0).unionByName(counted(moves, "open", 0, 1, 0))
             .unionByName(counted(moves, "before", 0, 0, 1)).checkpoint())
    every_day = steps.select("category_id").distinct().select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), "category_id", *[F.lit(0).alias(c) for c in steps.columns[2:]])
    # One row per category and day from here on.
    total = steps.unionByName(every_day).groupBy("day", "category_id").agg(*[F.sum(c).alias(c) for c in steps.columns[2:]])
    so_far = Window.partitionBy("category_id").orderBy(F.col("day").asc_nulls_first())
    change = F.col("loaded") + F.col("entered") - F.col("left_tickets")
    return total.withColumn("open_tickets", F.sum(change).over(so_far)).where("day is not null").select(
        "day", "category_id", *[F.col(c).cast("bigint").alias(c) for c in ("open_tickets", "entered", "left_tickets")])


# Reference SQL -----------------------------------------------------------

_TICKET_COLUMNS = "name, status, district, report_id, lat, lng, created_at"
TICKET_VERSIONS_SQL = f"""
SELECT id, {_TICKET_COLUMNS}, NULL AS changed_at, NULL AS change_id FROM main.tickets
UNION SELECT ticket_id, {_TICKET_COLUMNS}, changed_at, id FROM ticket_changes
"""
CURRENT_TICKETS_SQL = f"""
SELECT id, {_TICKET_COLUMNS} FROM ({TICKET_VERSIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
"""


def _with_current(sql: str) -> str:
    return f"(WITH tickets AS ({CURRENT_TICKETS_SQL}) SELECT * FROM ({sql}))"


CURRENT_MIGRATED_TICKETS_SQL = f"SELECT * FROM {_with_current(MIGRATED_TICKETS_SQL)}"

SYNCED_TICKETS_SQL = f"""
SELECT id, max(t) = 1 AS migrated, CAST(sum(c) AS BIGINT) AS comments, CAST(sum(i) AS BIGINT) AS images FROM (
  SELECT id, 1 AS t, 0 AS c, 0 AS i FROM {_with_current(MIGRATED_TICKETS_SQL)}
  UNION ALL SELECT ticket_id, 0, 1, 0 FROM {_with_current(MIGRATED_TICKET_COMMENTS_SQL)}
  UNION ALL SELECT ticket_id, 0, 0, 1 FROM {_with_current(MIGRATED_TICKET_IMAGES_SQL)}) GROUP BY id
"""

_COMPARED = ("agent_id", "category_id", "created_at", "created_by", "district_id", "latitude", "longitude",
             "name", "status_id", "updated_by")
TICKET_DRIFT_SQL = f"""
SELECT * FROM (
  SELECT coalesce(o.id, n.id) AS id,
         CASE WHEN o.id IS NULL THEN 'missing' WHEN n.id IS NULL THEN 'extra' ELSE 'changed' END AS difference,
         CASE WHEN o.id IS NULL OR n.id IS NULL THEN [] ELSE list_filter(
           [{", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _COMPARED)}],
           lambda x: x IS NOT NULL) END AS changed_columns
  FROM ({MIGRATED_TICKETS_SQL}) o FULL JOIN {_with_current(MIGRATED_TICKETS_SQL)} n ON o.id = n.id)
WHERE difference <> 'changed' OR len(changed_columns) > 0
"""

STATUS_HISTORY_SQL = f"""
WITH runs AS (
  SELECT id, status, CAST(changed_at AS DATE) + 1 AS run FROM ({TICKET_VERSIONS_SQL})
  QUALIFY row_number() OVER (PARTITION BY id, CAST(changed_at AS DATE) ORDER BY changed_at DESC, change_id DESC) = 1),
news AS (
  SELECT * FROM runs
  WINDOW o AS (PARTITION BY id ORDER BY run NULLS FIRST)
  QUALIFY row_number() OVER o = 1 OR status IS DISTINCT FROM lag(status) OVER o)
SELECT id, status, CAST(run AS DATE) AS from_run,
       CAST(lead(run) OVER (PARTITION BY id ORDER BY run NULLS FIRST) AS DATE) AS to_run FROM news
"""

SERVICE_TIMES_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id) AS n,
                  coalesce(status = '{CLOSED_STATUS}', false) AS closed FROM ({TICKET_VERSIONS_SQL})),
ends AS (SELECT id, max(n) AS last, coalesce(max(n) FILTER (NOT closed), 0) + 1 AS first FROM v GROUP BY id)
SELECT l.id, f.changed_at AS closed_at, l.created_at + to_hours(t.sla) AS due_at,
       f.changed_at > l.created_at + to_hours(t.sla) AS late
FROM ends e JOIN v l ON l.id = e.id AND l.n = e.last JOIN v f ON f.id = e.id AND f.n = e.first
LEFT JOIN (SELECT * FROM report_types QUALIFY row_number() OVER (PARTITION BY name ORDER BY id) = 1) t
  ON t.name = l.report_id
WHERE l.closed AND f.changed_at IS NOT NULL
"""

BACKLOG_BY_DAY_SQL = f"""
WITH span AS (SELECT CAST(min(changed_at) AS DATE) AS first, CAST(max(changed_at) AS DATE) AS last FROM ticket_changes),
days AS (SELECT CAST(unnest(generate_series(first - INTERVAL 1 DAY, last, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
versions AS (
  SELECT id, status, {CATEGORY_ID_SQL} AS category_id, coalesce(CAST(changed_at AS DATE), DATE '1000-01-01') AS since,
         lead(coalesce(CAST(changed_at AS DATE), DATE '1000-01-01'), 1, DATE '9000-01-01')
           OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id) AS until
  FROM ({TICKET_VERSIONS_SQL})),
opened AS (SELECT day, id, category_id FROM versions JOIN days ON since <= day AND day < until
         WHERE status <> '{CLOSED_STATUS}'),
steps AS (
  SELECT coalesce(n.day, o.day + 1) AS day, CASE WHEN n.id IS NULL THEN o.category_id ELSE n.category_id END AS category_id,
         n.id IS NOT NULL AS now, o.id IS NOT NULL AS earlier
  FROM opened n FULL JOIN opened o
    ON n.id = o.id AND n.day = o.day + 1 AND n.category_id IS NOT DISTINCT FROM o.category_id)
SELECT CAST(d.day AS DATE) AS day, c.category_id, count(*) FILTER (WHERE now) AS open_tickets,
       count(*) FILTER (WHERE now AND NOT earlier) AS entered, count(*) FILTER (WHERE earlier AND NOT now) AS left_tickets
FROM days d CROSS JOIN (SELECT DISTINCT category_id FROM opened) c
LEFT JOIN steps s ON s.day = d.day AND s.category_id IS NOT DISTINCT FROM c.category_id
WHERE d.day >= (SELECT first FROM span) GROUP BY ALL
"""
