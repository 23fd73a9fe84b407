"""Citizen-ticket domain: categories, tickets, comments, departments, images.

Every job is a pure function of source DataFrames, so it runs the same way on
Parquet, JDBC, or a stream. Comments and images are kept by the state of
their ticket in the *source*, not in the migrated ticket table, so a comment
of an unnamed ticket is still migrated (its ticket is not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.functions.expressions import fill_null, load_date, recode
from tableshift.operators import (
    drop_columns,
    keyed_join,
    exclude_value,
    filter_by_parent,
    rename_columns,
    require_non_empty,
    sequence_number,
    set_constants,
    since_cutoff,
)
from tableshift.plans.constants import (
    CLOSED_STATUS,
    CUTOFF,
    DEFAULT_AGENT,
    DEFAULT_DISTRICT,
    OPEN_TICKET_STATUS,
    SLA_PERIOD,
    TICKET_CATEGORIES,
    TICKET_DISTRICTS,
    TICKET_REJECTION,
)
from tableshift.plans.shared import AUDIT, AUDIT_SPANISH, MEDIA_COLUMNS_SQL, media_metadata
from tableshift.sources.jdbc import Split, jdbc_query_scan
from tableshift.sources.targets import Load


def migrate_ticket_categories(report_types: DataFrame, as_of=None) -> DataFrame:
    """Report types become ticket categories with a gap-free display order.

    No row is dropped, trimmed or merged. ``order`` numbers the rows 1..N by
    ascending id; ``created_at`` is the run date (or ``as_of``).
    """
    df = set_constants(report_types, {
        **AUDIT_SPANISH, "sla_time_period": SLA_PERIOD, "created_at": load_date(as_of)})
    df = sequence_number(df, "order", "id")
    df = df.withColumn("order", F.col("order").cast("int"))
    return rename_columns(drop_columns(df, "name_english", "agent_id"), {"sla": "sla_time_amount"})


def keep_open_named_recent(tickets: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Tickets that are not closed, have a name, and were created since ``cutoff``."""
    kept = exclude_value(tickets, "status", CLOSED_STATUS)
    kept = require_non_empty(kept, "name")
    return since_cutoff(kept, "created_at", cutoff)


def migrate_tickets(tickets: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Open, named tickets since ``cutoff``, with labels recoded to ids.

    ``district`` (NULL counts as district 7's label) and ``report_id`` (a
    category label) are looked up in fixed dictionaries; a label that is not
    there is read as a lenient integer, so numeric text passes and anything
    else becomes NULL.
    """
    kept = keep_open_named_recent(tickets, cutoff)
    recoded = kept.withColumns({
        "district": recode(fill_null("district", DEFAULT_DISTRICT), TICKET_DISTRICTS),
        "report_id": recode("report_id", TICKET_CATEGORIES),
    })
    renamed = rename_columns(recoded, {
        "lat": "latitude", "lng": "longitude",
        "district": "district_id", "report_id": "category_id"})
    out = set_constants(drop_columns(renamed, "status"), {
        **AUDIT, "status_id": OPEN_TICKET_STATUS, "agent_id": DEFAULT_AGENT})
    return out


def open_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets whose status is known and not closed, all columns unchanged."""
    return exclude_value(tickets, "status", CLOSED_STATUS)


def open_tickets_sql(quote, table: str = "tickets") -> str:
    """The source-side query for tickets that are not closed; ``quote``
    quotes identifiers for the source database."""
    return (f"SELECT * FROM {quote(table)} "
            f"WHERE {quote('status')} <> '{CLOSED_STATUS}'")


def read_open_tickets(spark, conn, table: str = "tickets", parts: int = 64) -> DataFrame:
    """Open tickets read from a database: the filter runs in the database
    and the read is split into ``parts`` id ranges, one task each."""
    return jdbc_query_scan(spark, conn, open_tickets_sql(conn.quote, table), Split("id", parts))


def comment_parents(tickets: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Source tickets whose comments are migrated: open and newer than ``cutoff``."""
    return since_cutoff(open_tickets(tickets), "created_at", cutoff, inclusive=False)


def migrate_ticket_comments(comments: DataFrame, tickets: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Comments since ``cutoff`` of source tickets that are open and newer
    than ``cutoff`` (strictly). Repeated rows stay repeated; the target
    assigns new keys, so ``id`` is dropped."""
    kept = filter_by_parent(since_cutoff(comments, "created_at", cutoff), comment_parents(tickets, cutoff), "ticket_id")
    out = rename_columns(drop_columns(kept, "id"), {"note": "comment"})
    return set_constants(out, AUDIT)


def migrate_departments(departments: DataFrame) -> DataFrame:
    """Departments with audit fields; the target assigns new keys."""
    return set_constants(drop_columns(departments, "id"), AUDIT)


def migrate_ticket_images(images: DataFrame, tickets: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Image records since ``cutoff`` of open source tickets (the ticket's own
    date is not tested), with media columns derived from the stored path."""
    kept = filter_by_parent(since_cutoff(images, "created_at", cutoff), open_tickets(tickets),
                            "ticket_id")
    out = media_metadata(drop_columns(kept, "id"), "path")
    return set_constants(out, AUDIT)


def comments_of_migrated_tickets(comments: DataFrame, tickets: DataFrame,
                                 cutoff=CUTOFF) -> DataFrame:
    """Migrated comments whose ticket is also migrated, for targets that
    enforce the foreign key.

    Keeping comments of tickets that pass the comment rule and then those of
    migrated tickets is one semi join with both rules on the ticket, so the
    tickets are filtered once and the comments are joined once.
    """
    return migrate_ticket_comments(comments, require_non_empty(tickets, "name"), cutoff)


def images_of_migrated_tickets(images: DataFrame, tickets: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Migrated ticket images whose ticket is also migrated (one semi join
    against the tickets that pass both rules)."""
    return migrate_ticket_images(images, keep_open_named_recent(tickets, cutoff), cutoff)


# Reasons a source ticket is left out, in the order they are tested.
REJECTION_REASONS = ("status_missing", "status_closed", "name_missing", "created_missing",
                     "before_cutoff")


def ticket_rejections(tickets: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Every source ticket that :func:`migrate_tickets` leaves out, with the
    first rule it fails. Together with the migrated tickets, every source id
    appears exactly once."""
    bound = F.lit(cutoff).cast(tickets.schema["created_at"].dataType)
    reason = (F.when(F.col("status").isNull(), F.lit("status_missing"))
               .when(F.col("status") == F.lit(CLOSED_STATUS), F.lit("status_closed"))
               .when(F.col("name").isNull() | (F.col("name") == F.lit("")), F.lit("name_missing"))
               .when(F.col("created_at").isNull(), F.lit("created_missing"))
               .when(F.col("created_at") < bound, F.lit("before_cutoff")))
    return (tickets.select("id", reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


def quarantine_rejected_tickets(tickets: DataFrame, target, cutoff=CUTOFF) -> int:
    """Replace the quarantine table with the tickets the migration leaves
    out and the rule each fails; return its row count read back."""
    counts = target.refresh([Load(TICKET_REJECTION, ticket_rejections(tickets, cutoff))])
    return counts[TICKET_REJECTION.name]


# Reasons a source comment or image is left out, in the order they are
# tested; images stop after the ticket's status.
COMMENT_REJECTION_REASONS = ("created_missing", "before_cutoff", "ticket_missing",
                             "ticket_unknown", "ticket_status_missing", "ticket_closed",
                             "ticket_created_missing", "ticket_not_after_cutoff")


def child_rejections(children: DataFrame, tickets: DataFrame, ticket_after_cutoff: bool,
                     cutoff=CUTOFF) -> DataFrame:
    """Every source child row (comment or image) that its migration leaves
    out, with its id, ticket and the first rule it fails (copies stay
    copies). ``ticket_after_cutoff`` says whether the ticket must also be
    newer than the cutoff, as for comments.

    Each row takes its ticket's state through a left join that broadcasts
    the tickets when they are proven small and otherwise splits off the
    busiest tickets, so one very busy ticket does not load one task.
    """
    bound_c = F.lit(cutoff).cast(children.schema["created_at"].dataType)
    bound_t = F.lit(cutoff).cast(tickets.schema["created_at"].dataType)
    parents = tickets.select(F.col("id").alias("_tid"), F.col("status").alias("_status"),
                             F.col("created_at").alias("_ticket_at"), F.lit(True).alias("_found"))
    joined = keyed_join(children.select("id", "ticket_id", "created_at"), parents,
                        "ticket_id", "_tid", "left")
    reason = (F.when(F.col("created_at").isNull(), F.lit("created_missing"))
               .when(F.col("created_at") < bound_c, F.lit("before_cutoff"))
               .when(F.col("ticket_id").isNull(), F.lit("ticket_missing"))
               .when(F.col("_found").isNull(), F.lit("ticket_unknown"))
               .when(F.col("_status").isNull(), F.lit("ticket_status_missing"))
               .when(F.col("_status") == F.lit(CLOSED_STATUS), F.lit("ticket_closed")))
    if ticket_after_cutoff:
        reason = (reason
                  .when(F.col("_ticket_at").isNull(), F.lit("ticket_created_missing"))
                  .when(F.col("_ticket_at") <= bound_t, F.lit("ticket_not_after_cutoff")))
    return (joined.select("id", "ticket_id", reason.alias("reason"))
                  .where(F.col("reason").isNotNull()))


def comment_rejections(comments: DataFrame, tickets: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Comment rows that :func:`migrate_ticket_comments` leaves out, with the
    first rule each fails."""
    return child_rejections(comments, tickets, ticket_after_cutoff=True, cutoff=cutoff)


def image_rejections(images: DataFrame, tickets: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """Image rows that :func:`migrate_ticket_images` leaves out, with the
    first rule each fails (the ticket's date is not a rule for images)."""
    return child_rejections(images, tickets, ticket_after_cutoff=False, cutoff=cutoff)


def unmapped_ticket_labels(tickets: DataFrame, cutoff=CUTOFF) -> DataFrame:
    """District and category labels of migrated tickets that recode to no id,
    with the number of kept tickets carrying each raw label."""
    kept = keep_open_named_recent(tickets, cutoff)
    district = recode(fill_null("district", DEFAULT_DISTRICT), TICKET_DISTRICTS)
    category = recode("report_id", TICKET_CATEGORIES)
    pairs = kept.select(F.explode(F.array(
        F.when(district.isNull(), F.struct(F.lit("district").alias("source_column"),
                                           F.col("district").alias("label"))),
        F.when(category.isNull(), F.struct(F.lit("report_id").alias("source_column"),
                                           F.col("report_id").alias("label"))),
    )).alias("p")).where(F.col("p").isNotNull()).select("p.*")
    return pairs.groupBy("source_column", "label").agg(F.count(F.lit(1)).alias("tickets"))


def ticket_activity(tickets: DataFrame, comments: DataFrame, images: DataFrame) -> DataFrame:
    """Per migrated ticket: its migrated comments and images, and the latest
    migrated comment time (0, 0 and NULL when it has none).

    Only children of migrated tickets can count, so each child table is
    semi-joined once to the migrated tickets, then aggregated per ticket (a
    map-side partial count, so a very busy ticket costs one row per task),
    and the per-ticket totals are joined to the tickets one-to-one.
    """
    migrated = migrate_tickets(tickets).select("id")
    per_comment = (comments_of_migrated_tickets(comments, tickets)
                   .groupBy(F.col("ticket_id").alias("id"))
                   .agg(F.count(F.lit(1)).alias("comments"),
                        F.max("created_at").alias("last_comment_at")))
    per_image = (images_of_migrated_tickets(images, tickets)
                 .groupBy(F.col("ticket_id").alias("id"))
                 .agg(F.count(F.lit(1)).alias("images")))
    return (migrated.join(per_comment, "id", "left").join(per_image, "id", "left")
                    .select("id",
                            F.coalesce("comments", F.lit(0)).alias("comments"),
                            F.coalesce("images", F.lit(0)).alias("images"),
                            "last_comment_at"))


# Reference SQL over the source tables, registered under their own names.
_LENIENT = "TRY_CAST(NULLIF(regexp_extract({x}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1), '') AS INTEGER)"

DISTRICT_ID_SQL = """COALESCE(CASE COALESCE(district, '7')
    WHEN 'Distrito 1' THEN 1 WHEN 'Distrito 2' THEN 2 WHEN 'Distrito 3' THEN 3
    WHEN 'Distrito 4' THEN 4 WHEN 'Distrito 5' THEN 6 WHEN 'Distrito 6' THEN 19
    WHEN 'Distrito 7' THEN 6 WHEN 'Distrito 8' THEN 7 WHEN 'Distrito 9' THEN 8
    WHEN 'Distrito 10' THEN 9 WHEN 'Distrito 11' THEN 10 WHEN 'Distrito 12' THEN 11
    WHEN 'Distrito 13' THEN 12 WHEN 'Distrito 14' THEN 13 WHEN 'Distrito 15' THEN 14
    WHEN 'Distrito 16' THEN 15 WHEN 'Distrito 17' THEN 16 WHEN 'Distrito 18' THEN 17
    WHEN 'Distrito 19' THEN 21 WHEN 'Distrito 20' THEN 22 END,
  """ + _LENIENT.format(x="COALESCE(district, '7')") + ")"

CATEGORY_ID_SQL = """COALESCE(CASE report_id
    WHEN 'Denuncias Ambientales' THEN 1 WHEN 'Semáforo' THEN 2
    WHEN 'Inundación de Casa por Lluvia' THEN 3 WHEN 'Toma de Vía Pública' THEN 4
    WHEN 'Cierre Ilegal de Paso Vehicular' THEN 6 WHEN 'Congestionamiento Vial' THEN 6
    WHEN 'Colisión Vehicular' THEN 7 WHEN 'Deslizamiento' THEN 8
    WHEN 'Corte ilegal de árboles' THEN 9 WHEN 'Baches' THEN 10
    WHEN 'Limpieza calle por lluvia' THEN 11 WHEN 'Tapa de alcantarilla' THEN 12
    WHEN 'Tren de Aseo' THEN 13 WHEN 'Fuga de agua' THEN 14 WHEN 'Solar Baldío' THEN 15
    WHEN 'Coronavirus' THEN 16 WHEN 'Alimentación' THEN 17 END,
  """ + _LENIENT.format(x="report_id") + ")"

_KEPT_TICKETS = ("status <> 'Cerrado' AND name <> '' "
                 "AND created_at >= TIMESTAMP '2018-01-01 00:00:00'")

MIGRATED_TICKETS_SQL = f"""
SELECT id, name, {DISTRICT_ID_SQL} AS district_id, {CATEGORY_ID_SQL} AS category_id,
       lat AS latitude, lng AS longitude, created_at,
       1 AS created_by, 1 AS updated_by, 1 AS status_id, 1 AS agent_id
FROM tickets
WHERE {_KEPT_TICKETS}
"""

MIGRATED_TICKET_CATEGORIES_SQL = """
SELECT id, name, sla AS sla_time_amount, 1 AS created_by, 1 AS updated_by,
       'es' AS language_code, 'hours' AS sla_time_period, current_date AS created_at,
       CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS "order"
FROM report_types
"""

MIGRATED_TICKET_COMMENTS_SQL = """
SELECT c.ticket_id, c.note AS comment, c.created_at, 1 AS created_by, 1 AS updated_by
FROM ticket_comments c
WHERE c.created_at >= TIMESTAMP '2018-01-01 00:00:00'
  AND c.ticket_id IN (SELECT id FROM tickets
                      WHERE status <> 'Cerrado'
                        AND created_at > TIMESTAMP '2018-01-01 00:00:00')
"""

MIGRATED_TICKET_IMAGES_SQL = f"""
SELECT i.ticket_id, i.created_at, {MEDIA_COLUMNS_SQL.format(p='i.path')},
       1 AS created_by, 1 AS updated_by
FROM ticket_images i
WHERE i.created_at >= TIMESTAMP '2018-01-01 00:00:00'
  AND i.ticket_id IN (SELECT id FROM tickets WHERE status <> 'Cerrado')
"""

TICKET_REJECTIONS_SQL = """
SELECT id,
       CASE WHEN status IS NULL THEN 'status_missing'
            WHEN status = 'Cerrado' THEN 'status_closed'
            WHEN name IS NULL OR name = '' THEN 'name_missing'
            WHEN created_at IS NULL THEN 'created_missing'
            WHEN created_at < TIMESTAMP '2018-01-01 00:00:00' THEN 'before_cutoff' END AS reason
FROM tickets
WHERE NOT (""" + _KEPT_TICKETS + """) OR status IS NULL OR name IS NULL OR created_at IS NULL
"""

UNMAPPED_TICKET_LABELS_SQL = f"""
SELECT 'district' AS source_column, district AS label, count(*) AS tickets
FROM tickets WHERE {_KEPT_TICKETS} AND {DISTRICT_ID_SQL} IS NULL GROUP BY district
UNION ALL
SELECT 'report_id', report_id, count(*)
FROM tickets WHERE {_KEPT_TICKETS} AND {CATEGORY_ID_SQL} IS NULL GROUP BY report_id
"""

TICKET_ACTIVITY_SQL = f"""
WITH t AS ({MIGRATED_TICKETS_SQL}),
     c AS ({MIGRATED_TICKET_COMMENTS_SQL}),
     i AS ({MIGRATED_TICKET_IMAGES_SQL})
SELECT t.id,
       (SELECT count(*) FROM c WHERE c.ticket_id = t.id) AS comments,
       (SELECT count(*) FROM i WHERE i.ticket_id = t.id) AS images,
       (SELECT max(created_at) FROM c WHERE c.ticket_id = t.id) AS last_comment_at
FROM t
"""

FK_CLEAN_TICKET_COMMENTS_SQL = f"""
WITH t AS ({MIGRATED_TICKETS_SQL}), c AS ({MIGRATED_TICKET_COMMENTS_SQL})
SELECT c.* FROM c WHERE c.ticket_id IN (SELECT id FROM t)
"""

FK_CLEAN_TICKET_IMAGES_SQL = f"""
WITH t AS ({MIGRATED_TICKETS_SQL}), i AS ({MIGRATED_TICKET_IMAGES_SQL})
SELECT i.* FROM i WHERE i.ticket_id IN (SELECT id FROM t)
"""

OPEN_TICKETS_SQL = "SELECT * FROM tickets WHERE status <> 'Cerrado'"

FIRST_TICKETS_SQL = "SELECT * FROM tickets ORDER BY id LIMIT 20"

ALL_TICKET_COMMENTS_SQL = "SELECT * FROM ticket_comments"

DISTINCT_TICKET_COMMENTS_SQL = "SELECT DISTINCT * FROM ticket_comments"

NUMBERED_TICKET_COMMENTS_SQL = """
SELECT *, row_number() OVER (ORDER BY id) AS seq FROM ticket_comments
"""

COMMENT_COUNTS_SQL = f"""
SELECT ticket_id, count(*) AS comments, max(created_at) AS last_comment_at
FROM ({MIGRATED_TICKET_COMMENTS_SQL}) GROUP BY ticket_id
"""

COMMENT_REJECTIONS_SQL = """
SELECT c.id, c.ticket_id,
       CASE WHEN c.created_at IS NULL THEN 'created_missing'
            WHEN c.created_at < TIMESTAMP '2018-01-01 00:00:00' THEN 'before_cutoff'
            WHEN c.ticket_id IS NULL THEN 'ticket_missing'
            WHEN t.id IS NULL THEN 'ticket_unknown'
            WHEN t.status IS NULL THEN 'ticket_status_missing'
            WHEN t.status = 'Cerrado' THEN 'ticket_closed'
            WHEN t.created_at IS NULL THEN 'ticket_created_missing'
            WHEN t.created_at <= TIMESTAMP '2018-01-01 00:00:00' THEN 'ticket_not_after_cutoff'
       END AS reason
FROM ticket_comments c LEFT JOIN tickets t ON c.ticket_id = t.id
WHERE c.created_at IS NULL OR c.created_at < TIMESTAMP '2018-01-01 00:00:00'
   OR t.id IS NULL OR t.status IS NULL OR t.status = 'Cerrado'
   OR t.created_at IS NULL OR t.created_at <= TIMESTAMP '2018-01-01 00:00:00'
"""

IMAGE_REJECTIONS_SQL = """
SELECT i.id, i.ticket_id,
       CASE WHEN i.created_at IS NULL THEN 'created_missing'
            WHEN i.created_at < TIMESTAMP '2018-01-01 00:00:00' THEN 'before_cutoff'
            WHEN i.ticket_id IS NULL THEN 'ticket_missing'
            WHEN t.id IS NULL THEN 'ticket_unknown'
            WHEN t.status IS NULL THEN 'ticket_status_missing'
            WHEN t.status = 'Cerrado' THEN 'ticket_closed'
       END AS reason
FROM ticket_images i LEFT JOIN tickets t ON i.ticket_id = t.id
WHERE i.created_at IS NULL OR i.created_at < TIMESTAMP '2018-01-01 00:00:00'
   OR t.id IS NULL OR t.status IS NULL OR t.status = 'Cerrado'
"""
