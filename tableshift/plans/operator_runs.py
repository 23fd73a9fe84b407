"""Each reusable operator applied on its own to a source table.

These runs show one operator at a time over whole source tables, the way
the migration jobs use it, so an operator can be checked or timed alone.
Each takes a session and the source folder and returns a DataFrame; the
reference SQL beside each states the same result for DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.functions import (
    fill_null,
    join_text,
    lenient_int,
    load_date,
    next_day_date,
    path_basename,
    rebase_path,
    recode,
    scale_by,
    trim_text,
    uuid_slug,
)
from tableshift.functions.paths import DEFAULT_PATH_PREFIX
from tableshift.functions.slugs import CONSTRUCTION_SCOPE
from tableshift.operators import (
    clean_lookup,
    copy_columns,
    dedupe_by_key,
    drop_columns,
    exclude_value,
    filter_by_parent,
    link_table,
    preview_rows,
    rename_columns,
    require_non_empty,
    sequence_number,
    set_constants,
    since_cutoff,
    split_child_table,
)
from tableshift.plans import constants as C
from tableshift.plans import refresh
from tableshift.plans.constants import CLOSED_STATUS, CUTOFF, TICKET_CATEGORIES, TICKET_DISTRICTS
from tableshift.plans.runs import scratch_target, sources
from tableshift.plans.shared import (
    AUDIT,
    KEYED_SLUG_SQL,
    MEDIA_COLUMNS_SQL,
    media_metadata,
    migrate_lookup,
)
from tableshift.plans.tickets import CATEGORY_ID_SQL, DISTRICT_ID_SQL
from tableshift.sources.catalog import SourceCatalog
from tableshift.sources.files import remove_own_folder
from tableshift.sources.targets import Load

STEPS_PER_FLOOR = 12
CENTS_PER_UNIT = 100


def _src(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return SourceCatalog.parquet(spark, folder, [table])[table]


# Projections -------------------------------------------------------------

def drop_columns_run(spark: SparkSession, folder: str) -> DataFrame:
    """News without its English and image columns."""
    return drop_columns(_src(spark, folder, "news"), "title_english", "content_english",
                        "main_image", "absent_column")


def rename_columns_run(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets with coordinates under the target's names."""
    return rename_columns(_src(spark, folder, "tickets"), {"lat": "latitude", "lng": "longitude"})


def set_constants_run(spark: SparkSession, folder: str) -> DataFrame:
    """News media with the audit users set."""
    return set_constants(_src(spark, folder, "news_media"), AUDIT)


def copy_columns_run(spark: SparkSession, folder: str) -> DataFrame:
    """Articles with the excerpt copied from the title."""
    return copy_columns(_src(spark, folder, "news").select("id", "title"), {"excerpt": "title"})


def media_metadata_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket image records with the seven media columns from their path."""
    return media_metadata(_src(spark, folder, "ticket_images"), "path")


def split_child_table_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each event's main image as a child row keyed by the event."""
    events = _src(spark, folder, "agenda_events").select("id", "main_image")
    return split_child_table(events, "id", "event_id")


# Filters -----------------------------------------------------------------

def exclude_value_run(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose status is known and not closed."""
    return exclude_value(_src(spark, folder, "tickets"), "status", CLOSED_STATUS)


def require_non_empty_run(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets whose name is not the empty string (NULL names drop too)."""
    return require_non_empty(_src(spark, folder, "tickets"), "name")


def since_cutoff_run(spark: SparkSession, folder: str) -> DataFrame:
    """Comments created at or after the cutoff."""
    return since_cutoff(_src(spark, folder, "ticket_comments"), "created_at", CUTOFF)


# Joins, dedupe, numbering, preview ---------------------------------------

def filter_by_parent_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket images whose ticket exists and is not closed."""
    src = sources(spark, folder)
    return filter_by_parent(src["ticket_images"], src["tickets"], "ticket_id",
                            predicate=F.col("status") != F.lit(CLOSED_STATUS))


def link_table_run(spark: SparkSession, folder: str) -> DataFrame:
    """Article, category and category name for every article with a known category."""
    src = sources(spark, folder)
    return link_table(src["news"].select(F.col("id").alias("news_id"), "category_id"),
                      src["news_categories"].select("id", "name"), "category_id", "id",
                      ["news_id", "category_id", "name"])


def dedupe_by_key_run(spark: SparkSession, folder: str) -> DataFrame:
    """The comment with the smallest id of every ticket (NULL tickets form one group)."""
    return dedupe_by_key(_src(spark, folder, "ticket_comments"), "ticket_id", "id")


def clean_lookup_run(spark: SparkSession, folder: str) -> DataFrame:
    """Event categories: one row per trimmed, non-empty name, lowest id first."""
    return clean_lookup(_src(spark, folder, "event_categories"))


def sequence_number_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every ticket image row numbered 1..N by id, copies included."""
    return sequence_number(_src(spark, folder, "ticket_images"), "seq", "id")


def preview_rows_run(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 articles with the smallest ids."""
    return preview_rows(_src(spark, folder, "news"), 20, "id")


# Column functions ---------------------------------------------------------

def fill_null_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket districts with a missing one read as district 7's label."""
    return _src(spark, folder, "tickets").select("id", fill_null("district", "7").alias("district"))


def recode_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket category and district ids from their labels."""
    return _src(spark, folder, "tickets").select(
        "id", recode("report_id", TICKET_CATEGORIES).alias("category_id"),
        recode("district", TICKET_DISTRICTS).alias("district_id"))


def lenient_int_run(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket districts and categories read as lenient integers."""
    return _src(spark, folder, "tickets").select(
        "id", lenient_int("district").alias("district_number"),
        lenient_int("report_id").alias("report_number"))


def trim_text_run(spark: SparkSession, folder: str) -> DataFrame:
    """News category names trimmed of outer spaces."""
    return _src(spark, folder, "news_categories").select("id", trim_text("name").alias("name"))


def path_basename_run(spark: SparkSession, folder: str) -> DataFrame:
    """The file name of every news media path."""
    return _src(spark, folder, "news_media").select("id", path_basename("path").alias("file_name"))


def rebase_path_run(spark: SparkSession, folder: str) -> DataFrame:
    """Every work image path moved under the target's media folder."""
    return _src(spark, folder, "work_images").select(
        "id", rebase_path("path", DEFAULT_PATH_PREFIX).alias("path"))


def uuid_slug_run(spark: SparkSession, folder: str) -> DataFrame:
    """The repeatable slug of every public work."""
    return _src(spark, folder, "public_works").select(
        "id", uuid_slug(CONSTRUCTION_SCOPE, "id").alias("slug"))


def next_day_date_run(spark: SparkSession, folder: str) -> DataFrame:
    """The day after each event's start."""
    return _src(spark, folder, "agenda_events").select("id", next_day_date("start").alias("end_date"))


def load_date_run(spark: SparkSession, folder: str) -> DataFrame:
    """Report types dated with the run date."""
    return _src(spark, folder, "report_types").select("id", load_date().alias("created_at"))


def join_text_run(spark: SparkSession, folder: str) -> DataFrame:
    """Customer name and segment joined by a space, skipping NULL parts."""
    return _src(spark, folder, "customer").select(
        "c_custkey", join_text(" ", "c_name", "c_mktsegment").alias("name"))


def scale_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Steps to a desk from the floor number, and balances in cents."""
    return _src(spark, folder, "customer").select(
        "c_custkey", scale_by("c_nationkey", STEPS_PER_FLOOR).alias("steps"),
        scale_by("c_acctbal", CENTS_PER_UNIT).alias("cents"))


# Sinks ---------------------------------------------------------------------

def full_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """The three cleaned category lookups replaced together in a fresh
    target, twice; the row counts read back."""
    src = sources(spark, folder)
    loads = [Load(C.NEWS_CATEGORY, migrate_lookup(src["news_categories"])),
             Load(C.EVENT_CATEGORY, migrate_lookup(src["event_categories"])),
             Load(C.CONSTRUCTION_TYPE, migrate_lookup(src["work_types"]))]
    target = scratch_target(spark)
    try:
        refresh.full_refresh(loads, target)
        counts = refresh.full_refresh(loads, target)
    finally:
        remove_own_folder(spark, target.root)
    return refresh.counts_frame(spark, counts)


# Reference SQL ------------------------------------------------------------

DROP_COLUMNS_SQL = "SELECT id, title, content, category_id, published, created_at FROM news"
RENAME_COLUMNS_SQL = ("SELECT id, name, status, district, report_id, lat AS latitude, "
                      "lng AS longitude, created_at FROM tickets")
SET_CONSTANTS_SQL = "SELECT *, 1 AS created_by, 1 AS updated_by FROM news_media"
COPY_COLUMNS_SQL = "SELECT id, title, title AS excerpt FROM news"
MEDIA_METADATA_SQL = (f"SELECT id, ticket_id, created_at, {MEDIA_COLUMNS_SQL.format(p='path')} "
                      "FROM ticket_images")
SPLIT_CHILD_TABLE_SQL = "SELECT id AS event_id, main_image FROM agenda_events"
EXCLUDE_VALUE_SQL = "SELECT * FROM tickets WHERE status <> 'Cerrado'"
REQUIRE_NON_EMPTY_SQL = "SELECT * FROM tickets WHERE name <> ''"
SINCE_CUTOFF_SQL = "SELECT * FROM ticket_comments WHERE created_at >= TIMESTAMP '2018-01-01 00:00:00'"
FILTER_BY_PARENT_SQL = ("SELECT * FROM ticket_images WHERE ticket_id IN "
                        "(SELECT id FROM tickets WHERE status <> 'Cerrado')")
LINK_TABLE_SQL = ("SELECT n.id AS news_id, n.category_id, c.name FROM news n "
                  "JOIN news_categories c ON n.category_id = c.id")
DEDUPE_BY_KEY_SQL = ("SELECT * FROM ticket_comments "
                     "QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY id) = 1")
CLEAN_LOOKUP_SQL = """
SELECT id, trim(name, ' ') AS name, name_english FROM event_categories
WHERE name IS NOT NULL AND name <> ''
QUALIFY row_number() OVER (PARTITION BY trim(name, ' ') ORDER BY id) = 1
"""
SEQUENCE_NUMBER_SQL = "SELECT *, row_number() OVER (ORDER BY id) AS seq FROM ticket_images"
PREVIEW_ROWS_SQL = "SELECT * FROM news ORDER BY id LIMIT 20"
FILL_NULL_SQL = "SELECT id, COALESCE(district, '7') AS district FROM tickets"
# The district lookup without the default for a missing district.
_RAW_DISTRICT_ID_SQL = DISTRICT_ID_SQL.replace("COALESCE(district, '7')", "district")
RECODE_SQL = (f"SELECT id, {CATEGORY_ID_SQL} AS category_id, {_RAW_DISTRICT_ID_SQL} AS district_id "
              "FROM tickets")
UUID_SLUG_SQL = f"SELECT id, {KEYED_SLUG_SQL.format(scope='construction')} AS slug FROM public_works"
LENIENT_INT_SQL = """
SELECT id,
  TRY_CAST(NULLIF(regexp_extract(district, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1), '') AS INTEGER)
    AS district_number,
  TRY_CAST(NULLIF(regexp_extract(report_id, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1), '') AS INTEGER)
    AS report_number
FROM tickets
"""
TRIM_TEXT_SQL = "SELECT id, trim(name, ' ') AS name FROM news_categories"
PATH_BASENAME_SQL = "SELECT id, regexp_extract(path, '[^/]*$') AS file_name FROM news_media"
REBASE_PATH_SQL = ("SELECT id, 'media/ticket-images/' || regexp_extract(path, '[^/]*$') AS path "
                   "FROM work_images")
NEXT_DAY_DATE_SQL = "SELECT id, CAST(start AS DATE) + 1 AS end_date FROM agenda_events"
LOAD_DATE_SQL = "SELECT id, current_date AS created_at FROM report_types"
JOIN_TEXT_SQL = "SELECT c_custkey, concat_ws(' ', c_name, c_mktsegment) AS name FROM customer"
SCALE_BY_SQL = f"""
SELECT c_custkey, c_nationkey * {STEPS_PER_FLOOR} AS steps, c_acctbal * {CENTS_PER_UNIT} AS cents
FROM customer
"""
FULL_REFRESH_SQL = """
SELECT 'NewsCategory' AS target_table, count(DISTINCT trim(name, ' ')) AS row_count
FROM news_categories WHERE name IS NOT NULL AND name <> ''
UNION ALL
SELECT 'EventCategory', count(DISTINCT trim(name, ' '))
FROM event_categories WHERE name IS NOT NULL AND name <> ''
UNION ALL
SELECT 'ConstructionType', count(DISTINCT trim(name, ' '))
FROM work_types WHERE name IS NOT NULL AND name <> ''
"""
