"""Calendar-event domain: categories, events, and each event's main image."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.functions.expressions import next_day_date
from tableshift.functions.slugs import EVENT_SCOPE, uuid_slug
from tableshift.operators import (
    copy_columns,
    drop_columns,
    keyed_join,
    rename_columns,
    set_constants,
    split_child_table,
    survivor_map,
)
from tableshift.plans.constants import LANGUAGE, PUBLISHED_STATUS
from tableshift.plans.shared import (
    AUDIT,
    KEYED_SLUG_SQL,
    MEDIA_COLUMNS_SQL,
    MIGRATED_LOOKUP_SQL,
    media_metadata,
    migrate_lookup,
)


def migrate_event_categories(categories: DataFrame) -> DataFrame:
    """Event categories cleaned to one row per trimmed, non-empty name."""
    return migrate_lookup(categories)


def migrate_events(events: DataFrame, keyed_slugs: bool = True) -> DataFrame:
    """Every event, published, with a slug and an end date of the next day.

    The source end time is discarded: ``end_date`` is the wall-clock date
    after ``start`` (midnight advances too). Category ids are carried over
    as they are, without repointing discarded duplicate categories.
    """
    slug = uuid_slug(EVENT_SCOPE, "id") if keyed_slugs else uuid_slug()
    out = events.withColumn("end", next_day_date("start"))
    out = drop_columns(out, "description_english_text", "main_image", "price", "name_english")
    out = rename_columns(out, {
        "start": "start_date", "end": "end_date", "category_id": "event_category_id",
        "lat": "latitude", "lng": "longitude"})
    out = copy_columns(out.withColumn("slug", slug), {"excerpt": "name"})
    out = set_constants(out, {"language_code": LANGUAGE})
    out = copy_columns(out, {"published_at": "created_at"})
    return set_constants(out, {"status_id": PUBLISHED_STATUS, **AUDIT})


def migrate_event_images(events: DataFrame) -> DataFrame:
    """One image row per event, from its main image, keyed by ``event_id``.

    Events without an image still give a row, with NULL media names. Only
    the event id and creation time are kept from the event.
    """
    child = split_child_table(events.select("id", "created_at", "main_image"), "id", "event_id")
    return set_constants(media_metadata(child, "main_image"), AUDIT)


MIGRATED_EVENT_CATEGORIES_SQL = MIGRATED_LOOKUP_SQL.format(table="event_categories")

MIGRATED_EVENTS_SQL = f"""
SELECT id, name, category_id AS event_category_id, start AS start_date,
       CAST(start AS DATE) + 1 AS end_date, lat AS latitude, lng AS longitude,
       state, route, country, neighborhood, postal_code, location, description, created_at,
       {KEYED_SLUG_SQL.format(scope='event')} AS slug, name AS excerpt, 'es' AS language_code,
       created_at AS published_at, 7 AS status_id, 1 AS created_by, 1 AS updated_by
FROM agenda_events
"""

MIGRATED_EVENT_IMAGES_SQL = f"""
SELECT id AS event_id, created_at, {MEDIA_COLUMNS_SQL.format(p='main_image')},
       1 AS created_by, 1 AS updated_by
FROM agenda_events
"""


def repoint_to_survivors(rows: DataFrame, column: str, categories: DataFrame) -> DataFrame:
    """Point ``column`` at the category id that cleaning keeps for its name.

    A reference to a discarded duplicate moves to the surviving id; a
    reference to a category that cleaning drops (empty name) or that does
    not exist becomes NULL, so a target that enforces the key accepts every
    row. The map has one row per category, so it is joined with the same
    size check and hot-key handling as any lookup.
    """
    survivors = survivor_map(categories).withColumnRenamed("id", "_old")
    joined = keyed_join(rows.withColumn("_ref", F.col(column)), survivors, "_ref", "_old", "left")
    return joined.withColumn(column, F.col("kept_id")).drop("_ref", "kept_id")


def migrate_events_repointed(events: DataFrame, categories: DataFrame) -> DataFrame:
    """:func:`migrate_events` with each event's category repointed to the
    category that the category migration keeps."""
    return repoint_to_survivors(migrate_events(events), "event_category_id", categories)


MIGRATED_EVENTS_REPOINTED_SQL = f"""
WITH e AS ({MIGRATED_EVENTS_SQL}),
kept AS (
  SELECT id AS old_id, min(id) OVER (PARTITION BY trim(name, ' ')) AS kept_id
  FROM event_categories WHERE name IS NOT NULL AND name <> '')
SELECT e.id, e.name, kept.kept_id AS event_category_id, e.start_date, e.end_date, e.latitude,
       e.longitude, e.state, e.route, e.country, e.neighborhood, e.postal_code, e.location,
       e.description, e.created_at, e.slug, e.excerpt, e.language_code, e.published_at,
       e.status_id, e.created_by, e.updated_by
FROM e LEFT JOIN kept ON e.event_category_id = kept.old_id
"""
