"""Public-works domain: work types, works, and their images."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tableshift.functions.expressions import recode
from tableshift.functions.slugs import CONSTRUCTION_SCOPE, uuid_slug
from tableshift.operators import copy_columns, drop_columns, filter_by_parent, rename_columns, set_constants
from tableshift.plans.constants import CONSTRUCTION_DISTRICTS, LANGUAGE, PUBLISHED_STATUS
from tableshift.plans.events import repoint_to_survivors
from tableshift.plans.shared import (
    AUDIT,
    KEYED_SLUG_SQL,
    MEDIA_COLUMNS_SQL,
    MIGRATED_LOOKUP_SQL,
    migrate_image_records,
    migrate_lookup,
)


def migrate_construction_types(types: DataFrame) -> DataFrame:
    """Work types cleaned to one row per trimmed, non-empty name."""
    return migrate_lookup(types)


def migrate_constructions(works: DataFrame, keyed_slugs: bool = True) -> DataFrame:
    """Every public work, published, with a slug and district 5 renumbered."""
    slug = uuid_slug(CONSTRUCTION_SCOPE, "id") if keyed_slugs else uuid_slug()
    out = works.withColumn("district_id", recode("district_id", CONSTRUCTION_DISTRICTS,
                                                 fallback="cast"))
    out = drop_columns(out, "description_english", "main_image", "status", "investment_english",
                       "price", "name_english")
    out = rename_columns(out, {"lat": "latitude", "lng": "longitude",
                               "start": "started_at", "end": "ended_at"})
    out = copy_columns(out.withColumn("slug", slug), {"excerpt": "name"})
    out = set_constants(out, {"language_code": LANGUAGE})
    out = copy_columns(out, {"published_at": "created_at"})
    return set_constants(out, {"status_id": PUBLISHED_STATUS, **AUDIT})


def migrate_construction_images(images: DataFrame) -> DataFrame:
    """Every public-work image record as a target image row; no filter."""
    return migrate_image_records(images)


def construction_images_with_work(images: DataFrame, works: DataFrame) -> DataFrame:
    """Migrated work images whose work is in the migrated construction table."""
    return filter_by_parent(migrate_construction_images(images), works, "construction_id")


MIGRATED_CONSTRUCTION_TYPES_SQL = MIGRATED_LOOKUP_SQL.format(table="work_types")

MIGRATED_CONSTRUCTIONS_SQL = f"""
SELECT id, name, type_id, CASE WHEN district_id = 5 THEN 6 ELSE district_id END AS district_id,
       lat AS latitude, lng AS longitude, start AS started_at, "end" AS ended_at,
       description, investment, created_at,
       {KEYED_SLUG_SQL.format(scope='construction')} AS slug, name AS excerpt,
       'es' AS language_code, created_at AS published_at, 7 AS status_id,
       1 AS created_by, 1 AS updated_by
FROM public_works
"""

MIGRATED_CONSTRUCTION_IMAGES_SQL = f"""
SELECT construction_id, {MEDIA_COLUMNS_SQL.format(p='path')}, 1 AS created_by, 1 AS updated_by
FROM work_images
"""

CONSTRUCTION_IMAGES_WITH_WORK_SQL = f"""
SELECT construction_id, {MEDIA_COLUMNS_SQL.format(p='path')}, 1 AS created_by, 1 AS updated_by
FROM work_images WHERE construction_id IN (SELECT id FROM public_works)
"""


def migrate_constructions_repointed(works: DataFrame, types: DataFrame) -> DataFrame:
    """:func:`migrate_constructions` with each work's type repointed to the
    type that the type migration keeps (NULL when it keeps none)."""
    return repoint_to_survivors(migrate_constructions(works), "type_id", types)


MIGRATED_CONSTRUCTIONS_REPOINTED_SQL = f"""
WITH w AS ({MIGRATED_CONSTRUCTIONS_SQL}),
kept AS (
  SELECT id AS old_id, min(id) OVER (PARTITION BY trim(name, ' ')) AS kept_id
  FROM work_types WHERE name IS NOT NULL AND name <> '')
SELECT w.id, w.name, kept.kept_id AS type_id, w.district_id, w.latitude, w.longitude,
       w.started_at, w.ended_at, w.description, w.investment, w.created_at, w.slug, w.excerpt,
       w.language_code, w.published_at, w.status_id, w.created_by, w.updated_by
FROM w LEFT JOIN kept ON w.type_id = kept.old_id
"""
