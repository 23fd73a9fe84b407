"""Job building blocks shared by several domains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableshift.functions.paths import media_columns
from tableshift.operators import clean_lookup, drop_columns, set_constants
from tableshift.plans.constants import LANGUAGE, SYSTEM_USER

AUDIT = {"created_by": SYSTEM_USER, "updated_by": SYSTEM_USER}
AUDIT_SPANISH = {**AUDIT, "language_code": LANGUAGE}


def media_metadata(df: DataFrame, path_col: str = "path", **prefixes) -> DataFrame:
    """Replace ``path_col`` by the seven media columns derived from it.

    The other columns keep their places; the media columns follow them.
    """
    derived = media_columns(path_col, **prefixes)
    keep = [c for c in df.columns if c != path_col and c not in derived]
    return df.select(*keep, *[expr.alias(name) for name, expr in derived.items()])


def migrate_image_records(media: DataFrame, drop: Sequence[str] = ("id",)) -> DataFrame:
    """Image rows of any domain: media columns from ``path``, audit, no id.

    Every row gives one row; nothing is filtered, and no file bytes move.
    """
    out = media_metadata(drop_columns(media, *drop), "path")
    return set_constants(out, AUDIT)


def migrate_lookup(categories: DataFrame) -> DataFrame:
    """A category lookup: non-empty names, trimmed, one row per name.

    The row with the lowest id wins for each trimmed name; the English name
    is dropped and audit and language fields are added.
    """
    cleaned = clean_lookup(categories, "name", "id")
    return set_constants(drop_columns(cleaned, "name_english"), AUDIT_SPANISH)


# Version 5 UUID of 'scope:id' in the URL name-space, in DuckDB's dialect.
KEYED_SLUG_SQL = """(SELECT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3)
        || '-' || translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab')
        || substr(h, 18, 3) || '-' || substr(h, 21, 12)
   FROM (SELECT sha1(unhex('6ba7b8119dad11d180b400c04fd430c8')
                     || encode('{scope}:' || CAST(id AS VARCHAR))) AS h))"""

# One row per trimmed, non-empty category name, the lowest id winning.
MIGRATED_LOOKUP_SQL = """
SELECT id, trim(name, ' ') AS name, 1 AS created_by, 1 AS updated_by, 'es' AS language_code
FROM {table}
WHERE name IS NOT NULL AND name <> ''
QUALIFY row_number() OVER (PARTITION BY trim(name, ' ') ORDER BY id) = 1
"""

# Media columns of one image row from the stored path {p}, in DuckDB's dialect.
MEDIA_COLUMNS_SQL = """'media/ticket-images/' || regexp_extract({p}, '[^/]*$') AS path,
       regexp_extract({p}, '[^/]*$') AS cdn_id, regexp_extract({p}, '[^/]*$') AS file_name,
       regexp_extract({p}, '[^/]*$') AS url_external_cdn,
       'ticket-images/' || regexp_extract({p}, '[^/]*$') AS url,
       'image/jpeg' AS mime_type, '7bit' AS encoding"""
