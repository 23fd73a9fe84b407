"""News domain: categories, articles, images, and the article-category links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.functions.expressions import recode, trim_text
from tableshift.functions.slugs import NEWS_SCOPE, uuid_slug
from tableshift.operators import copy_columns, dedupe_by_key, drop_columns, filter_by_parent, link_table, set_constants
from tableshift.plans.constants import LANGUAGE, NEWS_STATUS
from tableshift.plans.shared import (
    AUDIT,
    KEYED_SLUG_SQL,
    MEDIA_COLUMNS_SQL,
    MIGRATED_LOOKUP_SQL,
    migrate_image_records,
    migrate_lookup,
)


def migrate_news_categories(categories: DataFrame) -> DataFrame:
    """News categories cleaned to one row per trimmed, non-empty name."""
    return migrate_lookup(categories)


def migrate_news(news: DataFrame, keyed_slugs: bool = True) -> DataFrame:
    """Every article, with a slug, an excerpt, a status and audit fields.

    The slug is repeatable (derived from the id) unless ``keyed_slugs`` is
    false, in which case each run draws random ones. ``status_id`` comes
    from the published flag; ``published_at`` is the creation time even for
    drafts.
    """
    slug = uuid_slug(NEWS_SCOPE, "id") if keyed_slugs else uuid_slug()
    out = drop_columns(news, "content_english", "main_image", "category_id", "title_english")
    out = out.withColumns({"slug": slug})
    out = copy_columns(out, {"excerpt": "title"})
    out = out.withColumn("status_id", recode("published", NEWS_STATUS, fallback="cast"))
    out = copy_columns(out, {"published_at": "created_at"})
    out = drop_columns(out, "published")
    return set_constants(out, {**AUDIT, "language_code": LANGUAGE})


def migrate_news_images(media: DataFrame) -> DataFrame:
    """Every news media record as a target image row; nothing is filtered."""
    return migrate_image_records(media)


def migrate_news_category_links(news: DataFrame, categories: DataFrame,
                                one_per_name: bool = True) -> DataFrame:
    """The article-to-category link table (``newsid``, ``newscategoryid``).

    Articles pair with the category of their ``category_id``; NULL and
    unknown ids give no pair, nor do categories with a NULL or empty raw
    name. With ``one_per_name`` only one pair per trimmed category name is
    kept, the smallest (``newscategoryid``, ``newsid``), matching the links
    that existing targets already hold; without it every pair stays.
    """
    pairs = link_table(
        news.select(F.col("id").alias("newsid"), "category_id"),
        categories.select("id", "name"),
        "category_id", "id",
        columns=["newsid", F.col("category_id").alias("newscategoryid"), "name"])
    pairs = pairs.where(F.col("name").isNotNull() & (F.col("name") != F.lit("")))
    if one_per_name:
        pairs = dedupe_by_key(pairs.withColumn("name", trim_text("name")), "name",
                              ["newscategoryid", "newsid"])
    return pairs.select("newsid", "newscategoryid")


def news_images_with_article(media: DataFrame, news: DataFrame) -> DataFrame:
    """Migrated news images whose article is in the migrated news table."""
    return filter_by_parent(migrate_news_images(media), news, "news_id")


MIGRATED_NEWS_SQL = f"""
SELECT id, title, content, created_at,
       {KEYED_SLUG_SQL.format(scope='news')} AS slug,
       title AS excerpt,
       CASE published WHEN true THEN 7 WHEN false THEN 1 END AS status_id,
       created_at AS published_at, 1 AS created_by, 1 AS updated_by, 'es' AS language_code
FROM news
"""

MIGRATED_NEWS_CATEGORIES_SQL = MIGRATED_LOOKUP_SQL.format(table="news_categories")

NEWS_CATEGORY_LINKS_ALL_SQL = """
SELECT n.id AS newsid, c.id AS newscategoryid
FROM news n JOIN news_categories c ON n.category_id = c.id
WHERE c.name IS NOT NULL AND c.name <> ''
"""

NEWS_CATEGORY_LINKS_ONE_PER_NAME_SQL = """
SELECT newsid, newscategoryid FROM (
  SELECT n.id AS newsid, c.id AS newscategoryid,
         row_number() OVER (PARTITION BY trim(c.name, ' ') ORDER BY c.id, n.id) AS rn
  FROM news n JOIN news_categories c ON n.category_id = c.id
  WHERE c.name IS NOT NULL AND c.name <> '')
WHERE rn = 1
"""

MIGRATED_NEWS_IMAGES_SQL = f"""
SELECT news_id, {MEDIA_COLUMNS_SQL.format(p='path')}, 1 AS created_by, 1 AS updated_by
FROM news_media
"""

NEWS_IMAGES_WITH_ARTICLE_SQL = f"""
SELECT news_id, {MEDIA_COLUMNS_SQL.format(p='path')}, 1 AS created_by, 1 AS updated_by
FROM news_media WHERE news_id IN (SELECT id FROM news)
"""
