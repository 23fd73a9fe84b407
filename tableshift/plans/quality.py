"""Checks around a migration: inputs before it, outputs after it.

These reports tell an operator what a migration will drop or orphan, which
keys are hot enough to plan around, and whether every source row is either
loaded or accounted for.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.functions.paths import DEFAULT_PATH_PREFIX, path_basename
from tableshift.functions.slugs import CONSTRUCTION_SCOPE, EVENT_SCOPE, NEWS_SCOPE, uuid_slug
from tableshift.operators import keyed_join, survivor_map
from tableshift.operators.profiling import (
    column_profile,
    count_quantiles,
    duplicate_profile,
    key_shares,
    reference_check,
)
from tableshift.plans.constructions import (
    MIGRATED_CONSTRUCTION_IMAGES_SQL,
    MIGRATED_CONSTRUCTION_TYPES_SQL,
    MIGRATED_CONSTRUCTIONS_SQL,
    migrate_construction_images,
    migrate_construction_types,
    migrate_constructions,
)
from tableshift.plans.events import (
    MIGRATED_EVENT_CATEGORIES_SQL,
    MIGRATED_EVENT_IMAGES_SQL,
    MIGRATED_EVENTS_SQL,
    migrate_event_categories,
    migrate_event_images,
    migrate_events,
)
from tableshift.plans.news import (
    MIGRATED_NEWS_CATEGORIES_SQL,
    MIGRATED_NEWS_IMAGES_SQL,
    MIGRATED_NEWS_SQL,
    NEWS_CATEGORY_LINKS_ONE_PER_NAME_SQL,
    migrate_news,
    migrate_news_categories,
    migrate_news_category_links,
    migrate_news_images,
)
from tableshift.plans.tickets import (
    MIGRATED_TICKET_CATEGORIES_SQL,
    MIGRATED_TICKET_COMMENTS_SQL,
    MIGRATED_TICKET_IMAGES_SQL,
    MIGRATED_TICKETS_SQL,
    migrate_ticket_categories,
    migrate_ticket_comments,
    migrate_ticket_images,
    migrate_tickets,
)
from tableshift.plans.shared import KEYED_SLUG_SQL
from tableshift.sources.catalog import DOMAIN_SOURCES

# Foreign keys of the source schema: child table, column, parent table.
SOURCE_REFERENCES = (
    ("ticket_comments", "ticket_id", "tickets"),
    ("ticket_images", "ticket_id", "tickets"),
    ("news", "category_id", "news_categories"),
    ("news_media", "news_id", "news"),
    ("agenda_events", "category_id", "event_categories"),
    ("public_works", "type_id", "work_types"),
    ("work_images", "construction_id", "public_works"),
)

# Lookup tables that category cleaning deduplicates by name.
LOOKUPS = ("news_categories", "event_categories", "work_types")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def dangling_references(src: Mapping[str, DataFrame]) -> DataFrame:
    """Per source foreign key: rows, NULL keys, and keys matching no parent."""
    parts = []
    for child, column, parent in SOURCE_REFERENCES:
        check = reference_check(src[child], column, src[parent])
        parts.append(check.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            "rows", "null_rows",
            F.col("missing_rows").alias("dangling_rows"),
            F.col("missing_values").alias("dangling_values")))
    return _union(parts)


def skewed_keys(src: Mapping[str, DataFrame], min_share: float = 0.01) -> DataFrame:
    """Per source foreign key, the values held by at least ``min_share`` of rows."""
    parts = []
    for child, column, _ in SOURCE_REFERENCES:
        shares = key_shares(src[child], column, min_share)
        parts.append(shares.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            F.col("key_value").cast("bigint").alias("key_value"), "rows", "share"))
    return _union(parts)


def source_profile(src: Mapping[str, DataFrame], tables=DOMAIN_SOURCES) -> DataFrame:
    """Per column of every source table: rows, NULLs, approximate distinct values."""
    return _union([column_profile(src[t]).select(F.lit(t).alias("table_name"), "*")
                   for t in tables])


def source_duplicates(src: Mapping[str, DataFrame], tables=DOMAIN_SOURCES) -> DataFrame:
    """Per source table: rows, distinct rows, distinct ids, conflicting ids."""
    return _union([duplicate_profile(src[t], "id").select(F.lit(t).alias("table_name"), "*")
                   for t in tables])


def comment_volume_quantiles(comments: DataFrame, quantiles=(0.5, 0.9, 0.99, 1.0)) -> DataFrame:
    """Approximate quantiles of comments per ticket (non-null tickets only)."""
    per_ticket = (comments.where(F.col("ticket_id").isNotNull())
                          .groupBy("ticket_id").agg(F.count(F.lit(1)).alias("n")))
    return count_quantiles(per_ticket, "n", quantiles).withColumnRenamed("value", "comments")


def category_repoint_maps(src: Mapping[str, DataFrame]) -> DataFrame:
    """For every category id with a non-empty name, the id that cleaning keeps."""
    return _union([survivor_map(src[t]).select(F.lit(t).alias("lookup"), "id", "kept_id")
                   for t in LOOKUPS])


def keyed_slugs(src: Mapping[str, DataFrame]) -> DataFrame:
    """The repeatable slug of every article, event and public work."""
    scoped = (("news", NEWS_SCOPE), ("agenda_events", EVENT_SCOPE),
              ("public_works", CONSTRUCTION_SCOPE))
    return _union([src[t].select(F.lit(scope).alias("scope"), "id",
                                 uuid_slug(scope, "id").alias("slug"))
                   for t, scope in scoped])


# Stored media paths of the source schema: table and column.
MEDIA_PATHS = (("ticket_images", "path"), ("news_media", "path"),
               ("agenda_events", "main_image"), ("work_images", "path"))


def media_manifest(src: Mapping[str, DataFrame], path_prefix: str = DEFAULT_PATH_PREFIX) -> DataFrame:
    """Every distinct stored media path, where its file goes, how many rows
    use it, and whether another path lands on the same target file."""
    paths = _union([src[t].select(F.col(c).alias("source_path")) for t, c in MEDIA_PATHS])
    per_path = (paths.where(F.col("source_path").isNotNull())
                     .groupBy("source_path").agg(F.count(F.lit(1)).alias("references"))
                     .withColumn("file_name", path_basename("source_path"))
                     .withColumn("target_path", F.concat(F.lit(path_prefix), F.col("file_name"))))
    per_target = (per_path.groupBy(F.col("target_path").alias("_target"))
                          .agg(F.count(F.lit(1)).alias("_sources")))
    joined = keyed_join(per_path, per_target, "target_path", "_target", "inner")
    return joined.select("source_path", "file_name", "target_path", "references",
                         (F.col("_sources") > 1).alias("shared_target"))


def media_copy_plan(src: Mapping[str, DataFrame], path_prefix: str = DEFAULT_PATH_PREFIX) -> DataFrame:
    """One copy order per target file: which stored path to copy there.

    Several stored paths can land on the same target file name. The path
    used by the most rows wins, the smallest path text breaking ties; the
    plan lists how many distinct paths competed and how many rows use the
    target. Both aggregations reduce map-side, so one very common file name
    costs one row per task.
    """
    paths = _union([src[t].select(F.col(c).alias("source_path")) for t, c in MEDIA_PATHS])
    per_path = (paths.where(F.col("source_path").isNotNull())
                     .groupBy("source_path").agg(F.count(F.lit(1)).alias("references"))
                     .withColumn("target_path",
                                 F.concat(F.lit(path_prefix), path_basename("source_path"))))
    rank = F.struct((-F.col("references")).alias("r"), F.col("source_path").alias("p"))
    return (per_path.groupBy("target_path")
            .agg(F.min_by("source_path", rank).alias("source_path"),
                 F.count(F.lit(1)).alias("candidates"),
                 F.sum("references").cast("bigint").alias("references")))


MEDIA_COPY_PLAN_SQL = """
WITH paths AS (
  SELECT path AS p FROM ticket_images UNION ALL SELECT path FROM news_media
  UNION ALL SELECT main_image FROM agenda_events UNION ALL SELECT path FROM work_images),
per_path AS (
  SELECT p AS source_path, 'media/ticket-images/' || regexp_extract(p, '[^/]*$') AS target_path,
         count(*) AS refs
  FROM paths WHERE p IS NOT NULL GROUP BY p)
SELECT target_path,
       arg_min(source_path, (-refs, source_path)) AS source_path,
       count(*) AS candidates, sum(refs) AS "references"
FROM per_path GROUP BY target_path
"""


def job_outputs(src: Mapping[str, DataFrame], names=None) -> dict[str, tuple[str, DataFrame]]:
    """Each table job's output with the name of its source table (only the
    jobs in ``names``, when given, so unused jobs run none of their checks)."""
    tickets = src["tickets"]
    jobs = {
        "migrate_ticket_categories": ("report_types",
                                      lambda: migrate_ticket_categories(src["report_types"])),
        "migrate_tickets": ("tickets", lambda: migrate_tickets(tickets)),
        "migrate_ticket_comments": ("ticket_comments",
                                    lambda: migrate_ticket_comments(src["ticket_comments"], tickets)),
        "migrate_ticket_images": ("ticket_images",
                                  lambda: migrate_ticket_images(src["ticket_images"], tickets)),
        "migrate_news_categories": ("news_categories",
                                    lambda: migrate_news_categories(src["news_categories"])),
        "migrate_news": ("news", lambda: migrate_news(src["news"])),
        "migrate_news_images": ("news_media", lambda: migrate_news_images(src["news_media"])),
        "migrate_news_category_links": ("news", lambda: migrate_news_category_links(
            src["news"], src["news_categories"])),
        "migrate_event_categories": ("event_categories",
                                     lambda: migrate_event_categories(src["event_categories"])),
        "migrate_events": ("agenda_events", lambda: migrate_events(src["agenda_events"])),
        "migrate_event_images": ("agenda_events",
                                 lambda: migrate_event_images(src["agenda_events"])),
        "migrate_construction_types": ("work_types",
                                       lambda: migrate_construction_types(src["work_types"])),
        "migrate_constructions": ("public_works", lambda: migrate_constructions(src["public_works"])),
        "migrate_construction_images": ("work_images",
                                        lambda: migrate_construction_images(src["work_images"])),
    }
    wanted = jobs if names is None else {n: jobs[n] for n in names}
    return {job: (table, build()) for job, (table, build) in wanted.items()}


def row_reconciliation(src: Mapping[str, DataFrame]) -> DataFrame:
    """Per table job: source rows, output rows and the difference.

    All counts come from one Spark job: every source and every output
    contributes tagged rows to a single union, counted per job.
    """
    parts = []
    for job, (table, output) in job_outputs(src).items():
        tag = [F.lit(job).alias("job"), F.lit(table).alias("source_table")]
        parts.append(src[table].select(*tag, F.lit(1).alias("_src"), F.lit(0).alias("_out")))
        parts.append(output.select(*tag, F.lit(0).alias("_src"), F.lit(1).alias("_out")))
        # A job with an empty source is reported too.
        parts.append(output.sparkSession.range(0, 1, 1, 1).select(*tag, F.lit(0).alias("_src"), F.lit(0).alias("_out")))
    counted = (_union(parts).groupBy("job", "source_table")
               .agg(F.sum("_src").cast("bigint").alias("source_rows"),
                    F.sum("_out").cast("bigint").alias("target_rows")))
    return counted.withColumn("dropped_rows", F.col("source_rows") - F.col("target_rows"))


def target_orphans(src: Mapping[str, DataFrame]) -> DataFrame:
    """Per foreign key of the target schema: job output rows whose parent is
    missing from the parent job's output."""
    needed = {"migrate_ticket_comments", "migrate_ticket_images", "migrate_tickets",
              "migrate_news_images", "migrate_news", "migrate_news_category_links",
              "migrate_news_categories", "migrate_events", "migrate_event_categories",
              "migrate_event_images", "migrate_constructions", "migrate_construction_types",
              "migrate_construction_images"}
    out = {job: df for job, (_, df) in job_outputs(src, needed).items()}
    refs = (
        ("TicketComment", "ticket_id", "Ticket", out["migrate_ticket_comments"], out["migrate_tickets"], "id"),
        ("TicketImage", "ticket_id", "Ticket", out["migrate_ticket_images"], out["migrate_tickets"], "id"),
        ("NewsImage", "news_id", "News", out["migrate_news_images"], out["migrate_news"], "id"),
        ("news_categories__news_category", "newsid", "News",
         out["migrate_news_category_links"], out["migrate_news"], "id"),
        ("news_categories__news_category", "newscategoryid", "NewsCategory",
         out["migrate_news_category_links"], out["migrate_news_categories"], "id"),
        ("Event", "event_category_id", "EventCategory",
         out["migrate_events"], out["migrate_event_categories"], "id"),
        ("EventImage", "event_id", "Event", out["migrate_event_images"], out["migrate_events"], "id"),
        ("Construction", "type_id", "ConstructionType",
         out["migrate_constructions"], out["migrate_construction_types"], "id"),
        ("ConstructionImage", "construction_id", "Construction",
         out["migrate_construction_images"], out["migrate_constructions"], "id"),
    )
    parts = []
    for table, column, parent_table, child, parent, key in refs:
        check = reference_check(child.select(column), column, parent.select(key), key)
        parts.append(check.select(
            F.lit(table).alias("target_table"), F.lit(column).alias("fk_column"),
            F.lit(parent_table).alias("parent_table"), "rows", "null_rows",
            F.col("missing_rows").alias("orphan_rows")))
    return _union(parts)


# Reference SQL over the source tables, registered under their own names.
def _reference_union(template: str) -> str:
    return "\nUNION ALL\n".join(
        template.format(child=child, column=column, parent=parent)
        for child, column, parent in SOURCE_REFERENCES)


DANGLING_REFERENCES_SQL = _reference_union("""
SELECT '{child}' AS child_table, '{column}' AS child_column, count(*) AS rows,
       count(*) FILTER (WHERE c.{column} IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.{column} IS NOT NULL AND p.id IS NULL) AS dangling_rows,
       count(DISTINCT c.{column}) FILTER (WHERE c.{column} IS NOT NULL AND p.id IS NULL)
         AS dangling_values
FROM {child} c LEFT JOIN (SELECT DISTINCT id FROM {parent}) p ON c.{column} = p.id""")

SKEWED_KEYS_SQL = _reference_union("""
SELECT '{child}' AS child_table, '{column}' AS child_column, {column} AS key_value,
       count(*) AS rows, count(*) / (SELECT count(*) FROM {child}) AS share
FROM {child} WHERE {column} IS NOT NULL GROUP BY {column}
HAVING count(*) >= 0.01 * (SELECT count(*) FROM {child})""")

SOURCE_DUPLICATES_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(DISTINCT id) FROM {t}) AS distinct_ids,
       (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT * FROM {t})
                             GROUP BY id HAVING count(*) >= 2)) AS conflicting_ids"""
                                     for t in DOMAIN_SOURCES)

CATEGORY_REPOINT_MAPS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS lookup, id,
       min(id) OVER (PARTITION BY trim(name, ' ')) AS kept_id
FROM {t} WHERE name IS NOT NULL AND name <> ''""" for t in LOOKUPS)

KEYED_SLUGS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{scope}' AS scope, id, {KEYED_SLUG_SQL.format(scope=scope)} AS slug FROM {t}"
    for t, scope in (("news", "news"), ("agenda_events", "event"),
                     ("public_works", "construction")))

MEDIA_MANIFEST_SQL = """
WITH paths AS (
  SELECT path AS p FROM ticket_images UNION ALL SELECT path FROM news_media
  UNION ALL SELECT main_image FROM agenda_events UNION ALL SELECT path FROM work_images),
per_path AS (
  SELECT p AS source_path, regexp_extract(p, '[^/]*$') AS file_name,
         'media/ticket-images/' || regexp_extract(p, '[^/]*$') AS target_path,
         count(*) AS "references"
  FROM paths WHERE p IS NOT NULL GROUP BY p)
SELECT source_path, file_name, target_path, "references",
       count(*) OVER (PARTITION BY target_path) > 1 AS shared_target
FROM per_path
"""

# Every table job's output as a named sub-query, with its source table.
_JOB_SQL = {
    "migrate_ticket_categories": ("report_types", MIGRATED_TICKET_CATEGORIES_SQL),
    "migrate_tickets": ("tickets", MIGRATED_TICKETS_SQL),
    "migrate_ticket_comments": ("ticket_comments", MIGRATED_TICKET_COMMENTS_SQL),
    "migrate_ticket_images": ("ticket_images", MIGRATED_TICKET_IMAGES_SQL),
    "migrate_news_categories": ("news_categories", MIGRATED_NEWS_CATEGORIES_SQL),
    "migrate_news": ("news", MIGRATED_NEWS_SQL),
    "migrate_news_images": ("news_media", MIGRATED_NEWS_IMAGES_SQL),
    "migrate_news_category_links": ("news", NEWS_CATEGORY_LINKS_ONE_PER_NAME_SQL),
    "migrate_event_categories": ("event_categories", MIGRATED_EVENT_CATEGORIES_SQL),
    "migrate_events": ("agenda_events", MIGRATED_EVENTS_SQL),
    "migrate_event_images": ("agenda_events", MIGRATED_EVENT_IMAGES_SQL),
    "migrate_construction_types": ("work_types", MIGRATED_CONSTRUCTION_TYPES_SQL),
    "migrate_constructions": ("public_works", MIGRATED_CONSTRUCTIONS_SQL),
    "migrate_construction_images": ("work_images", MIGRATED_CONSTRUCTION_IMAGES_SQL),
}
JOB_OUTPUTS_SQL = "WITH " + ",\n".join(f"{job} AS ({sql})" for job, (_, sql) in _JOB_SQL.items())

ROW_RECONCILIATION_SQL = JOB_OUTPUTS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{job}' AS job, '{table}' AS source_table, "
    f"(SELECT count(*) FROM {table}) AS source_rows, (SELECT count(*) FROM {job}) AS target_rows, "
    f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM {job}) AS dropped_rows"
    for job, (table, _) in _JOB_SQL.items())

_TARGET_REFERENCES = (
    ("TicketComment", "ticket_id", "Ticket", "migrate_ticket_comments", "migrate_tickets"),
    ("TicketImage", "ticket_id", "Ticket", "migrate_ticket_images", "migrate_tickets"),
    ("NewsImage", "news_id", "News", "migrate_news_images", "migrate_news"),
    ("news_categories__news_category", "newsid", "News", "migrate_news_category_links",
     "migrate_news"),
    ("news_categories__news_category", "newscategoryid", "NewsCategory",
     "migrate_news_category_links", "migrate_news_categories"),
    ("Event", "event_category_id", "EventCategory", "migrate_events", "migrate_event_categories"),
    ("EventImage", "event_id", "Event", "migrate_event_images", "migrate_events"),
    ("Construction", "type_id", "ConstructionType", "migrate_constructions",
     "migrate_construction_types"),
    ("ConstructionImage", "construction_id", "Construction", "migrate_construction_images",
     "migrate_constructions"),
)

TARGET_ORPHANS_SQL = JOB_OUTPUTS_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS target_table, '{column}' AS fk_column, '{parent}' AS parent_table, "
    f"count(*) AS rows, count(*) FILTER (WHERE c.{column} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE c.{column} IS NOT NULL "
    f"AND c.{column} NOT IN (SELECT id FROM {parent_job})) AS orphan_rows "
    f"FROM {child_job} c"
    for table, column, parent, child_job, parent_job in _TARGET_REFERENCES)
