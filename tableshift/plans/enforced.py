"""Loading all domains into a target that enforces its foreign keys.

Categories that cleaning discards are replaced by the one it keeps, and rows whose
parent isn't migrated go to a quarantine table with the reference they break. All
tables, the quarantine included, become current together or not at all.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.operators import filter_by_parent, keyed_join, survivor_map
from tableshift.plans import constants as C
from tableshift.plans.news import NEWS_CATEGORY_LINKS_ALL_SQL, migrate_news_category_links
from tableshift.plans.quality import CATEGORY_REPOINT_MAPS_SQL, JOB_OUTPUTS_SQL
from tableshift.plans.refresh import DOMAINS, JOBS, MigrationError
from tableshift.sources.schemas import check_sources
from tableshift.sources.targets import Load, TargetTable

QUARANTINE = TargetTable("LoadQuarantine", key=None)
# Table: its category column and the lookup that category cleaning deduplicates.
CATEGORIES = {
    C.EVENT: ("event_category_id", "event_categories"),
    C.CONSTRUCTION: ("type_id", "work_types"),
    C.NEWS_CATEGORY_LINK: ("newscategoryid", "news_categories"),
}
# Table: its foreign key and the table that must hold it.
PARENTS = {
    C.TICKET_COMMENT: ("ticket_id", C.TICKET),
    C.TICKET_IMAGE: ("ticket_id", C.TICKET),
    C.NEWS_IMAGE: ("news_id", C.NEWS),
    C.CONSTRUCTION_IMAGE: ("construction_id", C.CONSTRUCTION),
}
_REPORT = "target_table string, loaded bigint, repointed bigint, cleared bigint, set_aside bigint"


def _repointed(rows: DataFrame, column: str, kept: DataFrame) -> DataFrame:
    """``rows`` with the kept id in place of each category id (NULL if there is none)."""
    moved = keyed_join(rows, kept, column, "id", "left").withColumn(column, F.col("kept_id"))
    return moved.select(rows.columns)


def _moves(table: TargetTable, rows: DataFrame, column: str, kept: DataFrame) -> DataFrame:
    """How many category ids change or become NULL, from the number of rows of each."""
    each = rows.groupBy(F.col(column).alias("old")).agg(F.count("*").alias("n")).where("old is not null")
    new = F.col("kept_id")
    return keyed_join(each, kept, "old", "id", "left").agg(
        F.sum(F.when(new != F.col("old"), F.col("n"))).alias("repointed"),
        F.sum(F.when(new.isNull(), F.col("n"))).alias("cleared")).withColumn("table", F.lit(table.name))


def load_with_enforced_keys(src: Mapping[str, DataFrame], target) -> DataFrame:
    """Load the tables of all four domains so that every reference holds.

    Returns for each table how many rows it holds afterwards (``loaded``), how many
    had their category id replaced (``repointed``) or emptied (``cleared``), and how
    many are in quarantine (``set_aside``).
    """
    check_sources(src, dict.fromkeys(name for domain in DOMAINS for name in domain.sources))
    jobs = JOBS | {C.NEWS_CATEGORY_LINK: lambda s, _: migrate_news_category_links(
        s["news"], s["news_categories"], one_per_name=False)}
    try:
        rows = {table: jobs[table](src, None) for domain in DOMAINS for table in reversed(domain.clear_order)}
        moves, aside = [], []
        for table, (column, lookup) in CATEGORIES.items():
            kept = survivor_map(src[lookup])
            moves.append(_moves(table, rows[table], column, kept))
            rows[table] = _repointed(rows[table], column, kept)
        for table, (column, parent) in PARENTS.items():
            every, ids = rows[table], rows[parent].select("id")
            rows[table] = filter_by_parent(every, ids, column)
            aside.append(keyed_join(every, ids, column, "id", "left_anti").select(
                F.lit(table.name).alias("target_table"), F.lit(column).alias("fk_column"),
                F.lit(parent.name).alias("parent_table"), F.col(column).cast("bigint").alias("missing_id"),
                F.to_json(F.struct(*every.columns)).alias("row")))
        changed = {r.table: r for r in reduce(DataFrame.unionByName, moves).collect()}
        # The tables of each domain are listed parents first.
        loads = [Load(table, frame) for table, frame in rows.items()]
        loaded = target.refresh([*loads, Load(QUARANTINE, reduce(DataFrame.unionByName, aside))])
    except Exception as exc:
        raise MigrationError("load with enforced keys", exc) from exc
    quarantined = dict(target.read(QUARANTINE.name).groupBy("target_table").count().collect())
    report = [(t.name, loaded[t.name], *((changed[t.name][c] or 0) if t.name in changed else 0 for c in ("repointed", "cleared")),
               quarantined.get(t.name, 0)) for t in rows]
    return target.spark.createDataFrame(report, _REPORT)


# Reference SQL -----------------------------------------------------------

def _report_sql(job: str, table: TargetTable, parent_job: str | None) -> str:
    repointed = cleared = "0"
    if table in CATEGORIES:
        column, lookup = CATEGORIES[table]
        joined = f"FROM {job} j LEFT JOIN maps m ON m.lookup = '{lookup}' AND m.id = j.{column}"
        repointed = f"(SELECT count(*) {joined} WHERE m.kept_id <> j.{column})"
        cleared = f"(SELECT count(*) {joined} WHERE m.kept_id IS NULL AND j.{column} IS NOT NULL)"
    kept = f"coalesce({PARENTS[table][0]} IN (SELECT id FROM {parent_job}), false)" if parent_job else "true"
    return (f"SELECT '{table.name}' AS target_table, count(*) FILTER (WHERE {kept}) AS loaded, {repointed} AS repointed, "
            f"{cleared} AS cleared, count(*) FILTER (WHERE NOT {kept}) AS set_aside FROM {job}")


_JOB_TABLES = {
    "migrate_ticket_categories": C.TICKET_CATEGORY, "migrate_tickets": C.TICKET,
    "migrate_ticket_comments": C.TICKET_COMMENT, "migrate_ticket_images": C.TICKET_IMAGE,
    "migrate_news_categories": C.NEWS_CATEGORY, "migrate_news": C.NEWS, "migrate_news_images": C.NEWS_IMAGE,
    "all_links": C.NEWS_CATEGORY_LINK, "migrate_event_categories": C.EVENT_CATEGORY, "migrate_events": C.EVENT,
    "migrate_event_images": C.EVENT_IMAGE, "migrate_construction_types": C.CONSTRUCTION_TYPE,
    "migrate_constructions": C.CONSTRUCTION, "migrate_construction_images": C.CONSTRUCTION_IMAGE,
}
_JOB_OF = {table: job for job, table in _JOB_TABLES.items()}
# Without the departments, which no other table refers to.
ENFORCED_KEYS_SQL = (f"{JOB_OUTPUTS_SQL}, all_links AS ({NEWS_CATEGORY_LINKS_ALL_SQL}), maps AS ({CATEGORY_REPOINT_MAPS_SQL})\n"
                     + "\nUNION ALL\n".join(_report_sql(job, table, _JOB_OF[PARENTS[table][1]] if table in PARENTS else None)
                                            for job, table in _JOB_TABLES.items()))
