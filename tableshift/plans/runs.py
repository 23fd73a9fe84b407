"""Ready-to-run jobs over a folder of source tables.

Each function takes a session and the folder holding the source tables
(``<folder>/<table>.parquet`` or ``<folder>/<table>/``) and returns a
DataFrame. Jobs that load a target write to a fresh target folder under the
session's shared folder (``spark.checkpoint.dir``) and return what they read
back from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift import streaming
from tableshift.operators import dedupe_copies, preview_rows, sequence_number
from tableshift.plans import constants as C
from tableshift.plans import (
    changes,
    classifier,
    constructions,
    duplicates,
    events,
    news,
    places,
    quality,
    references,
    refresh,
    tickets,
    trial,
)
from tableshift.session import run_folder
from tableshift.sources.catalog import DOMAIN_SOURCES, SourceCatalog
from tableshift.sources.files import path_exists, remove_own_folder
from tableshift.sources.staging import stage_tables
from tableshift.sources.targets import ParquetTarget


def sources(spark: SparkSession, source_dir: str) -> SourceCatalog:
    """The domain source tables of ``source_dir``."""
    return SourceCatalog.parquet(spark, source_dir)


def scratch_target(spark: SparkSession) -> ParquetTarget:
    """A new, empty Parquet target under the shared folder."""
    return ParquetTarget(spark, run_folder(spark, "targets"))


# Ticket domain -----------------------------------------------------------

def migrate_ticket_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report types as ticket categories, dated today, numbered by id."""
    return tickets.migrate_ticket_categories(sources(spark, source_dir)["report_types"])


def migrate_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open, named tickets since the cutoff, with recoded district and category."""
    return tickets.migrate_tickets(sources(spark, source_dir)["tickets"])


def migrate_ticket_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments of open recent tickets, without ids."""
    src = sources(spark, source_dir)
    return tickets.migrate_ticket_comments(src["ticket_comments"], src["tickets"])


def migrate_ticket_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Image records of open tickets since the cutoff, with media columns."""
    src = sources(spark, source_dir)
    return tickets.migrate_ticket_images(src["ticket_images"], src["tickets"])


def ticket_rejection_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets the migration leaves out, with the first rule each fails,
    written to a quarantine table in a fresh target and read back."""
    target = scratch_target(spark)
    tickets.quarantine_rejected_tickets(sources(spark, source_dir)["tickets"], target)
    return target.read(C.TICKET_REJECTION.name)


def unmapped_ticket_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels of migrated tickets that recode to no id, with ticket counts."""
    return tickets.unmapped_ticket_labels(sources(spark, source_dir)["tickets"])


def ticket_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per migrated ticket: migrated comments, images, latest comment time."""
    src = sources(spark, source_dir)
    return tickets.ticket_activity(src["tickets"], src["ticket_comments"], src["ticket_images"])


def fk_clean_ticket_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrated comments whose ticket is in the migrated ticket table."""
    src = sources(spark, source_dir)
    return tickets.comments_of_migrated_tickets(src["ticket_comments"], src["tickets"])


def fk_clean_ticket_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrated ticket images whose ticket is in the migrated ticket table."""
    src = sources(spark, source_dir)
    return tickets.images_of_migrated_tickets(src["ticket_images"], src["tickets"])


def preview_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 tickets with the smallest ids."""
    return preview_rows(sources(spark, source_dir)["tickets"], 20, "id")


def number_ticket_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every comment row numbered 1..N by id, copies included."""
    return sequence_number(sources(spark, source_dir)["ticket_comments"], "seq", "id")


def dedupe_ticket_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per comment id."""
    return dedupe_copies(sources(spark, source_dir)["ticket_comments"], "id")


def open_tickets_source_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets not closed, with the filter pushed into the source scan."""
    return tickets.open_tickets(sources(spark, source_dir)["tickets"])


def parallel_table_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """All comment rows, read as parallel splits of the source files."""
    return sources(spark, source_dir)["ticket_comments"]


# News domain -------------------------------------------------------------

def migrate_news_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """News categories, one per trimmed non-empty name."""
    return news.migrate_news_categories(sources(spark, source_dir)["news_categories"])


def migrate_news(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every article with a repeatable slug and a status from its flag."""
    return news.migrate_news(sources(spark, source_dir)["news"])


def migrate_news_random_slugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every article with a random slug."""
    return news.migrate_news(sources(spark, source_dir)["news"], keyed_slugs=False)


def migrate_news_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every news media record with media columns."""
    return news.migrate_news_images(sources(spark, source_dir)["news_media"])


def migrate_news_category_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article-category links, one per cleaned category name."""
    src = sources(spark, source_dir)
    return news.migrate_news_category_links(src["news"], src["news_categories"])


def migrate_news_category_links_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article-category links, every article's link kept."""
    src = sources(spark, source_dir)
    return news.migrate_news_category_links(src["news"], src["news_categories"],
                                            one_per_name=False)


def fk_clean_news_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrated news images whose article is in the migrated news table."""
    src = sources(spark, source_dir)
    return news.news_images_with_article(src["news_media"], news.migrate_news(src["news"]))


def refresh_news(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the news domain into a fresh target; row counts read back."""
    return _refresh(spark, source_dir, refresh.NEWS)


# Event domain ------------------------------------------------------------

def migrate_event_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event categories, one per trimmed non-empty name."""
    return events.migrate_event_categories(sources(spark, source_dir)["event_categories"])


def migrate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event with a repeatable slug and the next-day end date."""
    return events.migrate_events(sources(spark, source_dir)["agenda_events"])


def migrate_event_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """One image row per event from its main image."""
    return events.migrate_event_images(sources(spark, source_dir)["agenda_events"])


def refresh_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the event domain into a fresh target; row counts read back."""
    return _refresh(spark, source_dir, refresh.EVENTS)


# Public-works domain -----------------------------------------------------

def migrate_construction_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Work types, one per trimmed non-empty name."""
    return constructions.migrate_construction_types(sources(spark, source_dir)["work_types"])


def migrate_constructions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every public work with a repeatable slug and district 5 renumbered."""
    return constructions.migrate_constructions(sources(spark, source_dir)["public_works"])


def migrate_construction_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every work image record with media columns."""
    return constructions.migrate_construction_images(sources(spark, source_dir)["work_images"])


def fk_clean_construction_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrated work images whose work is in the migrated construction table."""
    src = sources(spark, source_dir)
    return constructions.construction_images_with_work(
        src["work_images"], constructions.migrate_constructions(src["public_works"]))


def refresh_constructions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the public-works domain into a fresh target; row counts read back."""
    return _refresh(spark, source_dir, refresh.CONSTRUCTIONS)


def _refresh(spark: SparkSession, source_dir: str, domain: refresh.Domain) -> DataFrame:
    target = scratch_target(spark)
    try:
        counts = refresh.refresh_domain(domain, sources(spark, source_dir), target)
    finally:
        remove_own_folder(spark, target.root)
    return refresh.counts_frame(spark, counts)


# Cross-domain reports ----------------------------------------------------

def category_repoint_maps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category id mapped to the id that cleaning keeps for its name."""
    return quality.category_repoint_maps(sources(spark, source_dir))


def dangling_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and dangling foreign keys of the sources."""
    return quality.dangling_references(sources(spark, source_dir))


def target_orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job output rows whose parent is missing from the parent's output."""
    return quality.target_orphans(sources(spark, source_dir))


def source_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated rows and ids per source table."""
    return quality.source_duplicates(sources(spark, source_dir))


def skewed_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key values holding at least 1% of their child table."""
    return quality.skewed_keys(sources(spark, source_dir))


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, NULL and approximate distinct counts of every source column."""
    return quality.source_profile(sources(spark, source_dir))


def undeclared_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source columns whose values lie in another table's key column."""
    return references.undeclared_references(sources(spark, source_dir))


def comment_volume_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantiles of comments per ticket."""
    return quality.comment_volume_quantiles(sources(spark, source_dir)["ticket_comments"])


def migration_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows against output rows for every table job."""
    return quality.row_reconciliation(sources(spark, source_dir))


def keyed_slug_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The repeatable slug of every article, event and public work."""
    return quality.keyed_slugs(sources(spark, source_dir))


def media_file_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct media paths with target file, use count and name clashes."""
    return quality.media_manifest(sources(spark, source_dir))


def stage_sources_to_parquet(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the twelve domain sources to one Parquet folder each; counts read back."""
    folder = run_folder(spark, "staged-sources")
    try:
        counts = stage_tables(sources(spark, source_dir), folder, DOMAIN_SOURCES)
    finally:
        remove_own_folder(spark, folder)
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


# Loads with key handling -------------------------------------------------

def load_keep_source_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrated tickets loaded twice into a fresh target keeping their ids;
    the table read back."""
    target = scratch_target(spark)
    src = sources(spark, source_dir)
    for _ in range(2):
        target.refresh([refresh.Load(C.TICKET, tickets.migrate_tickets(src["tickets"]))])
    return target.read(C.TICKET.name)


def append_with_generated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Migrated comments appended to a fresh target that generates their ids."""
    target = scratch_target(spark)
    src = sources(spark, source_dir)
    target.append(C.TICKET_COMMENT,
                  tickets.migrate_ticket_comments(src["ticket_comments"], src["tickets"]))
    return target.read(C.TICKET_COMMENT.name)



# Continuous jobs, run until the files present now are processed ----------

def _stream_source(spark: SparkSession, source_dir: str, table: str):
    """The path and schema of a source table for a file stream."""
    return _table_path(spark, source_dir, table), sources(spark, source_dir)[table].schema


def _table_path(spark: SparkSession, source_dir: str, table: str) -> str:
    """A folder to stream from; a single-file table is matched by a glob,
    since a file stream lists a folder or a pattern, not one file."""
    root = source_dir.rstrip("/")
    if path_exists(spark, f"{root}/{table}.parquet"):
        return f"{root}/{{{table}.parquet}}"
    return f"{root}/{table}"


def _stream_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_folder(spark, f"streams/{name}")
    return f"{base}/target", f"{base}/checkpoint"


def stream_ticket_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets migrated from a file stream; the target read back."""
    path, schema = _stream_source(spark, source_dir, "tickets")
    target, checkpoint = _stream_folders(spark, "tickets")
    streaming.stream_tickets(spark, path, schema, target, checkpoint)
    return spark.read.parquet(target)


def stream_ticket_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comments migrated from a file stream against the static tickets."""
    path, schema = _stream_source(spark, source_dir, "ticket_comments")
    target, checkpoint = _stream_folders(spark, "ticket_comments")
    streaming.stream_ticket_comments(spark, path, schema, sources(spark, source_dir)["tickets"],
                                     target, checkpoint)
    return streaming.read_batches(spark, target)


def stream_ticket_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket images migrated from a file stream against the static tickets."""
    path, schema = _stream_source(spark, source_dir, "ticket_images")
    target, checkpoint = _stream_folders(spark, "ticket_images")
    streaming.stream_ticket_images(spark, path, schema, sources(spark, source_dir)["tickets"],
                                   target, checkpoint)
    return streaming.read_batches(spark, target)


def stream_news_images(spark: SparkSession, source_dir: str) -> DataFrame:
    """News images migrated from a file stream."""
    path, schema = _stream_source(spark, source_dir, "news_media")
    target, checkpoint = _stream_folders(spark, "news_media")
    streaming.stream_news_images(spark, path, schema, target, checkpoint)
    return spark.read.parquet(target)


def stream_comment_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comment rows from a file stream, each id emitted once."""
    path, schema = _stream_source(spark, source_dir, "ticket_comments")
    target, checkpoint = _stream_folders(spark, "comment_dedupe")
    streaming.stream_dedupe(spark, path, schema, target, checkpoint)
    return spark.read.parquet(target)


def stream_comment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running per-ticket comment counts from a file stream."""
    path, schema = _stream_source(spark, source_dir, "ticket_comments")
    target, checkpoint = _stream_folders(spark, "comment_counts")
    streaming.stream_comment_counts(spark, path, schema, sources(spark, source_dir)["tickets"],
                                    target, checkpoint)
    return streaming.read_latest_counts(spark, target)


# Further reports and variants ---------------------------------------------

def duplicate_report_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of migrated tickets that repeat a report at the same spot."""
    return duplicates.duplicate_report_groups(sources(spark, source_dir)["tickets"])


def ticket_category_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """A proposed category for each migrated ticket whose label maps to none."""
    src = sources(spark, source_dir)
    return classifier.propose_categories(src["tickets"], src["ticket_comments"])


def migrate_events_repointed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events whose category points at the category that cleaning keeps."""
    src = sources(spark, source_dir)
    return events.migrate_events_repointed(src["agenda_events"], src["event_categories"])


def migrate_constructions_repointed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Public works whose type points at the type that cleaning keeps."""
    src = sources(spark, source_dir)
    return constructions.migrate_constructions_repointed(src["public_works"], src["work_types"])


def media_copy_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each target media file, the stored path to copy there."""
    return quality.media_copy_plan(sources(spark, source_dir))


def comment_rejection_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comment rows the migration leaves out, with the first rule each fails."""
    src = sources(spark, source_dir)
    return tickets.comment_rejections(src["ticket_comments"], src["tickets"])


def image_rejection_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket image rows the migration leaves out, with the first rule each fails."""
    src = sources(spark, source_dir)
    return tickets.image_rejections(src["ticket_images"], src["tickets"])


# The log of ticket changes ------------------------------------------------

def _ticket_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return SourceCatalog.parquet(spark, source_dir, ["ticket_changes"])["ticket_changes"]


def target_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets on which the loaded table differs from what the log of changes
    would give now, with the columns that differ."""
    src = sources(spark, source_dir)["tickets"]
    current = changes.current_tickets(src, _ticket_changes(spark, source_dir))
    return changes.table_drift(tickets.migrate_tickets(src), tickets.migrate_tickets(current))


def sync_ticket_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load tickets, comments and images, then update all three from the log of
    changes; the rows each ticket has in the target."""
    target, src = scratch_target(spark), sources(spark, source_dir)
    target.refresh([refresh.Load(t, refresh.JOBS[t](src)) for t in (C.TICKET, C.TICKET_COMMENT, C.TICKET_IMAGE)])
    changes.sync_tickets(target, _ticket_changes(spark, source_dir), src["ticket_comments"], src["ticket_images"])
    return changes.loaded_rows_per_ticket(target)


def stream_ticket_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the tickets, then merge the log of changes as a stream; the ticket
    table read back."""
    target = scratch_target(spark)
    refresh.load_table(C.TICKET.name, sources(spark, source_dir), target)
    _, checkpoint = _stream_folders(spark, "ticket_changes")
    streaming.stream_ticket_changes(spark, _table_path(spark, source_dir, "ticket_changes"),
                                    _ticket_changes(spark, source_dir).schema, target, checkpoint)
    return target.read(C.TICKET.name)


def ticket_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The status every ticket had from one nightly run to another, recorded
    year half by year half."""
    target, log = scratch_target(spark), _ticket_changes(spark, source_dir)
    changes.record_first_load(target, sources(spark, source_dir)["tickets"])
    half = F.expr("struct(year(changed_at) as year, quarter(changed_at) > 2 as second)")
    for row in log.select(half.alias("half")).distinct().orderBy("half").collect():
        changes.record_runs(target, log.where((F.year("changed_at") == row.half.year)
                                              & ((F.quarter("changed_at") > 2) == row.half.second)))
    return target.read(C.TICKET_STATUS_HISTORY.name)


def ticket_sla_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """When tickets were closed after the first load, and whether in time."""
    src = sources(spark, source_dir)
    return changes.service_times(src["tickets"], _ticket_changes(spark, source_dir), src["report_types"])


def ticket_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open tickets of each category day by day, with those that came and went."""
    return changes.backlog_by_day(sources(spark, source_dir)["tickets"], _ticket_changes(spark, source_dir))


def trial_source_copy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy a small part of all source tables, a folder each, and count what the
    copies hold of each id."""
    folder = run_folder(spark, "trial-sources")
    stage_tables(trial.trial_tables(sources(spark, source_dir)), folder)
    copies = SourceCatalog.parquet(spark, folder)
    return reduce(DataFrame.unionByName, [
        copies[name].groupBy("id").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "id", "rows")
        for name in copies])


# Places -------------------------------------------------------------------

def ticket_district_proposals(spark: SparkSession, source_dir: str) -> DataFrame:
    """A district for each migrated ticket without a known one, from the nearest that has one."""
    return places.propose_districts(sources(spark, source_dir)["tickets"])


def ticket_hot_spots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected areas in which reports concentrate."""
    return places.ticket_hot_spots(sources(spark, source_dir)["tickets"])


def events_near_public_works(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each event near public works under way at the time, the nearest of them."""
    src = sources(spark, source_dir)
    return places.events_near_works(src["agenda_events"], src["public_works"])
