"""Domain refreshes: replace a group of related target tables as one unit.

A refresh checks its sources' columns, builds every job's DataFrame, and
hands them to the target in load order (parents first). The target replaces
all of them at once or none, so a failing job or a stop leaves it as it was,
and a rerun never duplicates rows. Each refresh returns the row count of every loaded table,
read back from the target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableshift.plans import constants as C
from tableshift.plans.accounts import migrate_agents, migrate_roles, migrate_users
from tableshift.plans.constructions import (
    migrate_construction_images,
    migrate_construction_types,
    migrate_constructions,
)
from tableshift.plans.events import migrate_event_categories, migrate_event_images, migrate_events
from tableshift.plans.news import (
    migrate_news,
    migrate_news_categories,
    migrate_news_category_links,
    migrate_news_images,
)
from tableshift.plans.tickets import (
    comments_of_migrated_tickets,
    images_of_migrated_tickets,
    migrate_departments,
    migrate_ticket_categories,
    migrate_ticket_comments,
    migrate_ticket_images,
    migrate_tickets,
)
from tableshift.plans import constructions as constructions_sql
from tableshift.plans import events as events_sql
from tableshift.plans import news as news_sql
from tableshift.plans import tickets as tickets_sql
from tableshift.sources.schemas import check_sources
from tableshift.sources.targets import Load, TargetTable

COUNTS_SCHEMA = "target_table string, row_count bigint"


class MigrationError(RuntimeError):
    """A job of a migration failed; ``job`` names it."""

    def __init__(self, job: str, cause: BaseException):
        super().__init__(f"{job} failed: {cause}")
        self.job = job
        self.cause = cause


@dataclass(frozen=True)
class Domain:
    """A group of target tables that are cleared and reloaded together."""

    name: str
    sources: tuple[str, ...]
    clear_order: tuple[TargetTable, ...]
    build: Callable[..., list[Load]]
    optional_clear: tuple[TargetTable, ...] = ()


# What each target table is loaded with, from the source tables.
JOBS: dict[TargetTable, Callable[..., DataFrame]] = {
    C.TICKET_CATEGORY: lambda src, as_of=None: migrate_ticket_categories(src["report_types"], as_of),
    C.TICKET: lambda src, as_of=None: migrate_tickets(src["tickets"]),
    C.TICKET_COMMENT: lambda src, as_of=None: migrate_ticket_comments(src["ticket_comments"], src["tickets"]),
    C.DEPARTMENT: lambda src, as_of=None: migrate_departments(src["departments"]),
    C.TICKET_IMAGE: lambda src, as_of=None: migrate_ticket_images(src["ticket_images"], src["tickets"]),
    C.NEWS_CATEGORY: lambda src, as_of=None: migrate_news_categories(src["news_categories"]),
    C.NEWS: lambda src, as_of=None: migrate_news(src["news"]),
    C.NEWS_IMAGE: lambda src, as_of=None: migrate_news_images(src["news_media"]),
    C.NEWS_CATEGORY_LINK: lambda src, as_of=None: migrate_news_category_links(src["news"], src["news_categories"]),
    C.EVENT_CATEGORY: lambda src, as_of=None: migrate_event_categories(src["event_categories"]),
    C.EVENT: lambda src, as_of=None: migrate_events(src["agenda_events"]),
    C.EVENT_IMAGE: lambda src, as_of=None: migrate_event_images(src["agenda_events"]),
    C.CONSTRUCTION_TYPE: lambda src, as_of=None: migrate_construction_types(src["work_types"]),
    C.CONSTRUCTION: lambda src, as_of=None: migrate_constructions(src["public_works"]),
    C.CONSTRUCTION_IMAGE: lambda src, as_of=None: migrate_construction_images(src["work_images"]),
    C.AGENT: lambda src, as_of=None: migrate_agents(src["agents"]),
    C.ROLE: lambda src, as_of=None: migrate_roles(src["roles"]),
    C.USER: lambda src, as_of=None: migrate_users(src["users"]),
}
# Account tables also hold rows of the target's own, so they are never cleared.
APPENDED = (C.AGENT, C.ROLE, C.USER)


def _loads(*tables: TargetTable, **other_jobs: Callable[..., DataFrame]) -> Callable[..., list[Load]]:
    """The loads of ``tables``; ``other_jobs`` replace those of tables by name."""
    def build(src: Mapping[str, DataFrame], as_of=None) -> list[Load]:
        return [Load(t, other_jobs.get(t.name, JOBS[t])(src, as_of)) for t in tables]
    return build


_TICKET_TABLES = (C.TICKET_CATEGORY, C.TICKET, C.TICKET_COMMENT, C.DEPARTMENT, C.TICKET_IMAGE)

TICKETS = Domain(
    "tickets", ("report_types", "tickets", "ticket_comments", "departments", "ticket_images"),
    (C.DEPARTMENT, C.TICKET_IMAGE, C.TICKET_COMMENT, C.TICKET, C.TICKET_CATEGORY),
    _loads(*_TICKET_TABLES))
# The ticket domain for targets that enforce foreign keys: comments and
# images of tickets that are not migrated are left out instead of orphaned.
TICKETS_FK_CLEAN = Domain(
    "tickets_fk_clean", TICKETS.sources, TICKETS.clear_order, _loads(
        *_TICKET_TABLES,
        TicketComment=lambda src, _: comments_of_migrated_tickets(src["ticket_comments"], src["tickets"]),
        TicketImage=lambda src, _: images_of_migrated_tickets(src["ticket_images"], src["tickets"])))
NEWS = Domain(
    "news", ("news_categories", "news", "news_media"),
    (C.NEWS_CATEGORY_LINK, C.NEWS_IMAGE, C.NEWS, C.NEWS_CATEGORY),
    _loads(C.NEWS_CATEGORY, C.NEWS, C.NEWS_IMAGE, C.NEWS_CATEGORY_LINK))
EVENTS = Domain(
    "events", ("event_categories", "agenda_events"),
    (C.EVENT_IMAGE, C.EVENT, C.EVENT_CATEGORY),
    _loads(C.EVENT_CATEGORY, C.EVENT, C.EVENT_IMAGE), optional_clear=(C.EVENT_COMMENT,))
CONSTRUCTIONS = Domain(
    "constructions", ("work_types", "public_works", "work_images"),
    (C.CONSTRUCTION_IMAGE, C.CONSTRUCTION, C.CONSTRUCTION_TYPE),
    _loads(C.CONSTRUCTION_TYPE, C.CONSTRUCTION, C.CONSTRUCTION_IMAGE), optional_clear=(C.CONSTRUCTION_COMMENT,))

DOMAINS = (TICKETS, NEWS, EVENTS, CONSTRUCTIONS)
ACCOUNT_SOURCES = ("agents", "roles", "users")


def counts_frame(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """A small report of (target_table, row_count) rows."""
    return spark.createDataFrame([(t, int(n)) for t, n in counts.items()], COUNTS_SCHEMA)


def refresh_domain(domain: Domain, sources: Mapping[str, DataFrame], target,
                   also_clear: Sequence[str] = (), as_of=None,
                   checked: bool = False) -> dict[str, int]:
    """Clear and reload one domain; return each loaded table's row count.

    ``also_clear`` may name the domain's optional tables (such as a comment
    table that is not migrated) to be emptied as well.
    """
    if not checked:
        check_sources(sources, domain.sources)
    allowed = {t.name for t in domain.optional_clear}
    unknown = set(also_clear) - allowed
    if unknown:
        raise ValueError(f"{domain.name} cannot clear {sorted(unknown)}")
    try:
        loads = domain.build(sources, as_of=as_of)
        return full_refresh(loads, target, also_clear)
    except Exception as exc:
        raise MigrationError(f"refresh_{domain.name}", exc) from exc


def load_table(name: str, sources: Mapping[str, DataFrame], target, as_of=None) -> int:
    """Run the job of one target table alone and return the table's row count.

    The table's rows are replaced, those of account tables are added to. No
    other table changes.
    """
    tables = {table.name: table for table in JOBS}
    if name not in tables:
        raise ValueError(f"no job loads {name!r}; there are {sorted(tables)}")
    table = tables[name]
    try:
        rows = JOBS[table](sources, as_of)
        if table in APPENDED:
            target.append(table, rows)
        else:
            target.refresh([Load(table, rows)])
    except Exception as exc:
        raise MigrationError(f"load of {name}", exc) from exc
    return target.row_count(name)


def load_tables(loads: Sequence[Load], target, tries: int = 4) -> dict[str, int]:
    """Load tables one by one and return their row counts, read back.

    Spark repeats a writing task that fails, and takes the rows of the attempt
    that succeeded. If the whole load of a table fails, the table stays as it was
    and the load runs again, ``tries`` times at most.
    """
    for load in loads:
        for left in reversed(range(tries)):
            try:
                target.refresh([load])
                break
            except Exception as exc:
                if not left:
                    raise MigrationError(f"load of {load.table.name}", exc) from exc
    return target.row_counts(load.table.name for load in loads)


def full_refresh(tables: Sequence[Load], sink, also_clear: Sequence[str] = ()) -> dict[str, int]:
    """Replace the rows of related tables (given parents first) as one unit,
    keeping their definitions, so a rerun adds no duplicates."""
    return sink.refresh(list(tables), clear_first=list(also_clear))


def refresh_tickets(source: Mapping[str, DataFrame], sink, as_of=None) -> dict[str, int]:
    """Ticket categories, tickets, comments, departments and ticket images."""
    return refresh_domain(TICKETS, source, sink, as_of=as_of)


def refresh_tickets_fk_clean(source: Mapping[str, DataFrame], sink, as_of=None) -> dict[str, int]:
    """The ticket refresh keeping only comments and images of migrated tickets."""
    return refresh_domain(TICKETS_FK_CLEAN, source, sink, as_of=as_of)


def refresh_news(source: Mapping[str, DataFrame], sink) -> dict[str, int]:
    """News categories, articles, images and the article-category links."""
    return refresh_domain(NEWS, source, sink)


def refresh_events(source: Mapping[str, DataFrame], sink,
                   also_clear: Sequence[str] = ()) -> dict[str, int]:
    """Event categories, events and event images (and EventComment if named)."""
    return refresh_domain(EVENTS, source, sink, also_clear)


def refresh_constructions(source: Mapping[str, DataFrame], sink,
                          also_clear: Sequence[str] = ()) -> dict[str, int]:
    """Work types, works and work images (and ConstructionComment if named)."""
    return refresh_domain(CONSTRUCTIONS, source, sink, also_clear)


def refresh(domain: Domain, spark: SparkSession, sources: Mapping[str, DataFrame], target,
            also_clear: Sequence[str] = (), as_of=None) -> DataFrame:
    """:func:`refresh_domain` returning its counts as a DataFrame."""
    return counts_frame(spark, refresh_domain(domain, sources, target, also_clear, as_of))


def migrate_accounts(sources: Mapping[str, DataFrame], target,
                     checked: bool = False) -> dict[str, int]:
    """Append agents, roles and users without clearing; return the row
    count each target table holds afterwards."""
    if not checked:
        check_sources(sources, ACCOUNT_SOURCES)
    jobs = ((C.AGENT, migrate_agents, "agents"), (C.ROLE, migrate_roles, "roles"),
            (C.USER, migrate_users, "users"))
    for table, job, source in jobs:
        try:
            target.append(table, job(sources[source]))
        except Exception as exc:
            raise MigrationError(job.__name__, exc) from exc
    return target.row_counts(t.name for t, _, _ in jobs)


def migrate_everything(sources, target, as_of=None,
                       domains: Sequence[Domain] = DOMAINS,
                       with_accounts: bool = True) -> dict[str, int]:
    """The whole migration in one session: the domain refreshes in order,
    then the account appends.

    Every source is checked before any target is cleared. Sources read by
    several jobs are kept for the run so each is read once. The run stops
    at the first failing job with a :class:`MigrationError` naming it.
    """
    needed = [name for d in domains for name in d.sources]
    if with_accounts:
        needed += list(ACCOUNT_SOURCES)
    check_sources(sources, dict.fromkeys(needed))
    shared = [name for name in dict.fromkeys(needed) if needed.count(name) > 1]
    shared += [name for name in ("tickets", "news", "news_categories", "agenda_events") if name in needed]
    share = getattr(sources, "share", None)
    if share is not None:
        share(dict.fromkeys(shared))
    try:
        counts: dict[str, int] = {}
        for domain in domains:
            counts.update(refresh_domain(domain, sources, target, as_of=as_of, checked=True))
        if with_accounts:
            counts.update(migrate_accounts(sources, target, checked=True))
        return counts
    finally:
        release = getattr(sources, "release", None)
        if release is not None:
            release()


def _count_sql(rows: tuple[tuple[str, str], ...]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{table}' AS target_table, count(*) AS row_count "
                                f"FROM ({sql})" for table, sql in rows)


# Reference SQL: each refreshed table holds exactly its job's output rows.
TICKET_DOMAIN_COUNTS = (
    ("TicketCategory", tickets_sql.MIGRATED_TICKET_CATEGORIES_SQL),
    ("Ticket", tickets_sql.MIGRATED_TICKETS_SQL),
    ("TicketComment", tickets_sql.MIGRATED_TICKET_COMMENTS_SQL),
    ("TicketImage", tickets_sql.MIGRATED_TICKET_IMAGES_SQL),
)
TICKET_FK_CLEAN_DOMAIN_COUNTS = (
    ("TicketCategory", tickets_sql.MIGRATED_TICKET_CATEGORIES_SQL),
    ("Ticket", tickets_sql.MIGRATED_TICKETS_SQL),
    ("TicketComment", tickets_sql.FK_CLEAN_TICKET_COMMENTS_SQL),
    ("TicketImage", tickets_sql.FK_CLEAN_TICKET_IMAGES_SQL),
)
NEWS_DOMAIN_COUNTS = (
    ("NewsCategory", news_sql.MIGRATED_NEWS_CATEGORIES_SQL),
    ("News", news_sql.MIGRATED_NEWS_SQL),
    ("NewsImage", news_sql.MIGRATED_NEWS_IMAGES_SQL),
    ("news_categories__news_category", news_sql.NEWS_CATEGORY_LINKS_ONE_PER_NAME_SQL),
)
EVENT_DOMAIN_COUNTS = (
    ("EventCategory", events_sql.MIGRATED_EVENT_CATEGORIES_SQL),
    ("Event", events_sql.MIGRATED_EVENTS_SQL),
    ("EventImage", events_sql.MIGRATED_EVENT_IMAGES_SQL),
)
CONSTRUCTION_DOMAIN_COUNTS = (
    ("ConstructionType", constructions_sql.MIGRATED_CONSTRUCTION_TYPES_SQL),
    ("Construction", constructions_sql.MIGRATED_CONSTRUCTIONS_SQL),
    ("ConstructionImage", constructions_sql.MIGRATED_CONSTRUCTION_IMAGES_SQL),
)
NEWS_REFRESH_COUNTS_SQL = _count_sql(NEWS_DOMAIN_COUNTS)
EVENT_REFRESH_COUNTS_SQL = _count_sql(EVENT_DOMAIN_COUNTS)
CONSTRUCTION_REFRESH_COUNTS_SQL = _count_sql(CONSTRUCTION_DOMAIN_COUNTS)

# Row count of every domain source table.
SOURCE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in (
        "report_types", "tickets", "ticket_comments", "ticket_images", "news", "news_media",
        "news_categories", "agenda_events", "event_categories", "public_works", "work_images",
        "work_types"))
