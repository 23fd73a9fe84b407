"""Loads into targets that enforce keys, and loads that fail part-way."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableshift.plans import changes, enforced, refresh
from tableshift.plans import constants as C
from tableshift.plans.runs import sources
from tableshift.sources.targets import Load, ParquetTarget
from tests.support import compare, data_dir, duck_for


def test_references_hold_after_loading(spark, scratch):
    folder = data_dir("odd")
    departments = spark.createDataFrame([(1, "a")], "id bigint, name string")
    src = sources(spark, folder).with_tables(departments=departments)
    target = ParquetTarget(spark, f"{scratch}/target")
    report = enforced.load_with_enforced_keys(src, target)
    assert compare(report.where("target_table <> 'Department'"), duck_for(folder), enforced.ENFORCED_KEYS_SQL) is None
    for table, (column, parent) in enforced.PARENTS.items():
        orphans = target.read(table.name).select(column).join(
            target.read(parent.name).select("id"), F.col(column) == F.col("id"), "left_anti")
        assert orphans.isEmpty()
    for table, (column, lookup) in enforced.CATEGORIES.items():
        kept = {r.id for r in target.read({"event_categories": "EventCategory", "work_types": "ConstructionType",
                                           "news_categories": "NewsCategory"}[lookup]).select("id").collect()}
        assert {r[0] for r in target.read(table.name).select(column).distinct().collect()} <= kept | {None}
    quarantine = target.read("LoadQuarantine")
    aside = sum(r.set_aside for r in report.collect())
    assert quarantine.count() == aside > 0 and quarantine.where("fk_column is null or row is null").isEmpty()

    # A failing job leaves everything as it was.
    broken = src.with_tables(work_images=src["work_images"].withColumn("path", F.raise_error(F.lit("broken")).cast("string")))
    before = target.path("Ticket")
    with pytest.raises(refresh.MigrationError):
        enforced.load_with_enforced_keys(broken, target)
    assert target.path("Ticket") == before


class Failing(ParquetTarget):
    """A target whose first loads stop after writing."""
    left = 2

    def _switch(self, folders):
        if self.left:
            self.left -= 1
            raise RuntimeError("stopped")
        super()._switch(folders)


def test_failed_loads_run_again(spark, scratch):
    rows = spark.createDataFrame([(5, "a"), (5, "a"), (6, None)], "ticket_id bigint, comment string")
    target = Failing(spark, f"{scratch}/target")
    assert refresh.load_tables([Load(C.TICKET_COMMENT, rows), Load(C.NEWS, rows.limit(0))], target) == {"TicketComment": 3, "News": 0}
    loaded = target.read("TicketComment").collect()
    assert Counter((r.ticket_id, r.comment) for r in loaded) == {(5, "a"): 2, (6, None): 1} and len({r.id for r in loaded}) == 3
    target.left = 2
    with pytest.raises(refresh.MigrationError):
        refresh.load_tables([Load(C.TICKET_COMMENT, rows)], target, tries=2)


def test_backlog_follows_each_ticket(spark):
    def at(day, hour=12):
        return dt.datetime(2025, 1, day, hour)

    tickets = spark.createDataFrame(
        [(1, "Abierto", "Baches"), (2, "Cerrado", "Baches"), (3, None, "Baches"), (4, "Abierto", "Otro")],
        "id bigint, status string, report_id string")
    log = [(1, 1, "Cerrado", "Baches", at(2)), (2, 1, "Abierto", "Baches", at(2, 13)),  # closed and reopened in a day
           (3, 2, "Abierto", "Baches", at(2)), (4, 2, "Abierto", "Semáforo", at(4)),     # moves to another category
           (5, 9, "Abierto", None, at(4)), (5, 9, "Abierto", None, at(4)), (0, 1, "Cerrado", "Baches", at(1))]
    history = spark.createDataFrame(log, "id bigint, ticket_id bigint, status string, report_id string, changed_at timestamp_ntz")
    got = {(r.day.day, r.category_id): tuple(r)[2:] for r in changes.backlog_by_day(tickets, history).collect()}
    assert got == {
        (1, 10): (0, 0, 1), (2, 10): (2, 2, 0), (3, 10): (2, 0, 0), (4, 10): (1, 0, 1),
        (1, None): (1, 0, 0), (2, None): (1, 0, 0), (3, None): (1, 0, 0), (4, None): (2, 1, 0),
        (1, 2): (0, 0, 0), (2, 2): (0, 0, 0), (3, 2): (0, 0, 0), (4, 2): (1, 1, 0)}
    assert changes.backlog_by_day(tickets, history.limit(0)).collect() == []
