"""Jobs over the log of ticket changes, on small made-up rows."""

import datetime as dt

import pytest

from tableshift.plans import changes, refresh
from tableshift.plans import constants as C
from tableshift.plans.tickets import migrate_tickets
from tableshift.sources.targets import ParquetTarget

VALUES = "name string, status string, district string, report_id string, lat double, lng double, created_at timestamp_ntz"
OLD = dt.datetime(2019, 1, 1)


def at(day, hour=0):
    return dt.datetime(2025, 1, day, hour)


def row(status, name="a", lat=1.0, label="Baches"):
    return name, status, "Distrito 1", label, lat, 2.0, OLD


@pytest.fixture(scope="module")
def tickets(spark):
    rows = [(1, *row("Abierto")), (2, *row("Cerrado")), (3, *row("Abierto")), (4, *row("Abierto", lat=float("nan"))),
            (5, *row(None))]
    return spark.createDataFrame(rows, f"id bigint, {VALUES}")


@pytest.fixture(scope="module")
def log(spark):
    """Ticket 1 is edited, 2 reopened, 3 closed (an older change comes later), 4 saved as it was, 6 new."""
    rows = [(10, 1, *row("Abierto", "b", None), at(2)), (11, 2, *row("Abierto"), at(2, 5)), (12, 2, *row("Cerrado"), at(2, 5)),
            (13, 2, *row("Pendiente"), at(3)), (15, 3, *row("Cerrado"), at(5)), (15, 3, *row("Cerrado"), at(5)),
            (14, 3, *row("Abierto", "late"), at(4)), (16, 4, *row("Abierto", lat=float("nan")), at(1)),
            (17, 6, *row("Cerrado", label="x"), at(1)), (18, 6, *row("Cerrado"), at(1, 9))]
    return spark.createDataFrame(rows, f"id bigint, ticket_id bigint, {VALUES}, changed_at timestamp_ntz")


def by_id(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_drift_names_the_columns_that_differ(tickets, log):
    drift = changes.table_drift(migrate_tickets(tickets), migrate_tickets(changes.current_tickets(tickets, log)))
    assert by_id(drift) == [(1, "changed", ["latitude", "name"]), (2, "missing", []), (3, "extra", [])]


def test_merged_batches_end_alike_in_any_order(spark, tickets, log, scratch):
    want = by_id(migrate_tickets(changes.current_tickets(tickets, log)))
    assert [r[0] for r in want] == [1, 2, 4]
    days = [log.where(f"day(changed_at) = {d}") for d in (5, 4, 1, 3, 2, 5)]
    for name, batches in (("mixed", days), ("whole", [log, log.where("false"), log])):
        target = ParquetTarget(spark, f"{scratch}/{name}", ids_per_bucket=2)
        target.overwrite(C.TICKET, migrate_tickets(tickets))
        for batch in batches:
            changes.merge_changes(target, batch)
        assert str(by_id(target.read("Ticket"))) == str(want)  # as text, NaN equals NaN


def test_a_closed_ticket_takes_its_children_along(spark, tickets, log, scratch):
    comments = spark.createDataFrame([(i, t, "n", OLD) for i, t in enumerate([1, 2, 2, 3, 4, None, 9])],
                                     "id bigint, ticket_id bigint, note string, created_at timestamp_ntz")
    images = spark.createDataFrame([(1, 3, "a/b.jpg", OLD), (2, 2, "a/c.jpg", OLD), (2, 2, "a/c.jpg", OLD)],
                                   "id bigint, ticket_id bigint, path string, created_at timestamp_ntz")
    target, src = ParquetTarget(spark, f"{scratch}/sync"), {"tickets": tickets, "ticket_comments": comments, "ticket_images": images}
    for table in (C.TICKET, C.TICKET_COMMENT, C.TICKET_IMAGE):
        refresh.load_table(table.name, src, target)
    assert by_id(changes.loaded_rows_per_ticket(target)) == [(1, True, 1, 0), (3, True, 1, 1), (4, True, 1, 0)]
    assert changes.sync_tickets(target, log, comments, images) == ["Ticket", "TicketComment", "TicketImage"]
    assert by_id(changes.loaded_rows_per_ticket(target)) == [(1, True, 1, 0), (2, True, 2, 2), (4, True, 1, 0)]
    ids = [r.id for r in target.read("TicketComment").collect()]
    assert len(set(ids)) == len(ids) == 4
    assert changes.sync_tickets(target, log, comments, images) == []


def test_status_history_grows_run_by_run(spark, tickets, log, scratch):
    want = [(1, "Abierto", None, None), (2, "Cerrado", None, dt.date(2025, 1, 4)), (2, "Pendiente", dt.date(2025, 1, 4), None),
            (3, "Abierto", None, dt.date(2025, 1, 6)), (3, "Cerrado", dt.date(2025, 1, 6), None), (4, "Abierto", None, None),
            (5, None, None, None), (6, "Cerrado", dt.date(2025, 1, 2), None)]
    for name, days in (("nightly", [1, 2, 2, 3, 4, 5]), ("once", [None, None])):
        target = ParquetTarget(spark, f"{scratch}/history-{name}", ids_per_bucket=3)
        changes.record_first_load(target, tickets)
        for day in days:
            changes.record_runs(target, log if day is None else log.where(f"day(changed_at) = {day}"))
        assert by_id(target.read("TicketStatusHistory")) == sorted(want, key=str)


def test_service_times(spark, tickets, log):
    types = spark.createDataFrame([(2, "Baches", 1), (1, "Baches", None), (3, "x", 5)], "id bigint, name string, sla int")
    got = changes.service_times(tickets, log, types)
    assert by_id(got) == [(3, at(5), None, None), (6, at(1), None, None)]
    got = changes.service_times(tickets, log, types.where("id = 2"))
    assert by_id(got) == [(3, at(5), OLD + dt.timedelta(hours=1), True), (6, at(1), OLD + dt.timedelta(hours=1), True)]


def test_one_table_is_loaded_alone(spark, scratch):
    target = ParquetTarget(spark, f"{scratch}/single")
    src = {"roles": spark.createDataFrame([(1, "r", True)], "id bigint, name string, can_admin boolean"),
           "news_categories": spark.createDataFrame([(1, " a "), (2, "a")], "id bigint, name string")}
    assert [refresh.load_table("Role", src, target) for _ in range(2)] == [1, 2]
    assert [refresh.load_table("NewsCategory", src, target) for _ in range(2)] == [1, 1]
    assert target.row_count("Role") == 2 and not target.exists("News")
    with pytest.raises(ValueError, match="no job loads"):
        refresh.load_table("Nothing", src, target)
