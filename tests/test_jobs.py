import datetime as dt
from collections import Counter

from tableshift.plans.accounts import migrate_agents, migrate_roles, migrate_users, user_display_names
from tableshift.plans.constructions import migrate_constructions
from tableshift.plans.events import migrate_event_images, migrate_events
from tableshift.plans.news import migrate_news, migrate_news_categories, migrate_news_category_links
from tableshift.plans.shared import migrate_image_records
from tableshift.plans.tickets import (
    REJECTION_REASONS,
    migrate_ticket_categories,
    migrate_ticket_comments,
    migrate_ticket_images,
    migrate_tickets,
    ticket_rejections,
    unmapped_ticket_labels,
)

TICKET_SCHEMA = ("id bigint, name string, status string, district string, report_id string, "
                 "lat double, lng double, created_at timestamp_ntz")
D2019 = dt.datetime(2019, 5, 1)
CUT = dt.datetime(2018, 1, 1)


def ticket(i, name="Bache", status="Abierto", district="Distrito 1", report="Baches", at=D2019):
    return (i, name, status, district, report, 1.0, 2.0, at)


def test_ticket_filters_and_recodes(spark):
    data = [ticket(1, status="Cerrado"), ticket(2, status=None), ticket(3, status="cerrado"),
            ticket(4, name=""), ticket(5, name=None), ticket(6, name=" "),
            ticket(7, district=None), ticket(8, district="Distrito 6"), ticket(9, district="3.7"),
            ticket(10, district=""), ticket(11, report="Semaforo"), ticket(12, report="5"),
            ticket(13, report=None), ticket(14, at=CUT), ticket(15, at=dt.datetime(2017, 12, 31)),
            ticket(16, at=None), ticket(17, report="Semáforo")]
    out = {r.id: r for r in migrate_tickets(spark.createDataFrame(data, TICKET_SCHEMA)).collect()}
    assert sorted(out) == [3, 6, 7, 8, 9, 10, 11, 12, 13, 14, 17]
    assert (out[7].district_id, out[8].district_id, out[9].district_id, out[10].district_id) == (7, 19, 3, None)
    assert (out[11].category_id, out[12].category_id, out[13].category_id, out[17].category_id) == (None, 5, None, 2)
    r = out[3]
    assert (r.latitude, r.longitude, r.created_by, r.updated_by, r.status_id, r.agent_id) == (1.0, 2.0, 1, 1, 1, 1)
    assert "status" not in r.asDict()


def test_rejections_cover_every_left_out_ticket(spark):
    data = [ticket(1, status="Cerrado"), ticket(2, status=None, name=""), ticket(4, name=""),
            ticket(16, at=None), ticket(15, at=dt.datetime(2017, 12, 31)), ticket(20)]
    df = spark.createDataFrame(data, TICKET_SCHEMA)
    got = {r.id: r.reason for r in ticket_rejections(df).collect()}
    assert set(got.values()) <= set(REJECTION_REASONS)
    assert got == {1: "status_closed", 2: "status_missing", 4: "name_missing",
                   16: "created_missing", 15: "before_cutoff"}
    kept = {r.id for r in migrate_tickets(df).collect()}
    assert kept | set(got) == {1, 2, 4, 15, 16, 20} and not kept & set(got)


def test_unmapped_labels(spark):
    data = [ticket(1, district="Distrito 21"), ticket(2, district="Distrito 21", report=None),
            ticket(3, report="Otro"), ticket(4, district=None)]
    got = Counter({(r.source_column, r.label): r.tickets
                   for r in unmapped_ticket_labels(spark.createDataFrame(data, TICKET_SCHEMA)).collect()})
    assert got == Counter({("district", "Distrito 21"): 2, ("report_id", None): 1, ("report_id", "Otro"): 1})


def test_children_follow_the_source_ticket(spark):
    tickets = spark.createDataFrame([
        ticket(1, at=CUT),                                # kept ticket, but exactly at the cutoff
        ticket(2, name="", at=D2019),                     # unnamed: ticket dropped
        ticket(3, at=dt.datetime(2017, 6, 1)),            # old ticket
        ticket(4, status="Cerrado")], TICKET_SCHEMA)
    comments = spark.createDataFrame([
        (10, 1, "late", D2019), (11, 2, "n", D2019), (12, 2, "n", D2019), (11, 2, "n", D2019),
        (13, None, "x", D2019), (14, 99, "x", D2019), (15, 4, "x", D2019),
        (16, 2, "old", dt.datetime(2017, 1, 1))],
        "id bigint, ticket_id bigint, note string, created_at timestamp_ntz")
    got = migrate_ticket_comments(comments, tickets)
    assert got.columns == ["ticket_id", "comment", "created_at", "created_by", "updated_by"]
    assert Counter(r.ticket_id for r in got.collect()) == Counter({2: 3})
    images = spark.createDataFrame([(1, 3, "up/a.jpg", D2019), (2, 4, "up/b.jpg", D2019),
                                    (3, 3, None, D2019), (4, 3, "x.png", dt.datetime(2017, 1, 1))],
                                   "id bigint, ticket_id bigint, path string, created_at timestamp_ntz")
    out = migrate_ticket_images(images, tickets).collect()
    assert sorted((r.ticket_id, r.file_name) for r in out if r.file_name) == [(3, "a.jpg")]
    assert len(out) == 2


def test_image_records_from_every_path_shape(spark):
    media = spark.createDataFrame([(1, 5, "a/b.png"), (2, 5, "b"), (3, None, "a/"), (4, -1, "a/b?x=1"),
                                   (5, 6, None)], "id bigint, news_id bigint, path string")
    out = migrate_image_records(media).collect()
    assert [r.file_name for r in out] == ["b.png", "b", "", "b?x=1", None]
    assert [r.path for r in out][:2] == ["media/ticket-images/b.png", "media/ticket-images/b"]
    assert out[0].asDict().keys() == {"news_id", "path", "cdn_id", "file_name", "url_external_cdn", "url",
                                      "mime_type", "encoding", "created_by", "updated_by"}


def test_lookup_and_links(spark):
    cats = spark.createDataFrame([(1, " Arte ", "x"), (2, "Arte", "x"), (3, "arte", "x"), (4, "", "x"),
                                  (5, "  ", "x"), (6, None, "x")], "id bigint, name string, name_english string")
    got = {(r.id, r.name) for r in migrate_news_categories(cats).collect()}
    assert got == {(1, "Arte"), (3, "arte"), (5, "")}
    news = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, None), (14, 6), (15, 4)],
                                 "id bigint, category_id bigint")
    one = {(r.newsid, r.newscategoryid) for r in migrate_news_category_links(news, cats).collect()}
    assert one == {(10, 1)}
    every = {(r.newsid, r.newscategoryid) for r in
             migrate_news_category_links(news, cats, one_per_name=False).collect()}
    assert every == {(10, 1), (11, 1), (12, 2)}


def test_news_status_slug_and_dates(spark):
    news = spark.createDataFrame(
        [(1, "T", "C", "u", "u", "u", 3, True, D2019), (2, "T", "C", None, None, None, None, False, D2019),
         (3, None, None, None, None, None, None, None, D2019)],
        "id bigint, title string, content string, title_english string, content_english string, "
        "main_image string, category_id bigint, published boolean, created_at timestamp_ntz")
    out = {r.id: r for r in migrate_news(news).collect()}
    assert [out[i].status_id for i in (1, 2, 3)] == [7, 1, None]
    assert out[1].slug == "67536329-b08b-5fe6-9647-0cfae64c3034"
    assert out[2].published_at == D2019 and out[3].excerpt is None
    assert set(out[1].asDict()) == {"id", "title", "content", "created_at", "slug", "excerpt", "status_id",
                                    "published_at", "created_by", "updated_by", "language_code"}


EVENT_SCHEMA = ("id bigint, name string, category_id bigint, start timestamp_ntz, end timestamp_ntz, "
                "lat double, lng double, price double, main_image string, name_english string, "
                "description_english_text string, state string, route string, country string, "
                "neighborhood string, postal_code string, location string, description string, "
                "created_at timestamp_ntz")


def test_events_and_their_images(spark):
    starts = [dt.datetime(2020, 2, 28, 23, 30), dt.datetime(2020, 12, 31, 0, 0), None]
    data = [(i + 1, f"E{i}", 5, s, dt.datetime(2020, 1, 1), 1.0, 2.0, 3.0, img, "u", "u", "s", "r", "c",
             "n", "p", "l", "d", D2019)
            for i, (s, img) in enumerate(zip(starts, ["up/x/1.jpg", None, "2.jpg"]))]
    events = spark.createDataFrame(data, EVENT_SCHEMA)
    out = {r.id: r for r in migrate_events(events).collect()}
    assert [out[i].end_date for i in (1, 2, 3)] == [dt.date(2020, 2, 29), dt.date(2021, 1, 1), None]
    assert out[1].slug == "d3eafa10-a745-5597-94cb-39521449a60e" and out[1].event_category_id == 5
    assert out[1].status_id == 7 and "price" not in out[1].asDict() and "end" not in out[1].asDict()
    images = migrate_event_images(events)
    assert images.columns[:2] == ["event_id", "created_at"] and images.count() == 3
    assert sorted((r.event_id, r.file_name) for r in images.collect() if r.file_name) == [(1, "1.jpg"), (3, "2.jpg")]


def test_constructions_recode_one_district(spark):
    data = [(i, f"O{i}", 1, d, "s", 1.0, 2.0, D2019, D2019, 9.0, "u", "d", "u", "1.000", "u", "u", D2019)
            for i, d in enumerate([5, 6, 7, None, 0])]
    works = spark.createDataFrame(data, (
        "id bigint, name string, type_id bigint, district_id int, status string, lat double, lng double, "
        "start timestamp_ntz, end timestamp_ntz, price double, name_english string, description string, "
        "description_english string, investment string, investment_english string, main_image string, "
        "created_at timestamp_ntz"))
    out = migrate_constructions(works)
    assert [r.district_id for r in out.orderBy("id").collect()] == [6, 6, 7, None, 0]
    assert dict(out.dtypes)["district_id"] == "int"
    assert "status" not in out.columns and "started_at" in out.columns and "ended_at" in out.columns


def test_ticket_categories_order_by_id(spark):
    types = spark.createDataFrame([(30, "c", "e", 1, 4), (10, "a", "e", 1, 5), (20, None, "e", 1, 6)],
                                  "id bigint, name string, name_english string, agent_id bigint, sla int")
    out = {r.id: r for r in migrate_ticket_categories(types, as_of="2024-05-01").collect()}
    assert {i: out[i].order for i in out} == {10: 1, 20: 2, 30: 3}
    assert out[10].created_at == dt.date(2024, 5, 1) and out[10].sla_time_amount == 5
    assert out[20].name is None and out[10].sla_time_period == "hours"


def test_accounts(spark):
    # Made-up account rows for the test; the secrets are placeholders.
    users = spark.createDataFrame([(1, "ana", 2, 1, "k", "t", "ip", D2019, "ip", "keep")],
                                  "id bigint, username string, role_id bigint, status int, auth_key string, "
                                  "access_token string, logged_in_ip string, logged_in_at timestamp_ntz, "
                                  "created_ip string, unknown string")
    u = migrate_users(users).first().asDict()
    assert u == {"username": "ana", "is_active": 1, "unknown": "keep", "first_name": " ", "last_name": " ",
                 "created_by": 0, "updated_by": 0}
    roles = spark.createDataFrame([(0, "admin", True)], "id bigint, name string, can_admin boolean")
    assert migrate_roles(roles).first().asDict() == {"name": "admin", "is_admin": True, "created_by": 1}
    agents = spark.createDataFrame([(1, "a", 2, "p", "e", 3)],
                                   "id bigint, name string, department_id bigint, phone_number string, "
                                   "extension string, created_by int")
    assert migrate_agents(agents).columns == ["name", "created_by"]
    people = spark.createDataFrame([(1, "a", "b", 2), (2, None, "b", None), (3, None, None, 1)],
                                   "id bigint, first_name string, second_name string, floor int")
    got = [(r.name, r.steps_to_desk) for r in user_display_names(people, 10).orderBy("id").collect()]
    assert got == [("a b", 20), ("b", None), ("", 10)]


def test_results_do_not_depend_on_how_inputs_are_split(spark):
    from tableshift.operators.profiling import reference_check
    from tableshift.plans import duplicates, news, runs
    from tests.support import data_dir

    src = runs.sources(spark, data_dir())
    split = {name: src[name].repartition(7) for name in
             ("tickets", "ticket_comments", "ticket_images", "news", "news_categories")}
    one = {name: src[name].coalesce(1) for name in split}

    def outputs(tables):
        return {
            "comments": migrate_ticket_comments(tables["ticket_comments"], tables["tickets"]),
            "images": migrate_ticket_images(tables["ticket_images"], tables["tickets"]),
            "links": news.migrate_news_category_links(tables["news"], tables["news_categories"]),
            "groups": duplicates.duplicate_report_groups(tables["tickets"]),
            "dangling": reference_check(tables["ticket_comments"], "ticket_id", tables["tickets"]),
        }

    a, b = outputs(split), outputs(one)
    for name in a:
        assert Counter(tuple(r) for r in a[name].collect()) == Counter(tuple(r) for r in b[name].collect()), name
