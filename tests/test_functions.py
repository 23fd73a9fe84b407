import datetime as dt
import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableshift.functions import (
    fill_null,
    join_text,
    keyed_uuid,
    lenient_int,
    media_columns,
    next_day_date,
    path_basename,
    recode,
    scale_by,
    trim_text,
    uuid_slug,
)
from tableshift.plans.constants import TICKET_CATEGORIES, TICKET_DISTRICTS


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def results(df, expr):
    return [r[0] for r in df.select(expr.alias("y")).collect()]


def test_lenient_int_truncates_and_rejects(spark):
    df = one_column(spark, ["12", " 12 ", "+5", "-3", "3.7", "7.0", "5.", "", "abc", "1e3",
                            "99999999999", None, "\t4"])
    assert results(df, lenient_int("x")) == [12, 12, 5, -3, 3, 7, 5, None, None, None, None,
                                            None, None]


def test_district_recode_matches_the_dictionary_and_falls_back(spark):
    labels = [None, "Distrito 5", "Distrito 6", "Distrito 7", "Distrito 8", "12", "3.7", "",
              "Distrito 21", "distrito 5", "Distrito 05", " Distrito 3"]
    df = one_column(spark, labels)
    got = results(df, recode(fill_null("x", "7"), TICKET_DISTRICTS))
    assert got == [7, 6, 19, 6, 7, 12, 3, None, None, None, None, None]


def test_every_district_label_maps(spark):
    df = one_column(spark, list(TICKET_DISTRICTS))
    assert results(df, recode("x", TICKET_DISTRICTS)) == list(TICKET_DISTRICTS.values())


def test_category_recode_is_exact_on_code_points(spark):
    nfd = "Sema\u0301foro"  # decomposed accent: a different string
    df = one_column(spark, ["Semáforo", "Semaforo", nfd, "5", None, "7.0", "baches", "Otro"])
    got = results(df, recode("x", TICKET_CATEGORIES))
    assert got == [2, None, None, 5, None, 7, None, None]


def test_boolean_recode_keeps_null(spark):
    df = one_column(spark, [True, False, None], "boolean")
    assert results(df, recode("x", {False: 1, True: 7}, fallback="cast")) == [7, 1, None]


def test_trim_only_strips_plain_spaces(spark):
    df = one_column(spark, ["  Arte  ", "\tArte", "Arte\u00a0", "   ", None])
    assert results(df, trim_text("x")) == ["Arte", "\tArte", "Arte\u00a0", "", None]


def test_basename_edge_cases(spark):
    df = one_column(spark, ["a/b.png", "b", "a/", "a/b?x=1", None, "", "C:\\x\\y.jpg", "a/b/c/d.JPG"])
    assert results(df, path_basename("x")) == ["b.png", "b", "", "b?x=1", None, "", "C:\\x\\y.jpg",
                                               "d.JPG"]


def test_media_columns(spark):
    df = one_column(spark, ["up/1/2.jpg", None])
    cols = media_columns("x")
    rows = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert rows[0].asDict() == {
        "path": "media/ticket-images/2.jpg", "cdn_id": "2.jpg", "file_name": "2.jpg",
        "url_external_cdn": "2.jpg", "url": "ticket-images/2.jpg", "mime_type": "image/jpeg",
        "encoding": "7bit"}
    assert rows[1]["path"] is None and rows[1]["url"] is None and rows[1]["mime_type"] == "image/jpeg"


def test_next_day_date_advances_midnight(spark):
    df = one_column(spark, [dt.datetime(2020, 2, 28, 23, 30), dt.datetime(2020, 12, 31, 0, 0), None],
                    "timestamp_ntz")
    assert results(df, next_day_date("x")) == [dt.date(2020, 2, 29), dt.date(2021, 1, 1), None]


def test_join_text_and_scale(spark):
    df = spark.createDataFrame([("a", "b", 2), (None, "b", None), (None, None, 3)],
                               "p string, q string, n int")
    assert results(df, join_text(" ", "p", "q")) == ["a b", "b", ""]
    assert results(df, scale_by(F.col("n"), 12)) == [24, None, 36]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-2**63, max_value=2**63 - 1), min_size=1, max_size=20))
def test_keyed_uuid_equals_python_uuid5(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = results(df, keyed_uuid("news", "id"))
    ns = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")
    assert got == [str(uuid.uuid5(ns, f"news:{i}")) for i in ids]


def test_known_slugs(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    assert results(df, keyed_uuid("news", "id")) == ["67536329-b08b-5fe6-9647-0cfae64c3034"]
    assert results(df, keyed_uuid("event", "id")) == ["d3eafa10-a745-5597-94cb-39521449a60e"]
    assert results(df, keyed_uuid("construction", "id")) == ["a889102f-c2aa-5cdb-860a-96c421c3ff5c"]


def test_random_slugs_are_version_4(spark):
    df = spark.range(200)
    slugs = results(df, uuid_slug())
    assert len(set(slugs)) == 200
    for s in slugs:
        assert len(s) == 36 and s[14] == "4" and s[19] in "89ab"
