"""Physical plans: filters reach the scan, columns are pruned, no Python
runs per row, and small lookups are broadcast."""

import contextlib
import io

from tableshift.plans import runs
from tests.support import data_dir


def plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_no_python_in_any_job_plan(spark):
    folder = data_dir()
    for name in ("migrate_tickets", "migrate_ticket_images", "migrate_news", "migrate_events",
                 "migrate_constructions", "migrate_event_images", "migrate_news_category_links",
                 "media_file_manifest", "keyed_slug_registry"):
        text = plan(getattr(runs, name)(spark, folder))
        assert "EvalPython" not in text and "PythonUDF" not in text, name


def test_ticket_filters_reach_the_scan(spark):
    text = plan(runs.migrate_tickets(spark, data_dir()))
    assert ("PushedFilters: [IsNotNull(status), IsNotNull(name), IsNotNull(created_at), "
            "Not(EqualTo(status,Cerrado)), Not(EqualTo(name,)), "
            "GreaterThanOrEqual(created_at,2018-01-01T00:00)]") in text


def test_comment_job_reads_only_needed_columns(spark):
    text = plan(runs.migrate_ticket_comments(spark, data_dir()))
    assert "ReadSchema: struct<ticket_id:bigint,note:string,created_at:timestamp_ntz>" in text
    assert "ReadSchema: struct<id:bigint,status:string,created_at:timestamp_ntz>" in text
    assert "BroadcastHashJoin LeftSemi" in text


def test_lookup_join_is_broadcast(spark):
    text = plan(runs.migrate_news_category_links(spark, data_dir()))
    assert "BroadcastHashJoin" in text


def test_hot_keys_join_by_broadcast_and_the_rest_by_shuffle(spark):
    from pyspark.sql import functions as F

    from tableshift.operators import filter_by_parent

    child = spark.range(0, 2000).select(
        F.col("id"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500).alias("parent_id"))
    parent = spark.range(0, 500).select("id")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = filter_by_parent(child, parent, "parent_id", max_broadcast_rows=0, min_share=0.2)
        text = plan(out)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "Union" in text
    assert "BroadcastHashJoin LeftSemi" in text
    assert "SortMergeJoin LeftSemi" in text or "ShuffledHashJoin LeftSemi" in text
    assert out.count() == 2000


def test_broadcast_needs_few_rows_and_few_bytes(spark):
    from tableshift.operators import fits_broadcast

    keys = spark.createDataFrame([("ab",), (None,), ("\u00e9",)], "key string")
    assert fits_broadcast(keys, 3, 4)
    assert not fits_broadcast(keys, 2, 4)
    assert not fits_broadcast(keys, 3, 3)
    assert fits_broadcast(keys.where("false"), 0, 0)
