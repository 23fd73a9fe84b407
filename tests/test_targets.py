from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableshift.plans import refresh
from tableshift.plans.incremental import HighWaterAppend, merge_by_key
from tableshift.sources.catalog import SourceCatalog
from tableshift.sources.files import write_text
from tableshift.sources.schemas import SourceSchemaError
from tableshift.sources.targets import Load, ParquetTarget, TargetTable

PARENT = TargetTable("Parent", keep_ids=True)
CHILD = TargetTable("Child")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_generated_keys_are_unique_and_continue(spark, scratch):
    target = ParquetTarget(spark, scratch)
    df = spark.range(0, 500, numPartitions=7).select(F.col("id").alias("v"))
    target.append(CHILD, df)
    target.append(CHILD, df)
    ids = [r.id for r in target.read("Child").collect()]
    assert len(ids) == 1000 == len(set(ids)) and min(ids) >= 1


def test_failed_job_leaves_target_unchanged(spark, scratch):
    target = ParquetTarget(spark, scratch)
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    target.refresh([Load(PARENT, good), Load(CHILD, good.select("name"))])
    before = (rows(target.read("Parent")), rows(target.read("Child")))
    bad = good.select(F.col("id"), F.raise_error(F.lit("boom")).cast("string").alias("name"))
    with pytest.raises(Exception):
        target.refresh([Load(PARENT, good.limit(1)), Load(CHILD, bad.select("name"))])
    assert (rows(target.read("Parent")), rows(target.read("Child"))) == before


class StopAt(ParquetTarget):
    """Stops before, inside or after the step that makes new folders current."""

    def __init__(self, spark, root, moment):
        super().__init__(spark, root)
        self.moment = moment

    def _switch(self, folders):
        if self.moment == "inside":
            write_text(self.spark, f"{self.root}/_current/draft-0", '{"Parent": ')
        if self.moment == "after":
            super()._switch(folders)
        raise KeyboardInterrupt(self.moment)


@pytest.mark.parametrize("moment", ["before", "inside", "after"])
def test_a_stopped_refresh_leaves_all_old_or_all_new_rows(spark, scratch, moment):
    new = spark.createDataFrame([(i, f"n{i}") for i in range(20)], "id bigint, name string")
    old = new.limit(3)
    target = ParquetTarget(spark, scratch)
    target.refresh([Load(PARENT, old), Load(CHILD, old.select("name"))])
    loads = [Load(PARENT, new), Load(CHILD, new.select("name"))]
    with pytest.raises(KeyboardInterrupt):
        StopAt(spark, scratch, moment).refresh(loads)
    expected = new if moment == "after" else old
    assert rows(target.read("Parent")) == rows(expected)
    assert rows(target.read("Child").select("name")) == rows(expected.select("name"))
    assert target.refresh(loads) == {"Parent": 20, "Child": 20}
    assert target.refresh(loads) == {"Parent": 20, "Child": 20}
    assert rows(target.read("Parent")) == rows(new)


@pytest.mark.parametrize("moment", ["before", "inside", "after"])
def test_a_stopped_merge_loses_no_rows(spark, scratch, moment):
    schema = "id bigint, name string"
    target = ParquetTarget(spark, scratch)
    merge_by_key(target, PARENT, spark.createDataFrame([(1, "a"), (2, "b")], schema))
    change = spark.createDataFrame([(2, "B")], schema)
    with pytest.raises(KeyboardInterrupt):
        merge_by_key(StopAt(spark, scratch, moment), PARENT, change, delete_missing=False)
    assert rows(target.read("Parent")) == Counter([(1, "a"), (2, "B" if moment == "after" else "b")])


def test_a_table_can_be_replaced_by_its_own_rows(spark, scratch):
    target = ParquetTarget(spark, scratch)
    target.append(PARENT, spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string"))
    target.overwrite(PARENT, target.read("Parent").where("id = 2"))
    target.append(PARENT, spark.createDataFrame([(3, "c")], "id bigint, name string"))
    assert rows(target.read("Parent")) == Counter([(2, "b"), (3, "c")])


def test_schema_check_runs_before_any_clear(spark, scratch):
    target = ParquetTarget(spark, scratch)
    src = SourceCatalog.of(spark, event_categories=spark.createDataFrame([(1, "a")], "id bigint, name string"),
                           agenda_events=spark.createDataFrame([(1,)], "id bigint"))
    with pytest.raises(SourceSchemaError):
        refresh.refresh_domain(refresh.EVENTS, src, target)
    assert not target.exists("EventCategory")


def test_merge_inserts_updates_deletes_once(spark, scratch):
    target = ParquetTarget(spark, scratch)
    table = TargetTable("Ticket", keep_ids=True)
    old = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, name string")
    merge_by_key(target, table, old)
    new = spark.createDataFrame([(2, "B"), (3, "c"), (4, "d")], "id bigint, name string")
    assert merge_by_key(target, table, new) == {"inserted": 1, "updated": 1, "deleted": 1, "unchanged": 1}
    assert rows(target.read("Ticket")) == rows(new)
    assert merge_by_key(target, table, new) == {"inserted": 0, "updated": 0, "deleted": 0, "unchanged": 3}
    assert rows(target.read("Ticket")) == rows(new)


def test_high_water_append_survives_a_stop_before_the_marker(spark, scratch):
    source = spark.createDataFrame([(i, f"c{i}") for i in range(1, 41)] + [(7, "c7")],
                                   "id bigint, note string")
    loader = HighWaterAppend(ParquetTarget(spark, scratch), TargetTable("Comment"))

    def keep_even(df):
        return df.where(F.col("id") % 2 == 0).drop("id")

    assert loader.load(source.where("id <= 20"), keep_even) == 20
    # Simulate a stop after the data of the next load was written but before
    # its marker: write the partition by hand, without a marker.
    pending = keep_even(source.where("id > 20 and id <= 30")).withColumn("id", F.lit(999).cast("bigint"))
    (pending.select("id", "note").withColumn(loader.PARTITION, F.lit(30)).write.mode("append")
        .partitionBy(loader.PARTITION).parquet(loader.target.path("Comment")))
    assert loader.load(source, keep_even) == 40
    assert loader.load(source, keep_even) is None
    out = loader.read()
    assert sorted(r.note for r in out.collect()) == sorted(f"c{i}" for i in range(2, 41, 2))
    ids = [r.id for r in out.collect()]
    assert len(ids) == len(set(ids))


def _event_sources(spark, categories_rows=None):
    cats = spark.createDataFrame(categories_rows or [(1, "Arte", "x"), (2, " Arte", "x")],
                                 "id bigint, name string, name_english string")
    events = spark.sql("""SELECT 1L AS id, 'E' AS name, 1L AS category_id,
        TIMESTAMP_NTZ'2020-01-01 10:00:00' AS start, CAST(NULL AS TIMESTAMP_NTZ) AS end,
        1.0D AS lat, 2.0D AS lng, 'up/a.jpg' AS main_image,
        TIMESTAMP_NTZ'2020-01-01 00:00:00' AS created_at""")
    return SourceCatalog.of(spark, event_categories=cats, agenda_events=events)


def test_comment_table_is_cleared_only_when_named(spark, scratch):
    target = ParquetTarget(spark, scratch)
    comments = TargetTable("EventComment")
    target.append(comments, spark.createDataFrame([("hola",)], "comment string"))
    refresh.refresh_events(_event_sources(spark), target)
    assert target.row_count("EventComment") == 1
    counts = refresh.refresh_events(_event_sources(spark), target, also_clear=["EventComment"])
    assert counts == {"EventCategory": 1, "Event": 1, "EventImage": 1}
    assert target.row_count("EventComment") == 0
    with pytest.raises(ValueError):
        refresh.refresh_events(_event_sources(spark), target, also_clear=["Ticket"])


def test_whole_migration_stops_at_the_failing_job(spark, scratch):
    target = ParquetTarget(spark, scratch)
    src = _event_sources(spark)
    bad = src["agenda_events"].withColumn("start", F.raise_error(F.lit("bad start")).cast("timestamp_ntz"))
    failing = src.with_tables(agenda_events=bad)
    with pytest.raises(refresh.MigrationError) as info:
        refresh.migrate_everything(failing, target, domains=[refresh.EVENTS], with_accounts=False)
    assert info.value.job == "refresh_events"
    assert not target.exists("Event")
    assert refresh.migrate_everything(src, target, domains=[refresh.EVENTS],
                                      with_accounts=False) == {"EventCategory": 1, "Event": 1, "EventImage": 1}


def test_staging_keeps_rows_and_schemas(spark, scratch):
    from tableshift.plans import runs
    from tableshift.sources.staging import stage_tables
    from tests.support import data_dir

    src = runs.sources(spark, data_dir())
    names = ["tickets", "ticket_comments", "agenda_events"]
    folder = f"{scratch}/staged"
    assert stage_tables(src, folder, names) == {n: src[n].count() for n in names}
    assert stage_tables(src, folder, names) == {n: src[n].count() for n in names}
    for n in names:
        staged = spark.read.parquet(f"{folder}/{n}")
        assert staged.schema == src[n].schema
        assert dict(staged.dtypes)["created_at"] == "timestamp_ntz"
        assert staged.exceptAll(src[n]).count() == 0 and src[n].exceptAll(staged).count() == 0


def test_merge_without_deletes_keeps_missing_keys(spark, scratch):
    target = ParquetTarget(spark, scratch)
    table = TargetTable("Ticket", keep_ids=True)
    merge_by_key(target, table, spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string"))
    new = spark.createDataFrame([(2, "B"), (3, "c")], "id bigint, name string")
    assert merge_by_key(target, table, new, delete_missing=False) == {
        "inserted": 1, "updated": 1, "deleted": 0, "unchanged": 0}
    assert rows(target.read("Ticket")) == Counter({(1, "a"): 1, (2, "B"): 1, (3, "c"): 1})


def test_shared_sources_are_kept_for_the_run_and_released(spark):
    from tableshift.plans import runs
    from tests.support import data_dir

    src = runs.sources(spark, data_dir())
    src.share(["tickets"])
    assert src["tickets"].storageLevel.useDisk and src["tickets"].is_cached
    assert src["tickets"].count() == src["tickets"].count()
    src.release()
    assert not src["tickets"].is_cached


def test_only_changed_buckets_are_written(spark, scratch):
    table = TargetTable("Item", keep_ids=True)
    target = ParquetTarget(spark, f"{scratch}/buckets", ids_per_bucket=10)

    def frame(*rows):
        return spark.createDataFrame(rows, "id bigint, name string")

    def held(column="name"):
        return sorted((r[0], r[1]) for r in target.read("Item").select("id", column).collect())

    def replace(ids, rows):
        part = target.part(table, "id", spark.createDataFrame([(i,) for i in ids], "item bigint"))
        before = {r.id for r in part.rows.collect()}
        target.replace_parts([(part, rows)])
        return before

    target.overwrite(table, frame((-1, "a"), (5, "b"), (15, "c"), (25, "d"), (2**60, "e")))
    assert replace([3], frame((3, "new"))) == {5}
    files = dict(target.read("Item").selectExpr("id", "input_file_name()").collect())
    # A later run, with another size in mind, keeps to the buckets that are there.
    target = ParquetTarget(spark, f"{scratch}/buckets", ids_per_bucket=1000)
    assert replace([12, 99], frame((12, "x"), (99, "y"))) == {15}
    assert held() == [(-1, "a"), (3, "new"), (12, "x"), (25, "d"), (99, "y"), (2**60, "e")]
    now = dict(target.read("Item").selectExpr("id", "input_file_name()").collect())
    assert {i for i in now if now[i] == files.get(i)} == {-1, 3, 25, 2**60}
    with pytest.raises(ValueError, match="outside"):
        replace([12], frame((25, "z")))
    with pytest.raises(ValueError, match="buckets of id"):
        target.part(table, "name", frame().select("id"))
    target.append(table, frame((7, "w")))
    assert (7, "w") in held() and len(held()) == 7
    every = [i for i, _ in held()]
    assert replace(every, frame()) == set(every)
    assert held() == [] and target.read("Item").columns == ["id", "name"]
