"""Loads and reports on empty inputs, and changes that only move a value."""

from pyspark.sql import functions as F

from tableshift.functions import lenient_int
from tableshift.plans.incremental import HighWaterAppend, merge_by_key
from tableshift.sources.targets import ParquetTarget, TargetTable


def test_merge_sees_a_value_that_moves_to_another_column(spark, scratch):
    target = ParquetTarget(spark, f"{scratch}/target")
    table = TargetTable("Ticket")
    schema = "id bigint, district int, category int"
    merge_by_key(target, table, spark.createDataFrame([(1, 6, None)], schema))
    counts = merge_by_key(target, table, spark.createDataFrame([(1, None, 6)], schema))
    assert counts["updated"] == 1
    assert [tuple(r) for r in target.read("Ticket").collect()] == [(1, None, 6)]


def test_append_after_a_load_that_kept_no_rows(spark, scratch):
    loader = HighWaterAppend(ParquetTarget(spark, f"{scratch}/target"), TargetTable("Comment"))
    source = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, note string")
    assert loader.load(source.where("id = 1"), lambda rows: rows.where("false")) == 1
    assert loader.read().collect() == []
    assert loader.load(source, lambda rows: rows) == 2
    assert [tuple(r) for r in loader.read().collect()] == [(2, "b")]


def test_a_line_break_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",), (" 3.7 ",)], "v string")
    assert [r[0] for r in df.select(lenient_int(F.col("v"))).collect()] == [12, None, 3]
