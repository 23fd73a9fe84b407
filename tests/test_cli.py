import os

from tableshift.__main__ import main, runnable_jobs
from tableshift.sources.targets import ParquetTarget
from tests.support import data_dir


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert {"migrate_tickets", "refresh_news", "media_file_manifest"} <= set(listed)
    assert set(listed) == set(runnable_jobs())


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "tickets")
    assert main(["run", "migrate_tickets", "--source", data_dir(), "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("id").distinct().count() > 0


def test_refresh_a_domain(spark, scratch, capsys):
    target = os.path.join(scratch, "target")
    assert main(["refresh", "events", "--source", data_dir(), "--target", target]) == 0
    printed = capsys.readouterr().out.strip().splitlines()[-1]
    assert '"EventCategory"' in printed and '"EventImage"' in printed
    assert ParquetTarget(spark, target).read("Event").count() > 0


def test_load_one_table(spark, scratch, capsys):
    target = os.path.join(scratch, "single")
    assert main(["load", "Event", "--source", data_dir(), "--target", target]) == 0
    loaded = ParquetTarget(spark, target)
    assert f'"Event": {loaded.row_count("Event")}' in capsys.readouterr().out
    assert loaded.row_count("Event") > 0 and not loaded.exists("EventImage")


def test_stream_once(spark, scratch):
    files, tickets = os.path.join(scratch, "files"), os.path.join(scratch, "tickets")
    spark.read.parquet(os.path.join(data_dir(), "ticket_comments.parquet")).write.parquet(files)
    spark.read.parquet(os.path.join(data_dir(), "tickets.parquet")).write.parquet(tickets)
    target, checkpoint = os.path.join(scratch, "out"), os.path.join(scratch, "chk")
    args = ["stream", "comments", "--files", files, "--tickets", tickets, "--target", target,
            "--checkpoint", checkpoint, "--once"]
    assert main(args) == 0
    first = spark.read.parquet(target).count()
    assert main(args) == 0
    assert spark.read.parquet(target).count() == first > 0
