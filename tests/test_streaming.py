import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from tableshift import streaming
from tableshift.plans.news import migrate_news_images
from tableshift.plans.tickets import migrate_ticket_comments


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def _write_batches(df, folder, pieces):
    """Split ``df`` into files arriving one after another."""
    df = df.withColumn("_piece", F.pmod(F.xxhash64("id"), F.lit(pieces)))
    for i in range(pieces):
        df.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(folder)


def _sources(spark):
    tickets = spark.sql("""SELECT * FROM VALUES
        (1L, 'a', 'Abierto', TIMESTAMP_NTZ'2019-01-01 00:00:00'),
        (2L, 'b', 'Cerrado', TIMESTAMP_NTZ'2019-01-01 00:00:00'),
        (3L, 'c', 'Abierto', TIMESTAMP_NTZ'2017-01-01 00:00:00')
        AS t(id, name, status, created_at)""")
    comments = spark.createDataFrame(
        [(i, [1, 2, 3, None][i % 4], f"n{i}", None if i % 9 == 0 else dt.datetime(2019, 1, 1 + i % 20))
         for i in range(200)] + [(5, 1, "n5", dt.datetime(2019, 1, 6))] * 3,
        "id bigint, ticket_id bigint, note string, created_at timestamp_ntz")
    return tickets, comments


def test_stream_equals_batch_and_restarts_without_doubling(spark, scratch):
    tickets, comments = _sources(spark)
    src, out, chk = (os.path.join(scratch, p) for p in ("src", "out", "chk"))
    _write_batches(comments, src, 3)
    streaming.stream_ticket_comments(spark, src, comments.schema, tickets, out, chk, files_per_batch=1)
    # More files arrive; the restarted stream picks up only those.
    _write_batches(comments.where("id < 50"), src, 2)
    streaming.stream_ticket_comments(spark, src, comments.schema, tickets, out, chk, files_per_batch=1)
    expected = rows(migrate_ticket_comments(comments.unionByName(comments.where("id < 50")), tickets))
    assert rows(streaming.read_batches(spark, out)) == expected


def test_a_busy_ticket_is_split_off_in_every_batch(spark, scratch, monkeypatch):
    from tableshift.operators import joins
    tickets, comments = _sources(spark)
    busy, found = comments.withColumn("ticket_id", F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("ticket_id"))), []
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_MAX_ROWS", 0)
    monkeypatch.setattr(joins, "hot_keys", lambda *args, real=joins.hot_keys: found.append(real(*args)) or found[-1])
    src, out, chk = (os.path.join(scratch, p) for p in ("src", "out", "chk"))
    _write_batches(busy, src, 2)
    streaming.stream_ticket_comments(spark, src, busy.schema, tickets, out, chk, files_per_batch=1)
    assert len(found) == 2 and all(1 in keys for keys in found)
    assert rows(streaming.read_batches(spark, out)) == rows(migrate_ticket_comments(busy, tickets))


def test_stream_dedupe_drops_late_repeats(spark, scratch):
    _, comments = _sources(spark)
    src, out, chk = (os.path.join(scratch, p) for p in ("src", "out", "chk"))
    _write_batches(comments, src, 2)
    streaming.stream_dedupe(spark, src, comments.schema, out, chk, files_per_batch=1)
    _write_batches(comments.where("id % 3 = 0"), src, 1)
    streaming.stream_dedupe(spark, src, comments.schema, out, chk)
    assert rows(spark.read.parquet(out)) == rows(comments.dropDuplicates(["id"]))


def test_stream_counts_match_batch(spark, scratch):
    tickets, comments = _sources(spark)
    src, out, chk = (os.path.join(scratch, p) for p in ("src", "out", "chk"))
    _write_batches(comments, src, 4)
    streaming.stream_comment_counts(spark, src, comments.schema, tickets, out, chk, files_per_batch=1)
    _write_batches(comments.where("id < 40"), src, 1)
    streaming.stream_comment_counts(spark, src, comments.schema, tickets, out, chk, files_per_batch=1)
    everything = comments.unionByName(comments.where("id < 40"))
    expected = (migrate_ticket_comments(everything, tickets).groupBy("ticket_id")
                .agg(F.count(F.lit(1)).alias("comments"), F.max("created_at").alias("last_comment_at")))
    assert rows(streaming.read_latest_counts(spark, out)) == rows(expected)


def test_stream_news_images(spark, scratch):
    media = spark.createDataFrame([(i, i % 5, None if i % 7 == 0 else f"up/{i}.jpg") for i in range(60)],
                                  "id bigint, news_id bigint, path string")
    src, out, chk = (os.path.join(scratch, p) for p in ("src", "out", "chk"))
    _write_batches(media, src, 3)
    streaming.stream_news_images(spark, src, media.schema, out, chk, files_per_batch=2)
    assert rows(spark.read.parquet(out)) == rows(migrate_news_images(media))


def test_ticket_stream_in_many_batches_equals_the_batch_job(spark, scratch):
    from tableshift.plans.tickets import migrate_tickets
    from tests.support import data_dir

    tickets = spark.read.parquet(os.path.join(data_dir(), "tickets.parquet"))
    src, out, chk = (os.path.join(scratch, p) for p in ("src", "out", "chk"))
    _write_batches(tickets, src, 5)
    streaming.stream_tickets(spark, src, tickets.schema, out, chk, files_per_batch=2)
    streaming.stream_tickets(spark, src, tickets.schema, out, chk, files_per_batch=2)
    got = spark.read.parquet(out)
    assert rows(got) == rows(migrate_tickets(tickets))
    assert got.count() == got.select("id").distinct().count()
