"""Migration jobs that run continuously over files arriving in a folder.

Each job reads a source table as an append-only file stream, applies the
same transform as the batch job, and writes to a target folder. Progress is
kept in a checkpoint folder, so a stopped job restarts where it left off:

* Row-by-row jobs write through Spark's Parquet file sink, whose commit log
  makes each micro-batch visible exactly once, even when a batch is replayed
  after a failure.
* Jobs that check rows against a ticket table join batch by batch, so that a
  ticket with very many rows is split up as in the batch job. Each batch is its
  own partition of the target, replaced if the batch is replayed.
* The per-ticket counts keep their running totals in the stream's state
  store. Each batch writes only the tickets whose totals changed, as its own
  partition of the target (replaced, not appended, if the batch is
  replayed); readers take each ticket's row from the latest batch.
* Deduplication keeps every id seen so far in the state store, so a repeat
  is dropped however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tableshift.operators import filter_by_parent, since_cutoff
from tableshift.plans.changes import merge_changes
from tableshift.plans.constants import CUTOFF
from tableshift.plans.news import migrate_news_images
from tableshift.plans.tickets import (
    comment_parents,
    migrate_ticket_comments,
    migrate_ticket_images,
    migrate_tickets,
)
from tableshift.sources.targets import ParquetTarget


BATCH_COLUMN = "batch_id"


def read_stream(spark: SparkSession, path: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """An append-only stream of the Parquet files under ``path``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    return writer.start()


def write_rows(stream: DataFrame, target_path: str, checkpoint: str,
               once: bool = True) -> StreamingQuery:
    """Append the stream's rows to Parquet files, each batch exactly once."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", target_path)
    query = _run(writer, checkpoint, once)
    if once:
        query.awaitTermination()
    return query


def stream_transform(spark: SparkSession, source_path: str, schema: StructType,
                     transform: Callable[[DataFrame], DataFrame], target_path: str,
                     checkpoint: str, once: bool = True,
                     files_per_batch: int | None = None) -> StreamingQuery:
    """Run ``transform`` over a file stream into a Parquet target."""
    stream = read_stream(spark, source_path, schema, files_per_batch)
    return write_rows(transform(stream), target_path, checkpoint, once)


def stream_batches(spark: SparkSession, source_path: str, schema: StructType,
                   transform: Callable[[DataFrame], DataFrame], target_path: str,
                   checkpoint: str, once: bool = True,
                   files_per_batch: int | None = None) -> StreamingQuery:
    """Run ``transform`` over each batch of a file stream; read the target with
    :func:`read_batches`."""
    stream = read_stream(spark, source_path, schema, files_per_batch)
    return _write_each(stream, transform, target_path, checkpoint, once)


def _write_each(stream: DataFrame, transform: Callable[[DataFrame], DataFrame], target_path: str,
                checkpoint: str, once: bool, output_mode: str = "append") -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        # A batch without rows still leaves a file that names the columns.
        transform(batch).write.mode("overwrite").parquet(f"{target_path}/{BATCH_COLUMN}={batch_id}")

    query = _run(stream.writeStream.outputMode(output_mode).foreachBatch(write), checkpoint, once)
    if once:
        query.awaitTermination()
    return query


def read_batches(spark: SparkSession, target_path: str) -> DataFrame:
    """All rows that a stream wrote batch by batch."""
    return spark.read.parquet(target_path).drop(BATCH_COLUMN)


def stream_tickets(spark, source_path, schema, target_path, checkpoint, **kw) -> StreamingQuery:
    """Tickets as they arrive, with the batch ticket rules; source ids kept."""
    return stream_transform(spark, source_path, schema, migrate_tickets, target_path,
                            checkpoint, **kw)


def stream_ticket_comments(spark, source_path, schema, tickets: DataFrame, target_path,
                           checkpoint, **kw) -> StreamingQuery:
    """Comments as they arrive, checked against a static ticket table."""
    return stream_batches(spark, source_path, schema, lambda b: migrate_ticket_comments(b, tickets),
                          target_path, checkpoint, **kw)


def stream_ticket_images(spark, source_path, schema, tickets: DataFrame, target_path,
                         checkpoint, **kw) -> StreamingQuery:
    """Ticket image records as they arrive, checked against a static ticket table."""
    return stream_batches(spark, source_path, schema, lambda b: migrate_ticket_images(b, tickets),
                          target_path, checkpoint, **kw)


def stream_news_images(spark, source_path, schema, target_path, checkpoint, **kw) -> StreamingQuery:
    """News media records as they arrive, with media columns."""
    return stream_transform(spark, source_path, schema, migrate_news_images, target_path,
                            checkpoint, **kw)


def stream_dedupe(spark, source_path, schema, target_path, checkpoint, key: str = "id",
                  **kw) -> StreamingQuery:
    """Emit each key once, however late its repeats arrive.

    The state holds one entry per key seen, spread over the shuffle
    partitions by key.
    """
    return stream_transform(spark, source_path, schema,
                            lambda s: s.dropDuplicates([key]), target_path, checkpoint, **kw)


def stream_ticket_changes(spark, source_path, schema, target: ParquetTarget, checkpoint, once: bool = True,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Merge ticket changes into the loaded tickets as they arrive.

    Every batch replaces the ticket table as one unit, and a batch that is
    replayed after a stop changes nothing, so few large batches work best.
    """
    stream = read_stream(spark, source_path, schema, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda batch, _: merge_changes(target, batch))
    query = _run(writer, checkpoint, once)
    if once:
        query.awaitTermination()
    return query


def stream_comment_counts(spark, source_path, schema, tickets: DataFrame, target_path,
                          checkpoint, once: bool = True,
                          files_per_batch: int | None = None) -> StreamingQuery:
    """Running count and latest time of migrated comments per ticket.

    Counts are aggregated per batch before they reach the state (one
    partial row per ticket and task), so one very busy ticket does not load
    a single task. Each batch writes the changed totals only; read the
    current totals with :func:`read_latest_counts`.
    """
    stream = read_stream(spark, source_path, schema, files_per_batch)
    counts = (since_cutoff(stream, "created_at", CUTOFF).where("ticket_id is not null").groupBy("ticket_id")
              .agg(F.count(F.lit(1)).alias("comments"), F.max("created_at").alias("last_comment_at")))
    # Tickets are checked after counting, when each has a single row.
    return _write_each(counts, lambda batch: filter_by_parent(batch, comment_parents(tickets), "ticket_id"),
                       target_path, checkpoint, once, "update")


def read_latest_counts(spark: SparkSession, target_path: str, key: str = "ticket_id") -> DataFrame:
    """The current totals: each key's row from the latest batch that changed it."""
    changes = spark.read.parquet(target_path)
    values = [c for c in changes.columns if c not in (key, BATCH_COLUMN)]
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in values])
