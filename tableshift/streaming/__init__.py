"""Continuous variants of the migration jobs, on Structured Streaming."""

from tableshift.streaming.jobs import (
    read_batches,
    read_latest_counts,
    read_stream,
    stream_comment_counts,
    stream_dedupe,
    stream_news_images,
    stream_ticket_changes,
    stream_ticket_comments,
    stream_ticket_images,
    stream_tickets,
    stream_transform,
    write_rows,
)

__all__ = [
    "read_batches",
    "read_latest_counts",
    "read_stream",
    "stream_comment_counts",
    "stream_dedupe",
    "stream_news_images",
    "stream_ticket_changes",
    "stream_ticket_comments",
    "stream_ticket_images",
    "stream_tickets",
    "stream_transform",
    "write_rows",
]
