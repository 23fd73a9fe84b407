"""Command line: run a domain refresh, the whole migration, or any job.

    python -m tableshift list
    python -m tableshift refresh news --source DIR --target DIR
    python -m tableshift migrate-all --source DIR --target DIR
    python -m tableshift run NAME --source DIR [--out DIR]
    python -m tableshift stream KIND --files DIR --target DIR --checkpoint DIR
                                     [--tickets DIR] [--once]

Department and account sources are read as ``departments``, ``agents``,
``roles`` and ``users`` from the same source folder when they are present.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from tableshift import streaming
from tableshift.plans import refresh, runs
from tableshift.session import build_session
from tableshift.sources.catalog import DOMAIN_SOURCES, SourceCatalog
from tableshift.sources.files import path_exists
from tableshift.sources.targets import ParquetTarget

DOMAINS = {d.name: d for d in refresh.DOMAINS}
# Continuous jobs: the table their files hold, and whether they check tickets.
STREAMS = {
    "tickets": ("tickets", False),
    "comments": ("ticket_comments", True),
    "ticket-images": ("ticket_images", True),
    "news-images": ("news_media", False),
    "comment-dedupe": ("ticket_comments", False),
    "comment-counts": ("ticket_comments", True),
}
EXTRA_SOURCES = ("departments", "agents", "roles", "users")


def runnable_jobs() -> dict:
    """Every ``(spark, folder)`` job of :mod:`tableshift.plans.runs`."""
    jobs = {}
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        if fn.__module__ != runs.__name__ or name.startswith("_"):
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "source_dir"]:
            jobs[name] = fn
    return jobs


def _catalog(spark, folder: str) -> SourceCatalog:
    present = [n for n in EXTRA_SOURCES
               if path_exists(spark, f"{folder}/{n}.parquet") or path_exists(spark, f"{folder}/{n}")]
    return SourceCatalog.parquet(spark, folder, [*DOMAIN_SOURCES, *present])


def _stream(spark, args, parser) -> int:
    table, needs_tickets = STREAMS[args.kind]
    if needs_tickets and not args.tickets:
        parser.error(f"{args.kind} needs --tickets")
    schema = spark.read.parquet(args.files).schema
    common = {"once": args.once}
    tickets = spark.read.parquet(args.tickets) if needs_tickets else None
    if args.kind == "tickets":
        query = streaming.stream_tickets(spark, args.files, schema, args.target, args.checkpoint, **common)
    elif args.kind == "comments":
        query = streaming.stream_ticket_comments(spark, args.files, schema, tickets, args.target,
                                                 args.checkpoint, **common)
    elif args.kind == "ticket-images":
        query = streaming.stream_ticket_images(spark, args.files, schema, tickets, args.target,
                                               args.checkpoint, **common)
    elif args.kind == "news-images":
        query = streaming.stream_news_images(spark, args.files, schema, args.target,
                                             args.checkpoint, **common)
    elif args.kind == "comment-dedupe":
        query = streaming.stream_dedupe(spark, args.files, schema, args.target, args.checkpoint,
                                        **common)
    else:
        query = streaming.stream_comment_counts(spark, args.files, schema, tickets, args.target,
                                                args.checkpoint, **common)
    if not args.once:
        query.awaitTermination()
    return 0


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tableshift")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    p_refresh = sub.add_parser("refresh", help="clear and reload one domain")
    p_refresh.add_argument("domain", choices=sorted(DOMAINS))
    p_refresh.add_argument("--also-clear", nargs="*", default=[])
    p_load = sub.add_parser("load", help="run the job of one target table alone")
    p_load.add_argument("table", choices=sorted(t.name for t in refresh.JOBS))
    p_all = sub.add_parser("migrate-all", help="refresh every domain, then append accounts")
    p_run = sub.add_parser("run", help="run one job and write its result")
    p_run.add_argument("name")
    p_run.add_argument("--out", help="Parquet folder for the result (printed when absent)")
    p_stream = sub.add_parser("stream", help="migrate files as they arrive in a folder")
    p_stream.add_argument("kind", choices=sorted(STREAMS))
    p_stream.add_argument("--files", required=True, help="folder the source files arrive in")
    p_stream.add_argument("--tickets", help="folder of the ticket table, for jobs that check it")
    p_stream.add_argument("--target", required=True)
    p_stream.add_argument("--checkpoint", required=True)
    p_stream.add_argument("--once", action="store_true", help="stop when the present files are done")
    p_stream.add_argument("--master")
    for p in (p_refresh, p_load, p_all, p_run):
        p.add_argument("--source", required=True)
        p.add_argument("--master")
    for p in (p_refresh, p_load, p_all):
        p.add_argument("--target", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(runnable_jobs())))
        return 0
    spark = build_session("tableshift", master=args.master)
    if args.command == "refresh":
        counts = refresh.refresh_domain(DOMAINS[args.domain], _catalog(spark, args.source),
                                        ParquetTarget(spark, args.target), args.also_clear)
        print(json.dumps(counts))
    elif args.command == "load":
        count = refresh.load_table(args.table, _catalog(spark, args.source), ParquetTarget(spark, args.target))
        print(json.dumps({args.table: count}))
    elif args.command == "migrate-all":
        catalog = _catalog(spark, args.source)
        domains = [d for d in refresh.DOMAINS if all(s in catalog for s in d.sources)]
        counts = refresh.migrate_everything(
            catalog, ParquetTarget(spark, args.target), domains=domains,
            with_accounts=all(n in catalog for n in refresh.ACCOUNT_SOURCES))
        print(json.dumps(counts))
    elif args.command == "stream":
        return _stream(spark, args, parser)
    else:
        jobs = runnable_jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; see 'list'")
        result = jobs[args.name](spark, args.source)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
