"""Writing web pages as WARC archives, and reading them back.

Pages are sorted by id in ranges that are cut by the pages' own sizes, so archives
hold consecutive pages, and equal pages always make equal files. Each task writes records under temporary names and starts
a new file once the current one has reached ``FILE_BYTES`` compressed. Only the
files of successful tasks are listed, moved to their final names and entered in
the manifest, which is written last: an archive that isn't listed there doesn't
exist for readers, and what a lost executor left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.session import shared_dir

FILE_BYTES = 256 << 20
# Payload of a range of pages: no more than the first number on average, and no
# less than the second unless there are MANY_RANGES anyway.
RANGE_BYTES, SMALL_RANGE_BYTES, MANY_RANGES = 1 << 28, 4 << 20, 64
# Pages with equal payloads of at least so many bytes are stored once.
MIN_SHARED_BYTES = 0

_ID = "urn:page-id:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FILES = "temporary string, file string, records bigint, bytes bigint"
_RECORDS = ("page_id bigint, url string, payload_bytes bigint, payload_digest string, "
            "record_type string, refers_to bigint, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record. A revisit names the record that holds its payload
    and keeps only the HTTP header, which tells the payload's length."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "") or f"{_ID}{page_id}"
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        **({} if refers_to is None else {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": _PROFILE}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def read_records(stream) -> Iterator[dict]:
    """The records of one archive, with their block digests checked."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while line := archive.readline():
            if line.strip() != b"WARC/1.1":
                raise ValueError(f"not a WARC record: {line[:40]!r}")
            head = {}
            while (line := archive.readline().rstrip(b"\r\n")):
                name, _, value = line.decode().partition(": ")
                head[name] = value
            block = archive.read(int(head["Content-Length"]))
            archive.read(4)
            if head["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}":
                raise ValueError(f"damaged record {head['WARC-Record-ID']}")
            http, _, payload = block.partition(b"\r\n\r\n")
            yield {"page_id": _page(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"],
                   "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
                   "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
                   "record_type": head["WARC-Type"], "refers_to": _page(head.get("WARC-Refers-To")),
                   "payload": payload if head["WARC-Type"] == "response" else None}


def _page(uri: str | None) -> int | None:
    number = (uri or "").strip("<>").removeprefix(_ID)
    return int(number) if number.lstrip("-").isdigit() else None


def _revisits(pages: DataFrame, min_shared_bytes: int) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload a larger page_id has."""
    digests = pages.where(F.octet_length("payload") >= min_shared_bytes).select("page_id", F.sha1("payload").alias("digest"))
    holders = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
                      .where("n > 1").drop("n"))
    return digests.join(holders, "digest").where("page_id < refers_to").distinct()


def _in_ranges(records: DataFrame, rows: DataFrame) -> DataFrame:
    """``records`` with the number of the range of ``rows`` each belongs to.

    Ids are dealt into cells of equal width, whose payload is summed; a new range
    starts whenever enough has come together. Nothing is sampled.
    """
    low, high, total = rows.agg(F.min("page_id"), F.max("page_id"), F.sum(F.octet_length("payload"))).first()
    if low is None:
        return records.withColumn("part", F.lit(0))
    ranges = max(-(-total // RANGE_BYTES), min(MANY_RANGES, -(-total // SMALL_RANGE_BYTES)), 1)
    cells = 32 * ranges
    width = (high - low) // cells + 1
    cell = F.coalesce(F.floor((F.col("page_id").cast("decimal(20,0)") - low) / width), F.lit(0)).cast("int")
    # One row per cell, of which there are few.
    before = F.sum("bytes").over(Window.orderBy("cell")) - F.col("bytes")
    parts = rows.groupBy(cell.alias("cell")).agg(F.sum(F.octet_length("payload")).alias("bytes")).select(
        "cell", F.floor(before * ranges / max(total, 1)).cast("int").alias("part"))
    return records.withColumn("cell", cell).join(F.broadcast(parts), "cell").drop("cell")


def write_archives(pages: DataFrame, folder: str, date: str, file_bytes: int = FILE_BYTES,
                   min_shared_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to a new
    folder that all executors reach; return its manifest. ``date`` is when the
    pages were captured, such as ``2024-05-01T00:00:00Z``.

    Of pages with equal payloads, the one with the largest page_id is written
    as a response and the others as revisits of it. Null html is an empty
    payload and a null url is replaced by the page's id. Rows that repeat a
    page_id get a record each. Other columns are ignored.
    """
    run = uuid.uuid4().hex
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    revisits = _revisits(rows, min_shared_bytes)
    # A page's revisit is sorted ahead of it, so pages are shuffled only once.
    both = (revisits.select("page_id", F.lit(0).alias("kind"), F.col("digest").alias("url"),
                            F.lit(None).cast("binary").alias("payload"), "refers_to")
                    .union(rows.select("page_id", F.lit(1), "url", "payload", F.lit(None).cast("bigint"))))
    order = ["part", "page_id", "kind", "url", "payload"]
    ordered = _in_ranges(both, rows).repartition("part").sortWithinPartitions(*order).select(*order[1:], "refers_to", "part")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        attempt, part = task.taskAttemptId(), None
        out, name, number, records, size, files = None, "", 0, 0, 0, []

        def finished() -> tuple:
            out.close()
            return name, f"{root}/pages-{part:06d}-{number:04d}.warc.gz", records, size

        known: tuple = (None, {})
        for batch in batches:
            for row in range(len(batch)):
                page_id, kind, url, payload, refers_to, now = (column[row].as_py() for column in batch.columns)
                if now != part:
                    if out is not None:
                        files.append(finished())
                    out, part, number, records, size = None, now, 0, 0, 0
                if kind == 0:
                    known = (page_id, known[1] if known[0] == page_id else {})
                    known[1][url] = refers_to
                    continue
                target = known[1].get(hashlib.sha1(payload).hexdigest()) if known[0] == page_id else None
                if out is None:
                    name = f"{root}/_temporary/{run}-{part}-{attempt}-{number}"
                    store.create_dir(f"{root}/_temporary", recursive=True)
                    out = store.open_output_stream(name, compression=None)
                record = warc_record(page_id, url, payload, target, date)
                out.write(record)
                records, size = records + 1, size + len(record)
                if size >= file_bytes:
                    files.append(finished())
                    out, number, records, size = None, number + 1, 0, 0
        if out is not None:
            files.append(finished())
        if files:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files)], names=["temporary", "file", "records", "bytes"])

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # A repeated attempt finds the file moved already.
                if store.get_file_info(temporary).type != fs.FileType.NotFound:
                    store.move(temporary, file)
            yield batch

    shared_dir(pages.sparkSession)
    written = ordered.mapInArrow(write, _FILES).checkpoint()
    written.mapInArrow(commit, _FILES).drop("temporary").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder's manifest: page_id, url,
    payload_bytes, payload_digest, record_type (response or revisit), refers_to
    (the page a revisit points to) and payload (null for revisits, and for all records without
    ``payloads``; every record is read and checked either way)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for file in batch.column(0).to_pylist():
                rows, size = [], 0
                with store.open_input_stream(file, compression=None) as stream:
                    for record in read_records(stream):
                        if not payloads:
                            record["payload"] = None
                        rows.append(record)
                        size += len(record["payload"] or b"") + 200
                        if size > 1 << 22:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count())).mapInArrow(read, _RECORDS)
