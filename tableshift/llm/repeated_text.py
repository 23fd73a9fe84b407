"""Exact removal of repeated text: every string of ``THRESHOLD`` bytes that
starts earlier in the corpus is cut out, wherever it stands.

This finds the repeats that a suffix array would show, but orders no suffixes:
strings are grouped by the hash of a short part of them, the digit, and those
that share it by the hash of the whole string.

1. A digit is ``DIGIT`` bytes long. Of the digits inside a string, the
   one with the lowest hash (the leftmost of equals) stands for it. Equal
   strings choose equally, so only these digits are sent, about one in 30
   positions. Neighbouring strings mostly share their digit and travel together
   as one run.
2. Runs with the same surroundings are settled by the first of them. Runs that
   share their digit but not their surroundings go on to the last step.
3. All strings of the runs that are left are grouped by their whole contents,
   and all but the first of each group are repeated.

Copies of whole texts are settled beforehand by their digests. Hashes are sent
in packed blocks, one row per task and bucket. Repeats inside a batch are
settled on the spot, so a passage that a third of all texts share is sent once
per batch. A digit that very many texts have in different surroundings fills
its bucket; such buckets are split by the contents of their runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.llm.pair_blocks import SENT_ROWS, join_counted, join_sized
from tableshift.llm.words import PartHasher, mixed, slices, text_bytes
from tableshift.session import shared_dir

THRESHOLD = 100
DIGIT = 40
# Corpus bytes whose hashes one bucket takes: about 16 MB of them.
BUCKET_BYTES = 1 << 24
# Packed runs that one task settles at most, about four times what a bucket expects.
SETTLED_BYTES = 1 << 26
# So many spans, of 16 bytes each, are sent to all tasks at most (64 MB).
SENT_SPANS = 4_000_000

_RUN = np.dtype([("key", "u8"), ("whole", "u8"), ("doc", "i8"), ("start", "i4"), ("count", "i4")])
_PACKED = "bucket bigint, field string, packed binary"
_PARTS = "bucket bigint, part bigint, field string, packed binary"
_SPANS = "doc_id bigint, start int, count int, key bigint, open boolean"


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, from the running
    minima of fixed blocks in both directions."""
    count = len(x) - width + 1
    blocks = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    blocks[:len(x)] = x
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def _runs(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, threshold: int, digit: int) -> np.ndarray:
    """The runs of strings with a common digit in several texts, end to end."""
    sizes = np.diff(offsets)
    strings = np.maximum(sizes - threshold + 1, 0)
    if not strings.sum():
        return np.zeros(0, _RUN)
    hasher = PartHasher(data)
    keys = hasher.every(digit)
    # Always the upper half of the hash, so equal strings choose equally in any slice.
    low = np.uint64(0xFFFFFFFF)
    ranked = (keys & ~low) | np.arange(len(keys), dtype=np.uint64)
    chosen = (_sliding_minimum(ranked, threshold - digit + 1) & low).astype(np.int64)
    # Strings that lie inside one text, by their start.
    text = np.repeat(np.arange(len(sizes)), strings)
    start = np.arange(len(text)) + np.repeat(offsets[:-1] - (np.cumsum(strings) - strings), strings)
    chosen = chosen[start]
    begins = np.flatnonzero(np.r_[True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])])
    counts = np.diff(np.r_[begins, len(text)])
    first, text = start[begins], text[begins]
    runs = np.empty(len(begins), _RUN)
    runs["key"] = keys[chosen[begins]]
    inside = mixed((chosen[begins] - first).astype(np.uint64) * np.uint64(128) + counts.astype(np.uint64))
    runs["whole"] = mixed(hasher.parts(first, first + counts - 1 + threshold) + inside)
    runs["doc"], runs["start"], runs["count"] = ids[text], first - offsets[text], counts
    return runs


def _later(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into the first with each content and later repeats."""
    if not len(runs):
        return runs, runs
    order = np.lexsort((runs["start"], runs["doc"], runs["whole"]))
    runs = runs[order]
    new = np.r_[True, runs["whole"][1:] != runs["whole"][:-1]]
    first = runs[np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))]
    # A row that is given twice doesn't repeat itself.
    later = (first["doc"] != runs["doc"]) | (first["start"] != runs["start"])
    return runs[new], runs[later]


def _packed(runs: np.ndarray, buckets: int, by: str = "key") -> Iterator[tuple[int, str, bytes]]:
    """Runs by bucket, one column after the other so that they compress."""
    bucket = (runs[by] % np.uint64(buckets)).astype(np.int64)
    runs = runs[np.argsort(bucket, kind="stable")]
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    for i, (a, b) in enumerate(zip(np.r_[0, ends], ends)):
        if a < b:
            part = runs[a:b][np.lexsort((runs["start"][a:b], runs["doc"][a:b]))]
            for name in ("doc", "start"):  # small differences compress well
                part[name] = np.diff(part[name], prepend=part[name].dtype.type(0))
            yield i, "runs", b"".join(part[name].tobytes() for name in _RUN.names)


def _unpacked(blocks: list[bytes]) -> np.ndarray:
    parts = []
    for block in blocks:
        part, at = np.empty(len(block) // _RUN.itemsize, _RUN), 0
        for name in _RUN.names:
            size = _RUN[name].itemsize * len(part)
            part[name] = np.frombuffer(block[at:at + size], _RUN[name])
            at += size
        for name in ("doc", "start"):
            part[name] = np.cumsum(part[name], dtype=part[name].dtype)
        parts.append(part)
    return np.concatenate(parts) if parts else np.zeros(0, _RUN)


def _sent(runs: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """A batch's runs: what it settles itself, and the rest by bucket."""
    first, later = _later(np.concatenate([np.zeros(0, _RUN), *runs]))
    rows = list(_packed(first, buckets))
    if len(later):
        # Placed by document: the first key may be the same in every batch.
        rows.append((-1 - int(later["doc"][0]) % buckets, "later", next(_packed(later, 1))[2]))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        zip(*rows) if rows else ([], [], []), (pa.int64(), pa.string(), pa.binary()))],
        names=["bucket", "field", "packed"])


def _joined(runs: np.ndarray) -> np.ndarray:
    """Runs that follow each other in a text, as one."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs["start"], runs["doc"]))]
    ends = runs["start"] + runs["count"]
    begins = np.flatnonzero(np.r_[True, (runs["doc"][1:] != runs["doc"][:-1]) | (runs["start"][1:] != ends[:-1])])
    joined = runs[begins]
    joined["count"] = ends[np.r_[begins[1:], len(runs)] - 1] - joined["start"]
    return joined


def _span_table(later: np.ndarray, still_open: np.ndarray) -> pa.Table:
    later = _joined(later)
    both = np.concatenate([later, still_open])
    is_open = np.arange(len(both)) >= len(later)
    columns = [both["doc"], both["start"], both["count"], both["key"].view(np.int64), is_open]
    return pa.table([pa.array(np.ascontiguousarray(c)) for c in columns],
                    names=["doc_id", "start", "count", "key", "open"])


def _settled(table: pa.Table) -> pa.Table:
    """The later repeats of a bucket, and the runs that need another digit."""
    runs = _unpacked(table.column("packed").to_pylist())
    if table.column("field")[0].as_py() == "later":
        return _span_table(runs, runs[:0])
    first, later = _later(runs)
    if table.column("part")[0].as_py() is not None:
        # Other parts may hold the same digit, so it counts as repeated.
        return _span_table(later, first)
    _, key, count = np.unique(first["key"], return_inverse=True, return_counts=True)
    return _span_table(later, first[count[key] > 1])


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the blocks of large buckets (bucket, packed, parts) by contents."""
    for batch in batches:
        for bucket, block, parts in zip(*(column.to_pylist() for column in batch.columns)):
            rows = [(bucket, *row) for row in _packed(_unpacked([block]), parts, "whole")]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["bucket", "part", "field", "packed"])


def _settle(sent: DataFrame, settled_bytes: int) -> DataFrame:
    """Settle the packed runs of all buckets, large ones in several parts."""
    sent = sent.checkpoint()
    large = (sent.where("field = 'runs'").groupBy("bucket").agg(F.sum(F.octet_length("packed")).alias("bytes"))
                 .where(F.col("bytes") > settled_bytes)
                 .select("bucket", F.ceil(F.col("bytes") / settled_bytes * 2).alias("parts")).checkpoint())
    whole = join_sized(sent, large, "bucket", "left_anti").select(
        "bucket", F.lit(None).cast("bigint").alias("part"), "field", "packed")
    cut = join_sized(sent, large, "bucket").select("bucket", "packed", "parts").mapInArrow(_split, _PARTS)
    return whole.union(cut).groupBy("bucket", "part").applyInArrow(_settled, _SPANS)


def _with_text(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """The texts that have spans, with lists of their starts, counts and keys. Spans
    are broadcast only while there are few of them."""
    spans = spans.checkpoint()
    by_doc = spans.groupBy("doc_id").agg(F.collect_list("start").alias("starts"),
                                         F.collect_list("count").alias("counts"),
                                         F.collect_list("key").alias("keys"))
    return texts.join(F.broadcast(by_doc) if spans.count() <= SENT_SPANS else by_doc, "doc_id")


def _lists(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, ...]:
    return tuple(batch.column(c)[row].values.to_numpy().astype(np.int64) for c in (2, 3, 4))


def _cut(data: bytes, starts: np.ndarray, counts: np.ndarray, threshold: int) -> tuple[bytes, int]:
    """What is left of a text without the given strings, and the number of cuts."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + counts - 1 + threshold, len(data)), -1)
    gone = np.cumsum(change[:-1]) > 0
    cuts = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()) if len(gone) else 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), cuts


def remove_repeats(docs: DataFrame, threshold: int = THRESHOLD, digit: int = DIGIT,
                   bucket_bytes: int = BUCKET_BYTES, settled_bytes: int = SETTLED_BYTES) -> DataFrame:
    """What is left of each text of ``docs`` (doc_id, text) without repeats.

    A byte goes if it lies in a string of ``threshold`` bytes that also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.
    Strings are judged on the input, may overlap, and never cross documents.
    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (cuts),
    kept (binary; cuts may fall inside a character) and kept_sha256. ``kept`` is
    null where nothing was cut. A null text counts as empty. Rows with the same
    doc_id and text don't repeat each other. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1 << 63)).alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    digests = texts.select("doc_id", F.octet_length("text").cast("bigint").alias("n_bytes"),
                           F.sha2("text", 256).alias("sha")).checkpoint()
    firsts = digests.where(F.col("n_bytes") >= threshold).groupBy("sha").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    judged = join_counted(digests, firsts, ["sha"], "n", "left").withColumn(
        "copy", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))).drop("first").checkpoint()
    copies = judged.where("copy").select("doc_id").distinct()
    unique = texts.join(F.broadcast(copies) if copies.count() <= SENT_ROWS else copies, "doc_id", "left_anti")
    buckets = int((judged.agg(F.sum("n_bytes")).first()[0] or 0) // bucket_bytes) + 1

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            yield _sent([_runs(*text_bytes(column), ids[start:], threshold, digit)
                         for start, column in slices(batch.column(1))], buckets)

    def find_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for at, column in slices(batch.column(1)):
                data, offsets = text_bytes(column)
                hasher = PartHasher(data)
                for i in range(len(column)):
                    starts, counts, keys = _lists(batch, at + i)
                    first = np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
                    runs = np.ones(len(first), _RUN)
                    runs["key"] = np.repeat(keys.view(np.uint64), counts)
                    runs["whole"] = hasher.parts(first + offsets[i], first + offsets[i] + threshold)
                    runs["doc"], runs["start"] = ids[at + i], first
                    found.append(runs)
            yield _sent(found, buckets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, column in slices(pc.cast(batch.column(1), pa.binary())):
                rows = [_cut(text.as_py(), *_lists(batch, at + i)[:2], threshold) for i, text in enumerate(column)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(column)), pa.array([kept for kept, _ in rows], pa.binary()),
                     pa.array([cuts for _, cuts in rows], pa.int64()),
                     pa.array([hashlib.sha256(kept).hexdigest() for kept, _ in rows])],
                    names=["doc_id", "kept", "n_spans", "kept_sha256"])

    settled = _settle(unique.mapInArrow(find_runs, _PACKED), settled_bytes).checkpoint()
    undecided = _with_text(unique, settled.where("open").drop("open"))
    last = _settle(undecided.mapInArrow(find_strings, _PACKED), settled_bytes)
    repeats = settled.where("not open").union(last.where("not open")).drop("open")
    left = _with_text(unique, repeats).mapInArrow(
        cut, "doc_id bigint, kept binary, n_spans bigint, kept_sha256 string").dropDuplicates(["doc_id"])

    whole = F.col("copy")
    n_removed = F.when(whole, F.col("n_bytes")).otherwise(
        F.coalesce(F.col("n_bytes") - F.octet_length("kept"), F.lit(0)))
    return judged.join(left, "doc_id", "left").select(
        F.when(F.col("doc_id") != F.lit(-1 << 63), F.col("doc_id")).alias("doc_id"), "n_bytes",
        n_removed.cast("bigint").alias("n_removed"),
        F.when(whole, 1).otherwise(F.coalesce("n_spans", F.lit(0))).cast("bigint").alias("n_spans"),
        F.when(whole, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
        F.when(whole, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "sha")).alias("kept_sha256"))
