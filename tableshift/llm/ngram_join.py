"""Near-duplicate documents: an n-gram Jaccard join by MinHash banding.

Documents are compared by their sets of word five-grams. MinHash signatures are
cut into bands; documents that agree on a whole band become candidates, and
``BANDS`` and ``BAND_ROWS`` are chosen so that a pair right at the threshold
becomes one with a probability of 99 %. Only band hashes are shuffled for this.
Candidates that hang together are then gathered with their texts, and every
pair among them is verified on the full five-gram sets. Texts with the same
words are merged first, so thousands of copies cost one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.llm.components import components
from tableshift.llm.pair_blocks import (
    compare_groups,
    join_counted,
    join_sized,
    link_summary,
    linked_groups,
    pair_positions,
    with_blocks,
)
from tableshift.llm.words import SHINGLE_WORDS, Words, hash_words, mixed, shingles, slices
from tableshift.session import shared_dir

MIN_SIMILARITY = 0.8
# 1 - (1 - 0.8 ** 5) ** 12 = 0.99
BANDS, BAND_ROWS = 12, 5

_KEYS = np.random.default_rng(5).integers(0, 2**32, (2, BANDS * BAND_ROWS), dtype=np.uint32)
_KEYS[0] |= 1
_PLACE = np.uint64(0x9E3779B97F4A7C15)
# Columns of a block's membership matrix held at once when pairs are verified.
_GRAMS_AT_ONCE = 4096
_SIGNATURES = "doc_id bigint, words_a bigint, words_b bigint, bands array<bigint>"


def _text_grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of every text end to end, and where each text's begin. A text
    with fewer words than an n-gram has one, of all its words."""
    counts = np.diff(words.first)
    grams = shingles(np.concatenate([words.hashes, np.zeros(SHINGLE_WORDS - 1, np.uint64)]))
    size = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], size)
    grams = grams[at]
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        own = np.zeros(SHINGLE_WORDS, np.uint64)
        own[:counts[i]] = words.hashes[words.first[i]:words.first[i + 1]]
        grams[first[i]] = shingles(own)[0]
    return grams, first


def _bands(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One hash per band and text; ``starts`` are the first n-grams of texts."""
    short = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(starts), BANDS), np.uint64)
    for i in range(BANDS * BAND_ROWS):
        lowest = np.minimum.reduceat(short * _KEYS[0, i] + _KEYS[1, i], starts)
        band = i // BAND_ROWS
        out[:, band] = mixed(out[:, band] + lowest.astype(np.uint64) + np.uint64(1))
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes (128 bits) and bands of every text that has words."""
    for batch in batches:
        for start, column in slices(batch.column(1)):
            words = hash_words(column)
            grams, first = _text_grams(words)
            full = np.flatnonzero(np.diff(first))
            if not len(full):
                continue
            place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(
                words.first[:-1], np.diff(words.first)).astype(np.uint64)
            placed = mixed(words.hashes + place * _PLACE)
            sums = [np.add.reduceat(x, words.first[full]) for x in (placed, mixed(placed + np.uint64(1)))]
            bands = _bands(grams, first[full]).view(np.int64)
            offsets = pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(column)).take(pa.array(full)),
                 *(pa.array(s.view(np.int64)) for s in sums),
                 pa.ListArray.from_arrays(offsets, pa.array(bands.ravel()))],
                names=["doc_id", "words_a", "words_b", "bands"])


@dataclass
class _Member:
    node: int
    size: int
    block: int
    grams: np.ndarray


def _members(batch: pa.RecordBatch) -> Iterator[_Member]:
    """Rows of (group, node, size, block, text) with their n-gram sets."""
    ids, sizes, blocks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2, 3))
    for start, column in slices(batch.column(4)):
        grams, first = _text_grams(hash_words(column))
        for i in range(len(column)):
            yield _Member(ids[start + i], sizes[start + i], blocks[start + i],
                          np.unique(grams[first[i]:first[i + 1]]))


def _shared(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(member, column) of all n-grams that two members or more have."""
    owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    _, column, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    several = count > 1
    keep = several[column]
    return owner[keep], (np.cumsum(several) - 1)[column[keep]]


def _linked(members: list[_Member], min_similarity: float) -> pa.RecordBatch | None:
    """Verify all pairs of a group on their n-gram sets."""
    owner, column = _shared([m.grams for m in members])
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    lengths = np.array([len(m.grams) for m in members])
    blocks = np.array([m.block for m in members])

    def similar(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        common = np.zeros((len(x), len(y)), np.float32)
        last = column[-1] + 1 if len(column) else 0
        for start in range(0, last, _GRAMS_AT_ONCE):
            a, b = np.searchsorted(column, [start, start + _GRAMS_AT_ONCE])
            has = np.zeros((len(members), min(_GRAMS_AT_ONCE, last - start)), np.float32)
            has[owner[a:b], column[a:b] - start] = 1
            common += has[x] @ has[y].T
        return common >= min_similarity * (lengths[x][:, None] + lengths[y][None, :] - common) - 1e-6

    a, b = pair_positions(blocks, similar)
    if not len(a):
        return None
    return link_summary(np.array([m.node for m in members]), np.array([m.size for m in members]), a, b)


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """The near-duplicate class of every document of ``docs`` (doc_id, text).

    Returns one row per input row: doc_id, class_id (the smallest doc_id
    reachable over links), n_links (other rows whose five-gram sets have a
    Jaccard similarity of ``min_similarity`` or more) and kept (doc_id is the
    class id). Texts of one to four words are equal only to texts with the same
    words. Null texts and texts without words link with nothing. Other columns
    are ignored.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = texts.where("doc_id is not null").mapInArrow(_signatures, _SIGNATURES).checkpoint()
    same = ["words_a", "words_b"]
    copies = signed.groupBy(*same).agg(F.min("doc_id").alias("node"), F.count("*").alias("size"),
                                       F.first("bands").alias("bands")).checkpoint()
    lone = copies.dropDuplicates(["node"]).select("node", "size", "bands").checkpoint()

    banded = lone.select("node", F.posexplode("bands").alias("band", "hash"))
    buckets = banded.groupBy("band", "hash").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    candidates = join_counted(banded, buckets, ["band", "hash"], "n").select("a", F.col("node").alias("b"))
    clusters = components(candidates).withColumnRenamed("component", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    wanted = (clusters.join(sizes, "cluster").join(lone.select("node", "size"), "node")
                      .withColumnRenamed("node", "doc_id").checkpoint())
    gathered = with_blocks(join_sized(texts, wanted, "doc_id"), "doc_id", "members").withColumnRenamed("doc_id", "node")
    links = compare_groups(gathered, ["cluster", "block_a", "block_b"], ["node", "size", "block", "text"],
                           "node", _members, lambda members: _linked(members, min_similarity))
    found = copies.join(linked_groups(links), "node", "left").select(
        *same, "size", F.coalesce("component", "node").alias("class_id"),
        (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    by_doc = (join_counted(signed.select("doc_id", *same), found, same, "size")
              .select(F.col("doc_id").alias("_doc"), "class_id", "n_links").dropDuplicates(["_doc"]))
    class_id = F.coalesce("class_id", "doc_id")
    return (texts.select("doc_id").join(by_doc, F.col("doc_id") == F.col("_doc"), "left")
                 .select("doc_id", class_id.alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                         F.col("doc_id").eqNullSafe(class_id).alias("kept")))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each near-duplicate class, with all its columns. Of rows
    with the same doc_id and text, one is kept."""
    repeats = near_duplicates(docs, **options).where("not kept").select(F.col("doc_id").alias("repeat_doc"))
    kept = docs.join(repeats.distinct(), docs["doc_id"] == repeats["repeat_doc"], "left_anti")
    return kept.dropDuplicates(["doc_id", "text"])
