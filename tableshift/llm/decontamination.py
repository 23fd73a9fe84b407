"""Benchmark decontamination: find documents that contain a benchmark item.

Every document is read with sliding windows of a few lengths. An item is looked
up by its first words at the longest of these that it fills, and by its first
and last words at one so short that a copy without some words at an end, but
still similar enough, fills it as well. A window's
SimHash (64 bits over its word shingles) is compared with the items' through
four 16-bit blocks: two fingerprints within ``RADIUS`` bits differ by at most
``RADIUS // 4`` bits in one block at least, so looking each block up among the
items' blocks with that many flipped bits misses none of them. The windows
found this way are verified: shingles are weighted by how often they occur,
and the weights in common, divided by those of both, must reach the threshold.

Only stretches of text near a shingle of some item are read with windows, since
no other window can pass verification. Items of fewer words than a shingle
have one shingle of all their words, and are found where those stand.

One pass over the documents does all of this without a shuffle. The items are
sent to the tasks in blocks of bounded size; more items take more passes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.llm.pair_blocks import join_sized
from tableshift.llm.words import SHINGLE_WORDS, hash_words, shingles, slices
from tableshift.session import shared_dir

MIN_SIMILARITY = 0.8
RADIUS = 15
ITEMS_PER_PASS = 4_000
POSITIONS_AT_ONCE = 1 << 13

_BLOCKS, _BLOCK_BITS = 4, 16
_LOOK_BITS = 20
_LOOK = np.uint64((1 << _LOOK_BITS) - 1)
MATCH_SCHEMA = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"


def window_lengths(longest: int) -> list[int]:
    """The window lengths used for items of up to ``longest`` shingles: the
    powers of two and the numbers halfway between them."""
    steps = {(2 + part) << power >> 1 for power in range(longest.bit_length()) for part in range(2)}
    return sorted(n for n in steps if n <= longest)


def _signs(grams: np.ndarray, kind: type) -> np.ndarray:
    """+1 or -1 for each bit of each shingle hash."""
    bits = np.unpackbits(grams.view(np.uint8).reshape(-1, 8), axis=1).view(np.int8)
    return (bits * np.int8(2) - np.int8(1)).astype(kind, copy=False)


def simhashes(grams: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each length, the SimHash of every window of so many shingles.

    Sums over windows of 1, 2, 4, ... shingles are made by doubling; each
    length then takes one more addition of two of them at most.
    """
    longest = max(lengths, default=0)
    sums = {1: _signs(grams, np.int8 if longest < 64 else np.int32)}
    size = 1
    while size < longest and len(sums[size]) > size:
        sums[2 * size] = sums[size][:-size] + sums[size][size:]
        size *= 2
    for length in lengths:
        count = len(grams) - length + 1
        if count < 1:
            continue
        power = 1 << (length.bit_length() - 1)
        rest = length - power
        total = sums[power] if not rest else sums[power][:count] + sums[rest][power:power + count]
        yield length, np.packbits((total > 0).ravel()).view(np.uint64)


def _flips(most: int) -> np.ndarray:
    """All 16-bit masks with at most ``most`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(most + 1)
                     for bits in combinations(range(_BLOCK_BITS), n)], np.uint16)


@dataclass
class _Length:
    """The parts of items looked up with windows of one length: item and place
    in it, fingerprints, and for each block the parts by every value near theirs."""
    parts: np.ndarray
    prints: np.ndarray
    known: list[np.ndarray]
    starts: list[np.ndarray]
    members: list[np.ndarray]


class ItemIndex:
    """Benchmark items ready to be searched for."""

    def __init__(self, items: list[tuple[int, str | None]], min_similarity: float = MIN_SIMILARITY):
        words = hash_words(pa.array([text for _, text in items], pa.string()))
        self.ids = [item_id for item_id, _ in items]
        self.grams = [shingles(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
        self.weights = [Counter(g.tolist()) for g in self.grams]
        lengths = np.array(window_lengths(max(map(len, self.grams), default=0)))
        by_length = defaultdict(set)
        for i, grams in enumerate(self.grams):
            if len(grams):
                longest, short = (int(lengths[lengths <= most].max())
                                  for most in (len(grams), max(1, int(min_similarity * len(grams)))))
                by_length[longest].add((i, 0))
                by_length[short] |= {(i, 0), (i, len(grams) - short)}
        self.lengths = {n: self._indexed(n, np.array(sorted(parts))) for n, parts in sorted(by_length.items())}
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.grams]))
        # A first look by the low bits of a shingle settles most of them.
        self.maybe_known = np.zeros(1 << _LOOK_BITS, bool)
        self.maybe_known[self.known & _LOOK] = True
        self.short = defaultdict(lambda: defaultdict(list))
        for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
            if 0 < b - a < SHINGLE_WORDS:
                self.short[int(b - a)][int(shingles(words.hashes[a:b], int(b - a))[0])].append(i)

    def _indexed(self, length: int, parts: np.ndarray) -> _Length:
        prints = np.array([next(simhashes(self.grams[i][at:at + length], [length]))[1][0] for i, at in parts], np.uint64)
        flips, known, starts, members = _flips(RADIUS // _BLOCKS), [], [], []
        for block in prints.view(np.uint16).reshape(-1, _BLOCKS).T:
            near = (block[:, None] ^ flips[None, :]).ravel()
            order = np.argsort(near, kind="stable")
            starts.append(np.searchsorted(near[order], np.arange((1 << _BLOCK_BITS) + 1)))
            known.append(np.diff(starts[-1]) > 0)
            members.append((order // len(flips)).astype(np.int32))
        return _Length(parts, prints, known, starts, members)

    def stretches(self, grams: np.ndarray) -> list[tuple[int, int]]:
        """The parts of a list of shingles that windows with an item's shingle lie in."""
        at = np.flatnonzero(self.maybe_known[grams & _LOOK])
        at = at[np.isin(grams[at], self.known)]
        if not len(at):
            return []
        reach = max(self.lengths) - 1
        cuts = np.flatnonzero(np.diff(at) > 2 * reach + 1)
        return list(zip(np.maximum(at[np.r_[0, cuts + 1]] - reach, 0).tolist(),
                        np.minimum(at[np.r_[cuts, len(at) - 1]] + reach + 1, len(grams)).tolist()))

    def near(self, prints: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
        """(window, item, place in it) for all fingerprints within the radius of a part's."""
        index, found = self.lengths[length], []
        for b, block in enumerate(prints.view(np.uint16).reshape(-1, _BLOCKS).T):
            at = np.flatnonzero(index.known[b].take(block))
            low = index.starts[b][block[at]]
            count = index.starts[b][block[at].astype(np.int32) + 1] - low
            window = np.repeat(at, count)
            turn = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
            member = index.members[b][np.repeat(low, count) + turn]
            close = np.bitwise_count(prints[window] ^ index.prints[member]) <= RADIUS
            found.append(np.column_stack([window[close], index.parts[member[close]]]))
        return map(tuple, np.unique(np.concatenate(found), axis=0).tolist())

    def similarity(self, grams: np.ndarray, item: int) -> float:
        """Weighted Jaccard similarity of a window's shingles and an item's."""
        window, wanted = Counter(grams.tolist()), self.weights[item]
        common = (window & wanted).total()
        return common / (window.total() + wanted.total() - common)


def _matches(words, index: ItemIndex, min_similarity: float) -> dict[tuple[int, int], tuple]:
    """The best window for each (text, item) of a slice of texts."""
    # Windows may run over the end of a text; those are not looked at further.
    grams, best = shingles(words.hashes), {}
    reach = max(index.lengths, default=1) - 1
    blocks = [(at, min(at + POSITIONS_AT_ONCE, end), end) for start, end in index.stretches(grams)
              for at in range(start, end, POSITIONS_AT_ONCE)]
    for start, stop, end in blocks:
        for length, prints in simhashes(grams[start:min(stop + reach, end)], list(index.lengths)):
            for window, item, place in index.near(prints[:stop - start], length):
                at = start + window
                text = int(np.searchsorted(words.first, at, side="right")) - 1
                last = int(words.first[text + 1]) - SHINGLE_WORDS + 1
                if at + length > last:
                    continue
                begin = max(at - place, int(words.first[text]))
                until = min(at - place + len(index.grams[item]), last)
                similarity = index.similarity(grams[begin:until], item)
                if similarity >= min_similarity and similarity > best.get((text, item), (0,))[0]:
                    first = int(begin - words.first[text])
                    best[text, item] = similarity, first, int(until - begin) + SHINGLE_WORDS - 1
    for length, items in index.short.items():
        whole = shingles(words.hashes, length)
        for at in np.flatnonzero(np.isin(whole, np.array(list(items), np.uint64))).tolist():
            text = int(np.searchsorted(words.first, at, side="right")) - 1
            if at + length <= words.first[text + 1]:
                for item in items[int(whole[at])]:
                    best.setdefault((text, item), (1.0, int(at - words.first[text]), length))
    return best


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame,
                         min_similarity: float = MIN_SIMILARITY,
                         items_per_pass: int = ITEMS_PER_PASS) -> DataFrame:
    """Every (document, item) where the document contains the item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Each match gives the word the best window starts at, its
    length and its similarity. Documents without a match give no row, nor do
    null texts. Items of fewer than five words are found where the same words
    stand; items without words are never found. Of windows that tie, the first
    counts. Repeated rows of either table give repeated matches.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text is not null")
    passes = max(1, -(-items.count() // items_per_pass))
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))

    def search(number: int) -> DataFrame:
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        sent = spark.sparkContext.broadcast([tuple(r) for r in part.collect()])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(sent.value, min_similarity)
            for batch in batches:
                rows = []
                for start, column in slices(batch.column(1)):
                    best = _matches(hash_words(column), index, min_similarity)
                    rows += [(batch.column(0)[start + text].as_py(), index.ids[item], first, n, similarity)
                             for (text, item), (similarity, first, n) in sorted(best.items())]
                names = ["doc_id", "item_id", "first_word", "n_words", "similarity"]
                types = [pa.int64()] * 4 + [pa.float64()]
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], names=names)

        return texts.mapInArrow(run, MATCH_SCHEMA)

    return reduce(DataFrame.unionByName, map(search, range(passes)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.
    Rows that share a doc_id go together if one of them has an item."""
    shared_dir(docs.sparkSession)
    leaks = find_benchmark_items(docs, benchmark, **options).select("doc_id").distinct().checkpoint()
    return join_sized(docs, leaks, "doc_id", "left_anti").select(docs.columns)
