"""Packing tokenised documents into sequences of a fixed length.

Only a document's length matters for where it fits, so the packing is worked out
on the number of pieces by length, of which there are no more than a sequence has
tokens, however many documents there are:

1. Dominance reduction: for the longest piece left, a set of at most two partners
   is sought with which it can share a sequence without loss, whatever is done
   with the rest (they fill it up, or nothing that fits could use the room
   better). Such sequences are settled for good, as often as their pieces last.
2. The remaining pieces go, longest first, each where the least room is left.

Every rule covers many sequences at once. The documents, numbered by length across
all tasks, then find their place in the list of rules.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.llm.words import slices, text_bytes
from tableshift.operators.numbering import sequence_number
from tableshift.session import shared_dir

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
TOKENIZER = "word_bpe_49k.json"

# Words whose ids a worker remembers at most.
_KNOWN_WORDS = 1 << 20
# A character between words when many are encoded at once.
_MARK = "\x01"
_LETTER = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
_PUNCTUATION = np.array([32 < c < 127 and not chr(c).isalnum() for c in range(256)])
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def _spaced(texts: pa.Array) -> pa.Array:
    """Texts with ASCII letters in lower case and a blank between a letter and
    punctuation, so that fewer words differ. Special tokens would be broken
    by this, so texts are left alone where there may be any."""
    data, offsets = text_bytes(texts)
    if b"<|" in data.tobytes():
        return texts
    letter = _LETTER[data]
    at = np.flatnonzero(letter[:-1] & _PUNCTUATION[data[1:]]) + 1
    data = np.insert(np.where(letter, data | 0x20, data), at, 32)
    offsets = offsets + np.searchsorted(at, offsets)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data))


def _with_room(values: np.ndarray, size: int) -> np.ndarray:
    """The same values with at least ``size`` places, doubled when too few."""
    if size <= len(values):
        return values
    return np.concatenate([values, np.zeros(max(size, 2 * len(values)) - len(values), values.dtype)])


class WordTokenizer:
    """Ids of texts, by a tokenizer that drops white space, ignores case and
    keeps letters and punctuation apart.

    A word is what stands between ASCII blanks. Its ids are remembered, so that
    frequent words are encoded once.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.any_word, self.letters = Tokenizer.from_file(path), Tokenizer.from_file(path)
        # Small ASCII letters alone need no preparation.
        self.letters.normalizer, self.letters.pre_tokenizer = None, pre_tokenizers.WhitespaceSplit()
        tokens = self.letters.get_vocab()
        self.last = np.zeros(max(tokens.values()) + 1, bool)
        self.last[[i for token, i in tokens.items() if token.endswith("</w>")]] = True
        self.mark, = self._ids(self.any_word, [_MARK])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        # Word i has ids[begins[i]:begins[i + 1]]; both arrays have room for more.
        self.begins, self.ids = np.zeros(1 << 16, np.int32), np.zeros(1 << 18, np.uint32)

    @staticmethod
    def _ids(tokenizer, words: list[str]) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Encode new words, many at once."""
        letters = [w for w in words if w.isascii() and w.isalpha() and w.islower()]
        others = [w for w in words if not (w.isascii() and w.isalpha() and w.islower()) and _MARK not in w]
        marked = [w for w in words if _MARK in w]
        plain = self._ids(self.letters, letters)
        mixed = self._ids(self.any_word, [x for w in others for x in (w, _MARK)])
        ends = np.flatnonzero(mixed == self.mark)
        alone = [self._ids(self.any_word, [w]) for w in marked]
        counts = [np.diff(np.flatnonzero(self.last[plain]), prepend=-1), np.diff(ends, prepend=-1) - 1,
                  np.array([len(ids) for ids in alone], np.int64)]
        ids, first = np.concatenate([plain, mixed[mixed != self.mark], *alone]), len(self.known)
        self.known.update(zip(letters + others + marked, range(first, first + len(words))))
        begin = int(self.begins[first])
        self.begins = _with_room(self.begins, len(self.known) + 1)
        self.ids = _with_room(self.ids, begin + len(ids))
        self.begins[first + 1:len(self.known) + 1] = begin + np.cumsum(np.concatenate(counts))
        self.ids[begin:begin + len(ids)] = ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (without nulls) end to end, and where each text's begin and end."""
        words = pc.ascii_split_whitespace(_spaced(texts))
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_pylist()
        if len(self.known) > _KNOWN_WORDS:
            self._forget()
        word = np.fromiter(map(self.known.get, different, repeat(-1)), np.int32, len(different))
        if len(new := np.flatnonzero(word < 0)):
            self._learn([different[i] for i in new])
            word[new] = [self.known[different[i]] for i in new]
        begins, which = self.begins[word], coded.indices.to_numpy()
        counts = (self.begins[word + 1] - begins)[which]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(begins[which] - ends[:-1].astype(np.int32), counts)
        at += np.arange(len(at), dtype=np.int32)
        return self.ids[at], ends[words.offsets.to_numpy() - words.offsets[0].as_py()]


@lru_cache(maxsize=1)
def _word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of this worker, which keeps its words from task to task."""
    return WordTokenizer(path)


def document_pieces(docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's ids, each followed by ``END_TOKEN``, cut where a sequence would be full.

    Returns doc_id, piece (from 0), start, length and the CRC-32 of its ids.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _word_tokenizer(tokenizer)
        for batch in batches:
            for row, column in slices(batch.column(1)):
                ids, ends = encoder.encode(column)
                pieces = []
                for i in range(len(column)):
                    own = np.append(ids[ends[i]:ends[i + 1]], np.uint32(END_TOKEN)).astype("<u4")
                    pieces += [(row + i, k, s, len(part := own[s:s + tokens]), zlib.crc32(part))
                               for k, s in enumerate(range(0, len(own), tokens))]
                rows, *columns = zip(*pieces) if pieces else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()),
                     *(pa.array(c, pa.int64()) for c in columns[1:])],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")))
    return texts.mapInArrow(cut, _PIECES)


class LengthPacking:
    """Rules that place pieces, given the number of pieces of each length.

    A rule is (length, place, per, sequence, offset): from the ``place``-th piece
    of that length on, ``per`` of them stand one after the other in ``sequence``
    from ``offset`` on, the next ones in the sequence after it, and so on.
    """

    def __init__(self, counts: dict[int, int], tokens: int):
        self.tokens, self.sequences = tokens, 0
        self.left = np.zeros(tokens + 1, np.int64)
        self.left[list(counts)] = list(counts.values())
        self.placed = np.zeros(tokens + 1, np.int64)
        self.rules: list[tuple[int, int, int, int, int]] = []

    def place(self, length: int, per: int, first: int, sequences: int, offset: int) -> None:
        """Put ``per`` pieces into each of some consecutive sequences."""
        self.rules.append((length, int(self.placed[length]), per, first, offset))
        self.placed[length] += per * sequences
        self.left[length] -= per * sequences

    def partners(self, longest: int) -> tuple[int, ...] | None:
        """Lengths that can share a sequence with a piece without loss, if any are sure to."""
        self.left[longest] -= 1
        try:
            room = self.tokens - longest
            lengths = np.flatnonzero(self.left[:room + 1])
            if not len(lengths):
                return ()
            best = int(lengths[-1])
            smallest = np.repeat(lengths[:3], np.minimum(self.left[lengths[:3]], 3))[:3]
            if best == room or smallest[:2].sum() > room or len(smallest) < 2:
                return (best,)
            if len(smallest) == 3 and smallest.sum() <= room:
                return None
            # Two partners at most: the best pair, its longer piece first.
            longer = np.repeat(lengths, np.minimum(self.left[lengths], 2))
            other = np.searchsorted(longer, room - longer, side="right") - 1
            other = np.minimum(other, np.arange(len(longer)) - 1)
            sums = np.where(other >= 0, longer + longer[other], 0)
            a = int(sums.argmax())
            if best >= sums[a]:
                return (best,)
            pair = int(longer[a]), int(longer[other[a]])
            above = longer[longer > pair[1]]
            if pair[0] == best and (len(above) < 2 or above[:2].sum() > room):
                return pair
            return None
        finally:
            self.left[longest] += 1

    def reduce(self) -> None:
        """Settle all sequences that dominate every other use of their pieces."""
        for longest in range(self.tokens, 0, -1):
            while self.left[longest] and (partners := self.partners(longest)) is not None:
                together = (longest, *partners)
                times = min(int(self.left[x]) // together.count(x) for x in together)
                offset = 0
                for length in together:
                    self.place(length, 1, self.sequences, times, offset)
                    offset += length
                self.sequences += times

    def best_fit(self) -> None:
        """Place what is left, longest first, each piece where the least room remains."""
        open_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        rooms = 0  # bit r: some sequence has room r
        for length in range(self.tokens, 0, -1):
            while count := int(self.left[length]):
                fitting = rooms >> length
                room = length + (fitting & -fitting).bit_length() - 1 if fitting else self.tokens
                if fitting:
                    first, sequences = open_by_room[room].pop()
                    if not open_by_room[room]:
                        rooms &= ~(1 << room)
                else:
                    first, sequences = self.sequences, -(-count // (room // length))
                    self.sequences += sequences
                per = room // length
                full = min(sequences, count // per)
                rest = min(count - full * per, per - 1) if full < sequences else 0
                for n, start, each in ((full, first, per), (int(rest > 0), first + full, rest),
                                       (sequences - full - int(rest > 0), first + full + int(rest > 0), 0)):
                    if n and each:
                        self.place(length, each, start, n, self.tokens - room)
                    if n and (remaining := room - each * length):
                        open_by_room[remaining].append((start, n))
                        rooms |= 1 << remaining


def pack_documents(docs: DataFrame, tokenizer: str | None = None, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents of ``docs`` (doc_id, text) into sequences of ``tokens`` ids.

    ``tokenizer`` is the file of a tokenizer that drops white space (by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names). Each document
    ends with the id 1. Only documents longer than a sequence are cut. Returns a
    row for each piece: doc_id, piece, start, length, ids_crc32, sequence_id and
    offset; sequences are filled from offset 0 without gaps.

    A null or empty text is the end id alone. Rows that repeat a doc_id are
    packed one by one. Other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    shared_dir(docs.sparkSession)
    pieces = sequence_number(document_pieces(docs, path, tokens).checkpoint(), "number", "length")
    counts = dict(pieces.groupBy("length").count().collect())
    packing = LengthPacking(counts, tokens)
    packing.reduce()
    packing.best_fit()
    before = np.cumsum([0, *(counts.get(length, 0) for length in range(1, tokens))])
    rules = np.array(packing.rules, np.int64).reshape(-1, 5)
    # Numbers go by length, so a rule covers a range of numbers.
    begins = before[rules[:, 0] - 1] + rules[:, 1]
    order = np.argsort(begins)
    sent = docs.sparkSession.sparkContext.broadcast((begins[order], rules[order]))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins, rules = sent.value
        for batch in batches:
            number = batch.column(5).to_numpy() - 1
            rule = np.searchsorted(begins, number, side="right") - 1
            length, _, per, first, offset = rules[rule].T
            sequence, place = np.divmod(number - begins[rule], per)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(first + sequence), pa.array(offset + place * length)],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return pieces.mapInArrow(place, f"{_PIECES}, sequence_id bigint, offset bigint")
