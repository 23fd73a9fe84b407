"""Packing of documents into sequences."""

import os
import random
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from tableshift.llm import packing


def fewest(lengths, tokens):
    """The smallest number of sequences, by trying everything."""
    @lru_cache(None)
    def rest(left, room):
        if not left:
            return 0
        tries = [rest(left[:i] + left[i + 1:], room - x) for i, x in enumerate(left) if x <= room]
        first = [1 + rest(left[1:], tokens - left[0])]
        return min(tries + first)
    return rest(tuple(sorted(lengths, reverse=True)), 0)


def packed(lengths, tokens, reduce_only=False):
    counts = {x: lengths.count(x) for x in lengths}
    plan = packing.LengthPacking(counts, tokens)
    plan.reduce()
    left = [x for x in range(1, tokens + 1) for _ in range(plan.left[x])]
    if not reduce_only:
        plan.best_fit()
    return plan, left


def test_dominating_sets_lose_nothing():
    rng = random.Random(1)
    settled = 0
    for _ in range(300):
        tokens = rng.randint(8, 20)
        lengths = [rng.randint(rng.choice([1, tokens // 4]), tokens) for _ in range(rng.randint(1, 7))]
        plan, left = packed(lengths, tokens, reduce_only=True)
        settled += len(lengths) - len(left)
        assert plan.sequences + fewest(left, tokens) == fewest(lengths, tokens), (tokens, lengths)
    assert settled > 500


def test_rules_fill_sequences_without_gaps():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.choice([rng.randint(1, 60), 7, 33]) for _ in range(rng.randint(1, 400))]
        plan, _ = packed(lengths, 60)
        inside = defaultdict(list)
        for x in set(lengths):
            rules = sorted(r[1:] for r in plan.rules if r[0] == x)
            for (place, per, first, offset), end in zip(rules, [r[0] for r in rules[1:]] + [lengths.count(x)]):
                for i in range(end - place):
                    inside[first + i // per].append((offset + i % per * x, x))
        assert sorted(inside) == list(range(plan.sequences))
        for pieces in inside.values():
            pieces.sort()
            assert [o for o, _ in pieces] == np.cumsum([0, *(x for _, x in pieces)])[:-1].tolist()
            assert sum(x for _, x in pieces) <= 60
        assert plan.sequences <= 1.05 * sum(lengths) / 60 + 2 or max(lengths) > 30


def test_packed_documents_hold_all_tokens(spark):
    # Texts made up for the test: blanks of all kinds, marks after blanks, special tokens, capitals.
    odd = [None, "", " ", "It's THE  end\t́x\x0b!?<|endoftext|> a b c\u0085d", "é ́e I'LL 12345 \U0001f600\U0001f600", "x" * 9000,
           "<|start oftext|> \x1c \x00 ΣΑΣ İ"]
    rng = random.Random(3)
    texts = odd + [" ".join(rng.choice(["uno", "Dos", "tres,", "cuatro"]) for _ in range(n)) for n in [1, 3, 3, 3, 5000, 40, 4095, 8191, *range(50, 400)]]
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, piece string, length int").repartition(3)
    got = packing.pack_documents(df).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    expected = {}
    for i, t, *_ in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        for k, s in enumerate(range(0, len(ids), 4096)):
            expected[i, k] = (s, len(ids[s:s + 4096]), zlib.crc32(ids[s:s + 4096].tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == expected and len(got) == len(expected)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert all(o == sum(n for _, n in pieces[:i]) for i, (o, _) in enumerate(pieces))
        assert sum(n for _, n in pieces) <= 4096
    assert len(sequences) <= sum(r.length for r in got) / 4096 + 2
    again = packing.pack_documents(df.where("doc_id = 7").union(df.where("doc_id = 7"))).collect()
    assert len(again) == 2 and {r.offset for r in again} == {0, again[0].length}
    assert packing.pack_documents(df.where("false")).collect() == []
