"""The corpus operators on small made-up rows, against brute force."""

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tableshift.llm import decontamination, language_id, licenses, line_dedup, mixing, ngram_join, pair_blocks, repeated_text

SCHEMA = "doc_id bigint, text string, source string, node string, size int"
EMPTY = "doc_id bigint, text string, source string, lang string, item_id bigint"


def text(seed: int, n: int) -> str:
    """Made-up prose of ``n`` words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd and very long texts; two columns clash with names used inside."""
    base = text(1, 200)
    near = [" ".join([*base.split()[:i * 9], f"x{i}", *base.split()[i * 9 + 1:]]) for i in range(1, 8)]
    texts = [base, base.upper() + "!", *near, None, "", "...", "one two", "One, two", text(2, 20_000), text(3, 60),
             base, text(4, 30) + "\n" + text(3, 60)]
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def words(value):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").lower())


def grams(value):
    w = words(value)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_near_duplicates_equal_brute_force(docs, joins):
    sets = {r.doc_id: grams(r.text) for r in docs.collect()}
    want = {a: sum(a != b and len(x & y) >= 0.8 * len(x | y) > 0 for b, y in sets.items()) for a, x in sets.items()}
    got = {r.doc_id: r for r in ngram_join.near_duplicates(docs).collect()}
    assert {i: r.n_links for i, r in got.items()} == want
    assert got[16].class_id == got[8].class_id == 0 and got[13].class_id == 12
    assert sorted(r.doc_id for r in ngram_join.drop_near_duplicates(docs).collect()) == sorted(
        i for i, r in got.items() if r.kept)


def test_one_of_repeated_rows_is_kept(spark):
    rows = [(1, text(1, 40)), (1, text(1, 40)), (2, text(1, 40)), (2, text(1, 40)), (3, text(2, 40)), (3, text(2, 40)),
            (4, None), (None, text(3, 40)), (None, text(4, 40))]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    got = sorted(map(tuple, ngram_join.drop_near_duplicates(df).collect()), key=str)
    assert got == sorted([rows[0], rows[4], *rows[6:]], key=str)


def test_benchmark_items_are_found(spark, docs):
    items = [(1, " ".join(text(2, 20_000).split()[15_000:15_040])), (2, text(3, 60)), (3, text(99, 50)),
             (4, None), (5, "one two"), (6, " ".join(text(3, 60).split()[:59] + ["other"]))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for items_per_pass in (2, 1000):
        found = decontamination.find_benchmark_items(docs, benchmark, items_per_pass=items_per_pass).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {
            (14, 1), (15, 2), (17, 2), (15, 6), (17, 6), (12, 5), (13, 5)}
    assert {(r.doc_id, r.first_word) for r in found if r.item_id in (1, 2)} == {(14, 15_000), (15, 0), (17, 30)}
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.count() == docs.count() - 5


def test_only_stretches_near_items_matter():
    # Every fourth text holds an edited part of an item; the last two are repeated rows.
    items = [(i, text(i, 8 + i)) for i in range(60)] + [(60, text(7, 15))]
    texts = []
    for i in range(240):
        own = items[i % 60][1].split()
        own[i % len(own)] = "edited" if i % 8 else own[i % len(own)]
        texts.append(" ".join([text(500 + i, 90), *(own[i % 3:] if i % 4 == 0 else []), text(900 + i, 40)]))
    words = decontamination.hash_words(pa.array([*texts, texts[0], texts[0]]))
    index = decontamination.ItemIndex(items)
    found = decontamination._matches(words, index, 0.8)
    index.stretches = lambda grams: [(0, len(grams))]
    assert len(found) > 30 and found == decontamination._matches(words, index, 0.8)
    assert {i for t, i in found if t == 0} == {i for t, i in found if t == 240} == {i for t, i in found if t == 241}


def test_edited_benchmark_items_are_found(spark):
    # Made-up items with one word replaced: 0.8 similar or more from 49 words on.
    items = [(i, text(1000 + i, 49 + i % 11)) for i in range(440)]
    edited = []
    for i, item in items:
        own = item.split()
        own[random.Random(i).randrange(4, len(own) - 4)] = "edited"
        edited.append((i, f"{text(3000 + i, 20)} {' '.join(own)} {text(5000 + i, 20)}"))
    found = decontamination.find_benchmark_items(spark.createDataFrame(edited, "doc_id bigint, text string"),
                                                 spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert all(r.doc_id == r.item_id and r.similarity >= 0.8 for r in found)
    assert len(found) >= 0.95 * len(items)


def test_items_short_of_some_words_are_found(spark):
    items = [(n, text(n, n)) for n in range(10, 60)]
    docs = [(n * 10 + k, " ".join(part)) for n, item in items for own in [item.split()] for less in [(n - 4) // 5]
            for k, part in enumerate([own[:-1], own[1:], own[:n - less], own[less:]])]
    found = decontamination.find_benchmark_items(spark.createDataFrame(docs, "doc_id bigint, text string"),
                                                 spark.createDataFrame(items, "item_id bigint, text string")).collect()
    want = {i: len(t.split()) for i, t in docs if len(t.split()) - 4 >= 0.8 * (i // 10 - 4)}
    assert {r.doc_id: r.n_words for r in found} == want
    assert all(r.item_id == r.doc_id // 10 and r.first_word == 0 for r in found)


def test_repeated_strings_equal_brute_force(spark, joins):
    a = text(5, 80)
    texts = [a, None, "", "é" * 120, "ab" * 150, a[:150] + "!" + a[150:], a, "x" * 99, "x" * 99, "é" * 70 + a[:120]]
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = [False] * len(data)
        for j in range(len(data) - 99):
            if data[j:j + 100] in seen:
                gone[j:j + 100] = [True] * 100
            seen.add(data[j:j + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    # The small limit splits all buckets.
    for limit in (repeated_text.SETTLED_BYTES, 60):
        found = repeated_text.remove_repeats(df, settled_bytes=limit).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == want


def test_repeated_lines_are_deleted(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\n\n b\nc\ny"), (3, "b\nc\nd\na\nb"), (4, None), (5, "a\nb"), (6, "q\nq\nq\nq"), (7, "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("hash", F.lit(1))
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(df).collect()}
    assert got == {1: ("a\nb\nc\nd", 0), 2: ("x\n\ny", 3), 3: ("a\nb", 3), 4: (None, 0), 5: ("a\nb", 0),
                   6: ("q", 3), 7: ("", 0)}


def test_lines_are_compared_without_line_ends(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "a\r\nb\r\nc\r\n"), (3, "\ta\n  b\t\nc\x0b\nz"), (4, "a b\nb c\nc d"), (2, "a\r\nb\r\nc\r\n")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = [tuple(r) for r in line_dedup.remove_repeated_lines(df).collect()]
    assert sorted(got) == [(1, "a\nb\nc\nd", 0), (2, "", 3), (2, "", 3), (3, "z", 3), (4, "a b\nb c\nc d", 0)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_texts_of_very_many_repeated_lines(spark, monkeypatch, broadcast):
    if not broadcast:
        monkeypatch.setattr(pair_blocks, "SENT_ROWS", 0)
        monkeypatch.setattr(line_dedup, "SENT_ROWS", 0)
        monkeypatch.setattr(pair_blocks, "LARGE_GROUPS", 20)
    n = 100_000 if broadcast else 2_000
    lines = [f"line {i % (n // 2)}" for i in range(n)]
    df = spark.createDataFrame([(1, "\n".join(lines)), (2, "x\n" * n + "y"), (3, "\n".join(lines[:50]) + "\nend")], "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(df).collect()}
    assert got == {1: ("\n".join(lines[:n // 2]), n // 2), 2: ("x\ny", n - 1), 3: ("end", 50)}


def test_long_passages_of_few_lines_are_deleted(spark):
    long, half, other, short = text(20, 50), text(21, 30), text(22, 30), text(23, 49)
    rows = [(1, long), (2, f"a\n {long}\nb"), (3, long), (4, f"{half}\n\n{other}\nc"), (5, f"d\n{half}\n{other}"),
            (6, half), (7, short), (8, short), (9, f"{long}\na"), (10, f"e\n{long}\na")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.remove_repeated_lines(df).collect()}
    assert got == {**{i: (t, 0) for i, t in rows}, 2: ("a\nb", 1), 3: ("", 1), 5: ("d", 2), 9: ("a", 1), 10: ("e", 2)}


def test_mix_meets_its_targets(spark):
    sizes = {"a": 40, "b": 300, "c": 300, None: 100}
    rows = [(i * 10 + k, "w " * (1 + i % 7), s) for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    df = spark.createDataFrame([*rows, (-1, None, "a"), (-2, " ", "z")], "doc_id bigint, text string, source string")
    got = mixing.mix_schedule(df).collect()
    total = {s: sum(r.size for r in got if r.source == s) for s in [*sizes, "z"]}
    # Weights 5, 2, 1, 5 (z), 2 (null): a and null are full at twice their size, z is empty.
    rest = 1.5 * sum(total.values()) - 2 * total["a"] - 2 * total[None]
    want = {"a": 2 * total["a"], None: 2 * total[None], "b": rest * 2 / 3, "c": rest / 3, "z": 0}
    for source, target in want.items():
        mine = [r for r in got if r.source == source]
        assert mine[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in mine) - target) <= 14
    assert all(r.taken <= 2 * r.size for r in got)
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_schedule(df.repartition(5)).collect()), key=str)


def test_license_places(spark):
    rows = [(1, "Under the MIT License, under the mit license"), (2, "CC-BY-NC 4.0 cc by nc"), (3, None), (4, "mit license"),
            (5, "GNU General Public License, version 3"), (6, "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("label", F.lit("x"))
    got = {r.doc_id: tuple(r)[1:] for r in licenses.scan_licenses(df).collect()}
    none = (None, None, "", "", 0.0)
    assert got == {1: (8, 2, 0, 4, "mit", "mit", 1.0), 2: (8, 2, 0, 5, "cc-by-nc", "cc-by-nc", 1.0), 3: (0, 0, *none),
                   4: (2, 0, *none), 5: (6, 0, None, None, "", "gpl-3", 1.0), 6: (0, 0, *none)}


def test_license_notices_with_differing_words(spark):
    gpl = "GNU General Public License as published by the Free Software Foundation, either version 3"
    rows = [(gpl, "gpl-3"), (gpl.replace("3", "2 of the License"), "gpl-2"), (gpl.replace(" either", ""), "gpl-3"),
            (gpl.replace("License", "Licence"), "gpl-3"), (gpl.replace("General", "Lesser General"), "lgpl"),
            (gpl.replace("General", "Affero General"), ""), (gpl.replace("3", "4"), ""),
            ("GNU General Public License version 4", "")]
    for label, notice in licenses.NOTICES:
        own = notice.split()
        if len(own) < licenses.WORDS_PER_CHANGE:
            continue
        fixed = {k + i for k in range(len(own)) if " ".join(own[k:k + 3]) in licenses.DECIDING for i in range(3)}
        for i in set(range(1, len(own) - 1)) - fixed:
            rows += [(" ".join(["a", *own[:i], "other", *own[i + 1:], "b"]), label),
                     (" ".join(["a", *own[:i], "other", *own[i:], "b"]), label)]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id bigint, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(df).collect()}
    assert [(t, got[i]) for i, (t, _) in enumerate(rows)] == rows


def test_repeated_rows_are_scanned_one_by_one(spark):
    df = spark.createDataFrame([(1, "under the MIT license")] * 3 + [(1, "x"), (None, "cc by nc")], "doc_id bigint, text string")
    got = sorted(((r.doc_id, r.n_words, r.n_base, r.labels) for r in licenses.scan_licenses(df).collect()), key=str)
    assert got == [(1, 1, 0, "")] + [(1, 4, 1, "mit")] * 3 + [(None, 3, 1, "cc-by-nc")]


def test_languages_are_told_apart(spark):
    def sentence(lang, i):
        rng = random.Random(f"{lang}{i}")
        return " ".join("".join(rng.choices(lang, k=5)) for _ in range(30))

    made_up = {"xx": "aeioulm", "yy": "krtzpé"}
    rows = [(i * 2 + k, sentence(chars, i), lang) for k, (lang, chars) in enumerate(made_up.items()) for i in range(80)]
    df = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 34", "xx"), (902, "aeiou " * 9000, None)],
                               "doc_id bigint, text string, lang string")
    network = language_id.train_language_network(df.where("doc_id < 100 or doc_id >= 900"))
    got = {r.doc_id: r for r in language_id.predict_languages(df, network).collect()}
    held_out = [(got[i].lang_pred, lang) for i, _, lang in rows if i >= 100]
    assert sum(a == b for a, b in held_out) >= 0.95 * len(held_out)
    assert [got[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "xx"]
    assert all(0 <= r.score <= 1 for r in got.values())


@pytest.mark.parametrize("operator", [
    mixing.mix_schedule, licenses.scan_licenses, repeated_text.remove_repeats, ngram_join.near_duplicates,
    lambda df: line_dedup.remove_repeated_lines(df).select("doc_id", "removed_lines", "text")],
    ids=["mix", "licenses", "strings", "near duplicates", "lines"])
def test_extra_columns_change_nothing(spark, operator):
    """Over very long texts, repeated rows and nulls, with columns named like those used inside."""
    long = text(7, 20_000)
    rows = [(1, long, "a"), (2, long, "b"), (2, long, "b"), (3, None, None), (4, "Under the MIT license\n" + long, "a"), (5, "", "b")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, source string").coalesce(1)
    inside = ["size", "place", "slice", "row", "key", "part", "copy", "taken", "target", "words", "grams", "labels", "label", "start",
              "n_bytes", "sha", "first", "kept", "n", "line", "lines", "hash", "position", "removed_lines", "class_id", "bucket"]
    extra = df.withColumns({name: F.lit("x") for name in inside})
    plain = sorted(map(str, operator(df).collect()))
    assert len(plain) == len(rows) and sorted(map(str, operator(extra).collect())) == plain


def test_empty_tables(spark):
    none = spark.createDataFrame([], EMPTY)
    for result in (ngram_join.near_duplicates(none), decontamination.find_benchmark_items(none, none),
                   repeated_text.remove_repeats(none), line_dedup.remove_repeated_lines(none), mixing.mix_schedule(none),
                   licenses.scan_licenses(none),
                   language_id.predict_languages(none, language_id.train_language_network(none))):
        assert result.collect() == []
