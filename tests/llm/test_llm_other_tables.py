"""Embeddings, conversations and pages on small made-up rows."""

import base64
import hashlib
from pathlib import Path

import numpy as np

from tableshift.llm import chat_format, embedding_dedup, warc


def test_embedding_links_equal_brute_force(spark, joins):
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((6, 16))
    vectors = [(c + rng.standard_normal(16) * 0.15).tolist() for c in centres for _ in range(12)]
    vectors += [vectors[0]] * 5 + [[2 * x for x in vectors[0]]]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>").repartition(3)
    got = {r.vec_id: r for r in embedding_dedup.embedding_groups(df).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors), len(got)))
    assert {got[i].component_id for i in range(72, 78)} == {0}
    assert embedding_dedup.embedding_groups(df.where("false")).collect() == []


def test_repeated_and_extreme_vectors(spark):
    # Large groups of near copies, ids that repeat, columns with names used inside, and components near the limits.
    rng = np.random.default_rng(1)
    centre = rng.standard_normal(24)
    near = [(i, (centre + rng.standard_normal(24) * 0.1).tolist()) for i in range(700)]
    far = [(1000, [1e308] * 24), (1001, [1e-308] * 24), (1001, [1e-308] * 24), (1002, [-1e308] * 24), (5, [1e308] * 23 + [0.0])]
    rows = [(i, v, "x", 1) for i, v in near + far]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, node string, size int").repartition(4)
    got = embedding_dedup.embedding_groups(df).collect()
    unit = np.array([v for _, v in near]) / np.linalg.norm([v for _, v in near], axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert len(got) == len(rows)
    assert {(r.vec_id, r.n_links) for r in got if r.vec_id < 700} == {(i, int(n)) for i, n in enumerate(links)} | {(5, 3)}
    assert {(r.n_links, r.component_id, r.kept) for r in got if r.vec_id in (1000, 1001)} == {(3, 5, False)}
    assert [(r.n_links, r.component_id) for r in got if r.vec_id == 1002] == [(0, 1002)]


def test_conversations_read_back(spark):
    # Made-up turns whose texts look like control strings.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"[\INST] <\\/s> <s"), (1, 2, "we]ird é", "[/ROLE]"),
            (2, 1, "assistant", "b"), (2, 0, "user", None), (2, None, None, "last"), (2, 1, "assistant", "b"), (3, 0, "assistant", "")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat_format.format_conversations(df)
    got = {r.conv_id: r for r in formatted.collect()}
    assert [tuple(t) for t in got[1].turns] == [r[2:] for r in rows[:3]]
    assert [tuple(t) for t in got[2].turns] == [("user", ""), ("assistant", "b"), ("assistant", "b"), ("", "last")]
    assert got[2].formatted == "[INST][/INST]<s>b</s><s>b</s>[ROLE:]last[/ROLE]"
    assert all(r.round_trip for r in got.values())
    digests = {r.conv_id: r for r in chat_format.conversation_digests(formatted).collect()}
    assert digests[1].loss_sha256 == hashlib.sha256(rows[1][3].encode()).hexdigest()
    assert digests[2].loss_chars == 2 and digests[3].loss_chars == 0
    assert chat_format.format_conversations(df.where("false")).collect() == []


def test_archives_read_back(spark, scratch):
    pages = [(1, "http://a/ b", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "u", "<p>é</p>"), (5, "u", "x" * 200_000), (5, "u", "y")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(2)
    manifest = warc.write_archives(df, f"{scratch}/archive", "2024-01-02T03:04:05Z", file_bytes=200)
    assert manifest.count() > 1
    rows = warc.read_archives(spark, f"{scratch}/archive").collect()
    got = {(r.page_id, r.payload_bytes): (r.record_type, r.refers_to, r.payload_digest) for r in rows}

    def digest(text):
        return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()

    assert len(rows) == 6 and got == {
        (1, 9): ("revisit", 4, digest("<p>é</p>")), (2, 0): ("revisit", 3, digest("")), (3, 0): ("response", None, digest("")),
        (4, 9): ("response", None, digest("<p>é</p>")), (5, 200_000): ("response", None, digest("x" * 200_000)),
        (5, 1): ("response", None, digest("y"))}
    warc.write_archives(df.where("false"), f"{scratch}/none", "2024-01-02T03:04:05Z")
    assert warc.read_archives(spark, f"{scratch}/none").collect() == []


def test_equal_pages_make_equal_archives(spark, scratch):
    rng = np.random.default_rng(3)
    pages = [(int(i) ** 3, f"http://x/{i}", rng.bytes(40_000).hex() if i % 5 else "same", "x", 1) for i in range(300)]
    files = []
    for run in range(2):
        df = spark.createDataFrame(pages[::1 - 2 * run], "page_id bigint, url string, html string, file string, records int")
        manifest = warc.write_archives(df.repartition(3 + run), f"{scratch}/{run}", "2024-01-02T03:04:05Z", file_bytes=1 << 20)
        assert manifest.agg({"records": "sum"}).first()[0] == 300
        files.append({r.file.rpartition("/")[2]: Path(r.file).read_bytes() for r in manifest.collect()})
    assert files[0] == files[1] and len(files[0]) > 5
