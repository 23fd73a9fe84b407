"""The corpus pipeline as a whole, and its stages on odd rows."""

import random
from collections import Counter

import corpus_pipeline
from tableshift.llm import language_id, mixing

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, letters: str, n: int = 60) -> str:
    """Made-up prose in a language with its own letters."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


def documents():
    rows = [(i, prose(i, letters), lang, "ab"[i % 3 == 0], 1)
            for i in range(120) for lang, letters in [("en", "abcdefgh"), ("es", "mnopqrst")][i % 2:][:1]]
    item = prose(999, "abcdefgh", 30)
    rows += [(200, None, "en", "a", None), (201, "12345 !!! 67", None, None, 1),       # no language
             (202, rows[4][1], "en", "a", 1), (203, rows[4][1] + " end", "en", "b", 1),  # copies of 4, one on an equal line
             (204, f"{prose(77, 'abcdefgh')} {item} {prose(78, 'abcdefgh')}", "en", "a", 1),
             (6, rows[6][1], "en", "a", 1)]                                            # a repeated row
    return rows, item


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, scratch):
    rows, item = documents()
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch)
    taken = Counter(r.doc_id for r in out.collect())
    assert set(range(120)) >= set(taken) and len(taken) >= 60
    assert max(taken.values()) <= 2

    empty = f"{scratch}/empty"
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{empty}/documents.parquet")
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(f"{empty}/benchmark.parquet")
    assert corpus_pipeline.run(spark, empty).collect() == []


def test_stages_before_the_mix_keep_clean_documents(spark, scratch):
    rows, item = documents()
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for (_, stage), gone in zip(corpus_pipeline.STAGES[:4], ({200, 201}, {202}, {203}, {204})):
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        left = stage(spark, docs, scratch)
        assert left.columns == docs.columns
        docs = left.checkpoint()
        assert before - {r.doc_id for r in docs.select("doc_id").collect()} == gone
    assert docs.count() == 120


def test_mixed_documents_and_unknown_languages(spark):
    rows, _ = documents()
    docs = spark.createDataFrame(rows, DOCUMENTS).drop("n_chars").withColumn("n_chars", mixing.F.lit("x"))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == [*docs.columns, "finish_time"]
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len((r.text or "").split())
    assert words["a"] > words["b"] > 0
    known = language_id.drop_unknown_languages(docs, mixing.F.lit(True))
    assert {r.doc_id for r in known.collect()} == {r[0] for r in rows} - {200, 201}
