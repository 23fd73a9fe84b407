"""License scans: find license phrases in texts by diagonal voting.

All rolling word three-grams of the texts are joined with those of the license
templates. A match at word p of a text and word q of a template votes for the
diagonal p - q, the place where the template would start. Diagonals next to
each other, as inserted or missing words leave them, are merged; a span is
verified if enough of the template's three-grams stand there: a differing word
breaks three of them, and long templates allow for more such words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM_WORDS = 3
MAX_SHIFT = 2
# One word may differ for so many words of a template.
WORDS_PER_CHANGE = 7

# Phrases that count as a license notice wherever all their words stand in a row.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Further notices. Long ones are found even if a few of their words differ; short
# ones are names, which mean another license with any other word.
NOTICES = [
    ("apache-2", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc0", "cc0 1 0 universal"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("gpl-2", "gnu general public license version 2"),
    ("gpl-2", "gnu general public license as published by the free software foundation version 2"),
    ("gpl-2", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3", "gnu general public license version 3"),
    ("gpl-3", "gnu general public license as published by the free software foundation version 3"),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("lgpl", "gnu lesser general public license as published by the free software foundation"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions"),
    ("mpl-2", "mozilla public license version 2"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
]
# What tells licenses with otherwise equal notices apart; these words may not differ.
DECIDING = {"gnu general public", "gnu lesser general", "foundation version 2", "foundation version 3", "either version 2",
            "either version 3", "commons attribution sharealike", "mozilla public license", "license v 2"}

_TEMPLATE = ["template", "label", "base", "n_grams", "least"]
_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _word_grams(df: DataFrame) -> DataFrame:
    """Add ``words`` of a lower-cased text and ``grams``, a hash at each word."""
    split = df.withColumn("words", F.filter(F.split(F.lower("text"), _BETWEEN), lambda w: w != ""))
    following = [lambda i, n=n: F.get("words", i + n) for n in range(1, GRAM_WORDS)]
    return split.withColumn("grams", F.transform(
        "words", lambda w, i: F.xxhash64(w, *[word(i) for word in following])))


def _template_grams(spark: SparkSession) -> DataFrame:
    rows = []
    for i, (label, text) in enumerate(PHRASES + NOTICES):
        words = text.split()
        n_grams = len(words) - GRAM_WORDS + 1
        deciding = [k for k in range(n_grams) if " ".join(words[k:k + GRAM_WORDS]) in DECIDING]
        least = n_grams - GRAM_WORDS * (len(words) // WORDS_PER_CHANGE)
        rows.append((i, label, text, i < len(PHRASES), n_grams, least, deciding))
    templates = spark.createDataFrame(rows, "template int, label string, text string, base boolean, n_grams int, "
                                            "least int, deciding array<int>")
    grams = _word_grams(templates).select(
        *_TEMPLATE, "deciding", F.posexplode(F.slice("grams", F.lit(1), F.col("n_grams"))).alias("template_word", "gram"))
    return grams.withColumn("decides", F.array_contains("deciding", F.col("template_word")).cast("int")).withColumn(
        "n_deciding", F.size("deciding")).drop("deciding")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The license notices of every document of ``docs`` (doc_id, text).

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, without case. Returns one row per input row: doc_id, n_words,
    n_base (places where a phrase of ``PHRASES`` stands word by word),
    first_word and last_word (the smallest and largest of these places),
    base_labels, labels (with those of ``NOTICES``; sorted, joined by commas)
    and score (the best share of a template found, 0 without a label). Null and
    empty texts have no words. Other columns are ignored.
    """
    # Repeated rows are told apart, so that their matches don't add up.
    texts = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("doc"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The number of words goes ahead of the hashes, so each text is split only once.
    counted = _word_grams(texts).select("doc", F.posexplode(
        F.concat(F.array(F.size("words").cast("bigint")), "grams")).alias("place", "gram"))
    templates = _template_grams(docs.sparkSession).withColumnRenamed("gram", "template_gram")
    met = (counted.join(F.broadcast(templates), (F.col("gram") == F.col("template_gram")) & (F.col("place") > 0), "left")
                  .where("place = 0 or template is not null"))
    start = F.when(F.col("place") > 0, F.col("place") - 1 - F.col("template_word"))
    diagonals = met.groupBy("doc", *_TEMPLATE, "n_deciding", start.cast("bigint").alias("start")).agg(
        F.count("*").alias("votes"), F.sum("decides").alias("decided"), F.max(F.when(F.col("place") == 0, F.col("gram"))).alias("n_words"))

    in_order = Window.partitionBy("doc", "template").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(in_order) > MAX_SHIFT, F.lit(True))
    spans = (diagonals.withColumn("span", F.sum(apart.cast("int")).over(in_order))
                      .groupBy("doc", *_TEMPLATE, "n_deciding", "span")
                      .agg(F.sum("votes").alias("votes"), F.sum("decided").alias("decided"), F.max("n_words").alias("n_words"),
                           F.collect_list(F.when(F.col("votes") == F.col("n_grams"), F.col("start"))).alias("exact")))
    coverage = F.least(F.col("votes") / F.col("n_grams"), F.lit(1.0))
    exact = F.when(F.col("base"), F.col("exact"))
    enough = (F.col("votes") >= F.col("least")) & (F.col("decided") >= F.col("n_deciding"))
    label = F.when(F.when(F.col("base"), F.size("exact") > 0).otherwise(enough), F.col("label"))
    return (spans.withColumn("found", label).groupBy("doc").agg(
        F.max("n_words").alias("n_words"),
        F.coalesce(F.sum(F.size(exact)), F.lit(0)).cast("bigint").alias("n_base"),
        F.min(F.array_min(exact)).alias("first_word"), F.max(F.array_max(exact)).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(F.col("base"), F.col("found")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("found")), ",").alias("labels"),
        F.coalesce(F.max(F.when(F.col("found").isNotNull(), coverage)), F.lit(0.0)).alias("score"))
                 .select("doc.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))
