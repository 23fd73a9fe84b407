"""A training corpus from raw documents, in five stages.

Every stage works on all that the one before it kept and writes its result to
the shared folder, so a run can lose executors at any time, and each stage's
output can be looked at. ``run`` returns the mixed corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm import decontamination, language_id, line_dedup, mixing, ngram_join
from tableshift.llm.queries import held_out, table
from tableshift.session import run_folder
from tableshift.sources.files import remove_own_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    return language_id.drop_unknown_languages(docs, ~held_out())


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete repeated runs of lines, and documents of which nothing is left."""
    cleaned = line_dedup.remove_repeated_lines(docs)
    left = cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length.cast("bigint")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate class."""
    return ngram_join.drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as the mix takes them, repeats included, in its order."""
    return mixing.mix_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", delete_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("mixing sources to target weights", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; the last result stays in the
    shared folder, the others are removed."""
    docs, earlier = table(spark, sf_dir, "documents"), None
    for _, stage in STAGES:
        folder = run_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        if earlier:
            remove_own_folder(spark, earlier)
        earlier = folder
    return docs
