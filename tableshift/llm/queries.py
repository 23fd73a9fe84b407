"""The operators applied to whole tables: functions of (spark, folder), where
the folder holds ``<table>.parquet`` for each table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm import (
    decontamination,
    embedding_dedup,
    language_id,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    repeated_text,
    vector_codes,
    warc,
    whitening,
)
from tableshift.session import run_folder
from tableshift.sources.files import remove_own_folder


# The pages carry no date of their own.
CAPTURED = "2025-01-01T00:00:00Z"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out() -> Column:
    """A fixed quarter of the documents, which no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item it contains."""
    return decontamination.find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without runs of lines that stand earlier."""
    return line_dedup.remove_repeated_lines(table(spark, folder, "documents")).select("doc_id", "removed_lines", "text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    network = language_id.train_language_network(docs.where(~held_out()))
    return language_id.predict_languages(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding."""
    return embedding_dedup.embedding_groups(table(spark, folder, "embeddings"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mixing.mix_schedule(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that start earlier."""
    return repeated_text.remove_repeats(table(spark, folder, "documents")).drop("kept")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what they hold."""
    target = run_folder(spark, "archives")
    try:
        warc.write_archives(table(spark, folder, "pages"), target, CAPTURED)
        return warc.read_archives(spark, target, payloads=False).drop("payload").checkpoint()
    finally:
        remove_own_folder(spark, target)


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight codebook indexes, with its error."""
    return vector_codes.compress_vectors(table(spark, folder, "embeddings"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest whitened components of every embedding."""
    return whitening.whiten_vectors(table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"))
