"""Keyed deduplication and lookup cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.functions.expressions import trim_text


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def dedupe_by_key(df: DataFrame, keys: str | Sequence[str],
                  order_by: str | Sequence[str]) -> DataFrame:
    """Keep one whole row per key: the one with the smallest ``order_by``.

    ``min_by`` is an aggregate with a map-side partial step, so every task
    reduces its own copies of a key before the shuffle and a hot key costs
    one row per task, not one row per copy. The result does not depend on
    how the input is split, as long as ``keys`` + ``order_by`` identify a
    row's content.
    """
    keys, order = _names(keys), _names(order_by)
    cols = df.columns
    # A struct is never NULL itself, so rows with NULL order values count too (first).
    ordering = F.struct(*[F.col(c) for c in order])
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("_row")
    return df.groupBy(*keys).agg(best).select("_row.*")


def dedupe_copies(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows sharing a key are copies.

    Any of the copies is the answer, so this is a plain keyed distinct with
    partial aggregation before the shuffle.
    """
    return df.dropDuplicates([key])


def clean_lookup(df: DataFrame, column: str = "name", order_by: str = "id") -> DataFrame:
    """Clean a category lookup: one row per trimmed, non-empty name.

    In order: rows whose raw name is NULL or exactly ``''`` are dropped (a
    name of only spaces passes and becomes ``''``), the name is trimmed of
    U+0020 spaces, and the row with the smallest ``order_by`` is kept for
    each trimmed name, compared exactly (case and code points count).
    """
    kept = df.where(F.col(column).isNotNull() & (F.col(column) != F.lit("")))
    trimmed = kept.withColumn(column, trim_text(column))
    return dedupe_by_key(trimmed, column, order_by)


def survivor_map(df: DataFrame, column: str = "name", key: str = "id") -> DataFrame:
    """For every row with a non-empty raw name, the key that cleaning keeps.

    Returns ``key`` and ``kept_<key>``: the smallest key among rows with the
    same trimmed name. Rows that cleaning drops for an empty name are absent.
    """
    kept = (df.where(F.col(column).isNotNull() & (F.col(column) != F.lit("")))
              .select(key, trim_text(column).alias("_name")))
    survivors = kept.groupBy("_name").agg(F.min(key).alias(f"kept_{key}"))
    return kept.join(survivors, "_name").select(key, f"kept_{key}")
