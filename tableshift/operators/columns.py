"""Projections over open schemas.

Jobs name what to drop, rename, set or copy; every other column passes
through unchanged. Dropping an absent column does nothing and setting an
existing column replaces it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove ``names``; names that are absent are ignored."""
    return df.drop(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns to the target's names; absent names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def set_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Add or overwrite constant columns (audit users, language, status...).

    A value may be a plain Python constant or a ready ``Column``.
    """
    cols = {name: v if isinstance(v, Column) else F.lit(v) for name, v in values.items()}
    return df.withColumns(cols) if cols else df


def copy_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Add ``new`` as a copy of ``old`` for each ``new: old`` pair."""
    return df.withColumns({new: F.col(old) for new, old in mapping.items()})


def split_child_table(df: DataFrame, key: str, foreign_key: str,
                      drop: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Turn an attribute embedded in a parent row into a child table.

    One child row per parent row: the parent key becomes the foreign key and
    the parent-only columns in ``drop`` are removed.
    """
    return df.withColumnRenamed(key, foreign_key).drop(*drop)
