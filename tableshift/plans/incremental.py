"""Incremental loads: keep a target current without clearing it.

``merge_by_key`` brings a keyed table up to date with a new version of its
rows (insert new keys, replace changed rows, delete keys no longer present)
and reports what changed. ``HighWaterAppend`` appends only the source rows
added since the last load, remembering the highest source id loaded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableshift.sources.files import (
    list_names,
    path_exists,
    read_text,
    write_text,
)
from tableshift.sources.targets import Load, ParquetTarget, TargetTable, with_generated_keys


def _row_hash(df: DataFrame, key: str) -> F.Column:
    """Hash of a row's values. Hashing skips NULLs, so their places are hashed
    too: a value that moves to another column is a change."""
    others = [F.col(c) for c in df.columns if c != key]
    return F.xxhash64(*others, *[c.isNull() for c in others])


def merge_by_key(target: ParquetTarget, table: TargetTable, rows: DataFrame, key: str = "id",
                 delete_missing: bool = True) -> dict[str, int]:
    """Merge ``rows`` into ``table`` by ``key``.

    New keys are inserted, keys whose row changed are replaced, and (with
    ``delete_missing``) keys absent from ``rows`` are deleted. The table never
    holds two rows with one key, and merging the same rows again changes
    nothing. Returns the counts of inserted, updated, deleted and unchanged
    keys.

    The new content is complete before it replaces the old, so a stopped merge
    leaves the table as it was.
    """
    if not target.exists(table.name):
        target.refresh([Load(table, rows)])
        n = target.row_count(table.name)
        return {"inserted": n, "updated": 0, "deleted": 0, "unchanged": 0}

    current = target.read(table.name).select(*rows.columns)
    old = current.select(F.col(key).alias("_k"), _row_hash(current, key).alias("_old"))
    new = rows.select(F.col(key).alias("_k"), _row_hash(rows, key).alias("_new"))
    diff = old.join(new, "_k", "full_outer").agg(
        F.count_if(F.col("_old").isNull()).alias("inserted"),
        F.count_if(F.col("_old").isNotNull() & F.col("_new").isNotNull()
                   & (F.col("_old") != F.col("_new"))).alias("updated"),
        F.count_if(F.col("_new").isNull()).alias("deleted"),
        F.count_if(F.col("_old") == F.col("_new")).alias("unchanged")).first().asDict()
    if not delete_missing:
        diff["deleted"] = 0
    if diff["inserted"] == 0 and diff["updated"] == 0 and diff["deleted"] == 0:
        return diff

    merged = rows if delete_missing else rows.unionByName(
        current.join(rows.select(key), key, "left_anti"))
    target.overwrite(table, merged)
    return diff


class HighWaterAppend:
    """Append only source rows above the highest source id already loaded.

    Each load writes its rows as one partition of the target table, named
    by the load's high-water mark, and then records the mark in a new marker
    file. A load that stopped after writing but before its marker is redone
    over exactly the same id range on the next run (its partition is
    replaced, not appended), so a rerun never duplicates or skips rows. A
    run with no new source rows appends nothing.
    """

    PARTITION = "load_mark"

    def __init__(self, target: ParquetTarget, table: TargetTable, mark_column: str = "id"):
        self.target = target
        self.table = table
        self.mark_column = mark_column
        self.spark = target.spark

    @property
    def _marks_folder(self) -> str:
        return f"{self.target.root}/_marks/{self.table.name}"

    def confirmed_mark(self) -> int | None:
        """The highest source id of the last completed load."""
        marks = []
        for name in list_names(self.spark, self._marks_folder):
            if name.startswith("mark-"):
                text = read_text(self.spark, f"{self._marks_folder}/{name}")
                if text:
                    marks.append(int(text.strip()))
        return max(marks) if marks else None

    def _written_marks(self) -> list[int]:
        prefix = f"{self.PARTITION}="
        return sorted(int(n[len(prefix):]) for n in list_names(self.spark, self.target.path(self.table.name))
                      if n.startswith(prefix))

    def _write(self, rows: DataFrame, mark: int) -> None:
        first_key = self.target.next_key(self.table)
        out = with_generated_keys(self.table, rows, first_key)
        # A load without rows still leaves a file that names the columns.
        out.write.mode("overwrite").parquet(f"{self.target.path(self.table.name)}/{self.PARTITION}={mark}")
        marker = f"{self._marks_folder}/mark-{mark}"
        # A marker left by an earlier attempt at the same load already says so.
        if not path_exists(self.spark, marker):
            write_text(self.spark, marker, str(mark))

    def _range(self, source: DataFrame, low: int | None, high: int) -> DataFrame:
        col = F.col(self.mark_column)
        cond = col <= F.lit(high)
        if low is not None:
            cond = cond & (col > F.lit(low))
        return source.where(cond)

    def load(self, source: DataFrame, transform: Callable[[DataFrame], DataFrame]) -> int | None:
        """Run one load; return its high-water mark, or None when nothing was new."""
        confirmed = self.confirmed_mark()
        for mark in self._written_marks():
            if confirmed is None or mark > confirmed:
                self._write(transform(self._range(source, confirmed, mark)), mark)
                confirmed = mark
        fresh = source if confirmed is None else source.where(F.col(self.mark_column) > F.lit(confirmed))
        high = fresh.agg(F.max(self.mark_column)).first()[0]
        if high is None:
            return None
        self._write(transform(self._range(source, confirmed, high)), int(high))
        return int(high)

    def read(self) -> DataFrame:
        """The target table's rows, without the load partition column."""
        return self.target.read(self.table.name).drop(self.PARTITION)
