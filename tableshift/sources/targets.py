"""Targets: where migrated tables are loaded.

A target table either keeps the source ids as its key (``keep_ids``), lets
the target generate the key (``key`` set, ``keep_ids`` false: rows arrive
without it), or has no key at all (a link table).

:class:`ParquetTarget` stores each version of a table in a folder of its own.
A refresh writes all its tables to new folders, then one small new file names
the folders that are current. Readers therefore see either the complete old or
the complete new contents, wherever a run stops, and a rerun needs no cleanup.

A large table that changes a little at a time can be kept in buckets of
neighbouring ids, a folder each. :meth:`ParquetTarget.replace_parts` then
rewrites only the buckets that changed and leaves the other folders current.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.sources.files import (
    list_names,
    move_own_folder,
    path_exists,
    read_text,
    remove_own_folder,
    write_text,
)


# Ids in one bucket of a table kept in buckets: a file of some 100 MB.
IDS_PER_BUCKET = 1_000_000
_BUCKET = "_bucket"


@dataclass(frozen=True)
class TargetTable:
    """A table of the target schema and how its key is filled."""

    name: str
    key: str | None = "id"
    keep_ids: bool = False

    @property
    def generates_keys(self) -> bool:
        return self.key is not None and not self.keep_ids


@dataclass(frozen=True)
class Load:
    """One table's new content, produced by a job."""

    table: TargetTable
    frame: DataFrame


@dataclass(frozen=True)
class TablePart:
    """Some buckets of a table, and the rows in them (None: no such table yet)."""

    table: TargetTable
    key: str
    ids_per_bucket: int
    buckets: Sequence[int]
    rows: DataFrame | None


def with_generated_keys(table: TargetTable, df: DataFrame, first_key) -> DataFrame:
    """Add the table's generated key in front, when the rows arrive without it.

    Keys are unique across the whole write and start at ``first_key`` (a
    Column or number). They are computed inside each write task from the
    task's partition number and row position, so no task waits on another
    and no rows pass through the driver.
    """
    if not table.generates_keys or table.key in df.columns:
        return df
    start = first_key if hasattr(first_key, "alias") else F.lit(first_key)
    key = (start + F.monotonically_increasing_id()).cast("bigint").alias(table.key)
    return df.select(key, *df.columns)


def _bucket(key: str, ids_per_bucket: int) -> Column:
    """The bucket of an id; ids that are missing have bucket -1."""
    return F.coalesce(F.floor(F.col(key).cast("decimal(20,0)") / ids_per_bucket).cast("bigint"), F.lit(-1))


def _all_folders(folders: Mapping[str, str | dict]) -> Iterable[str]:
    for held in folders.values():
        yield from [held["empty"], *held["buckets"].values()] if isinstance(held, dict) else [held]


class ParquetTarget:
    """A target schema stored as Parquet folders under ``root``.

    ``root/_current`` holds one numbered file per refresh; the last one names
    the folder of every refreshed table, or those of its buckets. Other tables
    stand in ``root/<name>``. ``ids_per_bucket`` applies to tables that are cut
    into buckets from now on; tables that are already cut keep their own.
    """

    def __init__(self, spark: SparkSession, root: str, ids_per_bucket: int = IDS_PER_BUCKET):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ids_per_bucket = ids_per_bucket
        self._own: set[str] = set()

    def _switches(self) -> list[str]:
        return sorted(n for n in list_names(self.spark, f"{self.root}/_current") if n.isdigit())

    def _folders(self) -> dict[str, str | dict]:
        """The current folder, below the root, of every refreshed table. For a
        table in buckets: its ids per bucket, key and the folder of each bucket."""
        done = self._switches()
        return json.loads(read_text(self.spark, f"{self.root}/_current/{done[-1]}")) if done else {}

    def path(self, name: str) -> str:
        """The folder that holds the table's current rows."""
        folder = self._folders().get(name, name)
        if isinstance(folder, dict):
            raise ValueError(f"{name} is kept in buckets and has no single folder")
        return f"{self.root}/{folder}"

    def exists(self, name: str) -> bool:
        return isinstance(self._folders().get(name), dict) or path_exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        held = self._folders().get(name)
        return self._read_buckets(held, held["buckets"]) if isinstance(held, dict) else self.spark.read.parquet(self.path(name))

    def _read_buckets(self, held: dict, buckets: Iterable[str]) -> DataFrame:
        folders = [held["buckets"][b] for b in buckets if b in held["buckets"]]
        # The empty folder gives the columns where no bucket has rows.
        return self.spark.read.parquet(*[f"{self.root}/{folder}" for folder in [held["empty"], *folders]])

    def row_count(self, name: str) -> int:
        return self.read(name).count() if self.exists(name) else 0

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        return {name: self.row_count(name) for name in names}

    def next_key(self, table: TargetTable) -> int:
        """The first free generated key of ``table`` (1 when empty or absent)."""
        if not table.generates_keys or not self.exists(table.name):
            return 1
        top = self.read(table.name).agg(F.max(table.key)).first()[0]
        return 1 if top is None else int(top) + 1

    def append(self, table: TargetTable, df: DataFrame) -> None:
        """Append rows without clearing; a generated key continues after the
        largest key already stored."""
        if not self.exists(table.name):
            self.overwrite(table, df)
            return
        out = with_generated_keys(table, df, self.next_key(table))
        if isinstance(self._folders().get(table.name), dict):
            self.overwrite(table, self.read(table.name).unionByName(out))
            return
        out.write.mode("append").parquet(self.path(table.name))

    def overwrite(self, table: TargetTable, df: DataFrame) -> None:
        """Replace a table's rows, which ``df`` may itself read."""
        self._replace([Load(table, df)])

    def _switch(self, folders: Mapping[str, str | dict]) -> None:
        """Make ``folders`` current, all at once: the file that names them is
        complete before it gets its number."""
        done = self._switches()
        number = int(done[-1]) + 1 if done else 1
        draft = f"{self.root}/_current/draft-{uuid.uuid4().hex}"
        write_text(self.spark, draft, json.dumps(dict(folders)))
        if not move_own_folder(self.spark, draft, f"{self.root}/_current/{number:012d}"):
            raise RuntimeError(f"another run refreshed {self.root} at the same time")

    def _replace(self, loads: Sequence[Load], clear: Sequence[str] = ()) -> None:
        version = f"refresh-{uuid.uuid4().hex}"
        new = {}
        try:
            for load in loads:
                new[load.table.name] = f"{version}/{load.table.name}"
                out = with_generated_keys(load.table, load.frame, 1)
                out.write.parquet(f"{self.root}/{new[load.table.name]}")
            for name in clear:
                if name not in new and self.exists(name):
                    new[name] = f"{version}/{name}"
                    empty = self.spark.createDataFrame([], self.read(name).schema)
                    empty.write.parquet(f"{self.root}/{new[name]}")
        except BaseException:
            remove_own_folder(self.spark, f"{self.root}/{version}")
            raise
        self._make_current(version, new)

    def _make_current(self, version: str, new: Mapping[str, str | dict]) -> None:
        """Switch to the new folders, those below ``version``, and remove the ones
        that this object wrote earlier and that no table needs any more."""
        # From here on the new folders may be current, so they stay if this stops.
        folders = {**self._folders(), **new}
        self._switch(folders)
        needed = set(_all_folders(folders))
        for folder in self._own - needed:
            remove_own_folder(self.spark, f"{self.root}/{folder}")
        self._own = {f for f in needed if f in self._own or f.startswith(f"{version}/")}

    def part(self, table: TargetTable, key: str, ids: DataFrame) -> TablePart:
        """The part of a table that can hold rows with the given ids (one column)."""
        held = self._folders().get(table.name)
        in_buckets = isinstance(held, dict)
        if in_buckets and held["key"] != key:
            raise ValueError(f"{table.name} is kept in buckets of {held['key']}, not {key}")
        size = held["ids_per_bucket"] if in_buckets else self.ids_per_bucket
        buckets = [row[0] for row in ids.select(_bucket(ids.columns[0], size)).distinct().collect()]
        if in_buckets:
            rows = self._read_buckets(held, map(str, buckets))
        else:
            rows = self.read(table.name).where(_bucket(key, size).isin(buckets)) if self.exists(table.name) else None
        return TablePart(table, key, size, buckets, rows)

    def replace_parts(self, parts: Sequence[tuple[TablePart, DataFrame]]) -> None:
        """Put new rows in place of those of each part: all of them or none.

        Only the part's buckets are written. A table that isn't kept in buckets
        yet is cut into them here, once.
        """
        version, new = f"refresh-{uuid.uuid4().hex}", {}
        try:
            for part, rows in parts:
                name, folder = part.table.name, f"{version}/{part.table.name}"
                bucket, held = _bucket(part.key, part.ids_per_bucket), self._folders().get(name)
                first_cut = not isinstance(held, dict)
                if first_cut:
                    if self.exists(name):
                        rows = rows.unionByName(self.read(name).where(~bucket.isin(part.buckets)))
                    held = {"key": part.key, "ids_per_bucket": part.ids_per_bucket, "empty": f"{folder}/empty", "buckets": {}}
                    self.spark.createDataFrame([], rows.schema).write.parquet(f"{self.root}/{held['empty']}")
                # One task a bucket: its size is bounded by its ids.
                (rows.withColumn(_BUCKET, bucket).repartition(_BUCKET)
                     .write.partitionBy(_BUCKET).parquet(f"{self.root}/{folder}/rows"))
                written = {n.removeprefix(f"{_BUCKET}="): f"{folder}/rows/{n}"
                           for n in list_names(self.spark, f"{self.root}/{folder}/rows") if n.startswith(f"{_BUCKET}=")}
                replaced = set(map(str, part.buckets))
                if not first_cut and not replaced.issuperset(written):
                    raise ValueError(f"rows for {name} lie outside the part that they replace")
                kept = {b: f for b, f in held["buckets"].items() if b not in replaced}
                new[name] = {**held, "buckets": {**kept, **written}}
        except BaseException:
            remove_own_folder(self.spark, f"{self.root}/{version}")
            raise
        self._make_current(version, new)

    def refresh(self, loads: Sequence[Load], clear_first: Sequence[str] = ()) -> dict[str, int]:
        """Replace the tables of ``loads`` as one unit: all of them or none.

        ``clear_first`` names extra tables to empty without reloading; absent
        ones stay absent. Each table is written once. Replaced folders are
        removed if this object wrote them; those of earlier runs stay for
        their owner to remove. Returns the row count of each loaded table,
        read back.
        """
        self._replace(loads, clear_first)
        return self.row_counts(load.table.name for load in loads)
