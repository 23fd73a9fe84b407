"""JDBC sources and targets.

Reads are split over many tasks by a numeric column's range (each task runs
its own ``WHERE`` slice). Writes go from every task in parallel into a staging
table. A task commits its own rows, so one that runs again after its executor
was lost delivers them twice; every row therefore carries a number that stays the
same when a task is repeated, and one row of each number moves on to the target.

A refresh first writes each table's new rows into a staging table, in parallel, and
then, on one connection and in one transaction, deletes the old rows
(children first) and inserts the staged rows (parents first), so readers see
either the old or the new content and a failed job changes nothing.

Targets whose key is an identity column accept explicit source ids through
the staged ``INSERT ... SELECT``; on SQL Server that statement is wrapped in
``SET IDENTITY_INSERT`` on the same connection, which a per-task write
cannot do because that setting belongs to a session.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.session import shared_dir
from tableshift.sources.catalog import SourceCatalog
from tableshift.sources.targets import Load, TargetTable

# The column of a staging table that tells its rows apart.
ROW_NUMBER = "load_row"


@dataclass(frozen=True)
class JdbcConnection:
    """Where a database is and how to talk to it."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    dialect: str = "generic"

    def quote(self, name: str) -> str:
        """A case-sensitive identifier in this database's quoting."""
        if self.dialect == "sqlserver":
            return "[" + name.replace("]", "]]") + "]"
        if self.dialect == "mysql":
            return "`" + name.replace("`", "``") + "`"
        return '"' + name.replace('"', '""') + '"'

    def options(self, **extra) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        opts.update({k: str(v) for k, v in extra.items() if v is not None})
        return opts


@dataclass(frozen=True)
class Split:
    """A read split over ``column`` in ``parts`` ranges between the bounds."""

    column: str
    parts: int
    lower: int | None = None
    upper: int | None = None


def _bounds(spark: SparkSession, conn: JdbcConnection, relation: str, column: str) -> tuple:
    q = conn.quote(column)
    probe = f"(SELECT MIN({q}) AS lo, MAX({q}) AS hi FROM {relation}) bounds"
    row = spark.read.format("jdbc").options(**conn.options(dbtable=probe)).load().first()
    return row[0], row[1]


def _read(spark: SparkSession, conn: JdbcConnection, relation: str, split: Split | None,
          fetch_size: int, push_down: bool) -> DataFrame:
    opts = conn.options(dbtable=relation, fetchsize=fetch_size, preferTimestampNTZ="true",
                        pushDownPredicate=str(push_down).lower())
    if split is not None and split.parts > 1:
        lower, upper = split.lower, split.upper
        if lower is None or upper is None:
            lower, upper = _bounds(spark, conn, relation, split.column)
        if lower is not None and upper is not None:
            opts.update(partitionColumn=split.column, lowerBound=str(lower),
                        upperBound=str(int(upper) + 1), numPartitions=str(split.parts))
    return spark.read.format("jdbc").options(**opts).load()


def jdbc_table_scan(spark: SparkSession, conn: JdbcConnection, table: str,
                    split: Split | None = None, fetch_size: int = 10_000,
                    push_down: bool = True) -> DataFrame:
    """A whole table by its exact name, optionally split by ``split``.

    The first and last ranges are open-ended, so rows outside the bounds
    (and NULLs, in the first range) are still read exactly once.
    """
    return _read(spark, conn, conn.quote(table), split, fetch_size, push_down)


def jdbc_query_scan(spark: SparkSession, conn: JdbcConnection, sql: str,
                    split: Split | None = None, fetch_size: int = 10_000,
                    push_down: bool = True) -> DataFrame:
    """The result of ``sql`` evaluated by the source database, optionally split."""
    return _read(spark, conn, f"({sql}) q", split, fetch_size, push_down)


def jdbc_append(df: DataFrame, conn: JdbcConnection, table: str, batch_size: int = 10_000,
                tasks: int | None = None) -> None:
    """Append ``df`` by column name; the target fills any column that is not
    sent (such as a generated key). Every row arrives once, even if tasks are
    repeated. ``tasks`` caps how many connections write at once."""
    JdbcTarget(df.sparkSession, conn, batch_size, tasks).move_in(TargetTable(table, key=None), df)


def append_keep_ids(df: DataFrame, conn: JdbcConnection, table: TargetTable,
                    batch_size: int = 10_000) -> None:
    """Append rows with their source ids into a table whose key is an
    identity column, without clearing it (inside ``SET IDENTITY_INSERT`` on SQL
    Server). Every row arrives once, even if tasks are repeated."""
    JdbcTarget(df.sparkSession, conn, batch_size).move_in(table, df)


def jdbc_catalog(spark: SparkSession, conn: JdbcConnection, tables: Mapping[str, str],
                 splits: Mapping[str, Split] | None = None) -> SourceCatalog:
    """A source catalog over database tables: ``{source name: table name}``."""
    splits = splits or {}

    def loader(name: str):
        return lambda: jdbc_table_scan(spark, conn, tables[name], splits.get(name))

    return SourceCatalog(spark, {name: loader(name) for name in tables})


def insert_statements(conn: JdbcConnection, table: TargetTable, staging: str, columns: Sequence[str]) -> list[str]:
    """The statements that move staged rows into their table, each row once
    however often it was delivered."""
    q = conn.quote
    cols, number = ", ".join(q(c) for c in columns), q(ROW_NUMBER)
    insert = (f"INSERT INTO {q(table.name)} ({cols}) SELECT {cols} FROM (SELECT {cols}, "
              f"ROW_NUMBER() OVER (PARTITION BY {number} ORDER BY {number}) AS delivery FROM {q(staging)}) staged "
              "WHERE delivery = 1")
    if table.keep_ids and table.key in columns and conn.dialect == "sqlserver":
        return [f"SET IDENTITY_INSERT {q(table.name)} ON", insert, f"SET IDENTITY_INSERT {q(table.name)} OFF"]
    return [insert]


def refresh_statements(conn: JdbcConnection, loads: Sequence[tuple[TargetTable, str, list[str]]],
                       clear_first: Iterable[str] = ()) -> list[str]:
    """The statements that swap staged rows into the target in one transaction.

    ``loads`` lists (table, staging table, columns) parents first. Old rows
    are deleted children first (the reverse order, after any extra tables in
    ``clear_first``), then staged rows are inserted parents first.
    """
    statements = [f"DELETE FROM {conn.quote(name)}" for name in clear_first]
    statements += [f"DELETE FROM {conn.quote(table.name)}" for table, _, _ in reversed(loads)]
    for table, staging, columns in loads:
        statements += insert_statements(conn, table, staging, columns)
    return statements


def numbered_rows(df: DataFrame) -> DataFrame:
    """``df`` with ``ROW_NUMBER``, different for every row. The rows are fixed
    first, so a repeated task sends the same rows with the same numbers."""
    shared_dir(df.sparkSession)
    return df.checkpoint().withColumn(ROW_NUMBER, F.monotonically_increasing_id())


class JdbcTarget:
    """A target database reached over JDBC, with the same interface as
    :class:`tableshift.sources.targets.ParquetTarget`."""

    def __init__(self, spark: SparkSession, conn: JdbcConnection, batch_size: int = 10_000,
                 tasks: int | None = None):
        self.spark = spark
        self.conn = conn
        self.batch_size = batch_size
        self.tasks = tasks

    def read(self, name: str) -> DataFrame:
        return jdbc_table_scan(self.spark, self.conn, name)

    def row_count(self, name: str) -> int:
        sql = f"SELECT COUNT(*) AS n FROM {self.conn.quote(name)}"
        return int(jdbc_query_scan(self.spark, self.conn, sql).first()[0])

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        return {name: self.row_count(name) for name in names}

    def append(self, table: TargetTable, df: DataFrame) -> None:
        """Append without clearing; a generated key is left to the database."""
        self.move_in(table, df.drop(table.key) if table.generates_keys else df)

    def move_in(self, table: TargetTable, df: DataFrame) -> None:
        """Stage ``df`` in parallel, then add its rows in one transaction."""
        staging = f"{table.name}__staging_{uuid.uuid4().hex[:12]}"
        try:
            self._write_staging(df, staging)
            self._execute(insert_statements(self.conn, table, staging, df.columns))
        finally:
            self._execute([f"DROP TABLE IF EXISTS {self.conn.quote(staging)}"])

    def _write_staging(self, frame: DataFrame, staging: str) -> None:
        """Write a staging table from every task in parallel."""
        (numbered_rows(frame).write.format("jdbc").mode("overwrite")
              .options(**self.conn.options(dbtable=self.conn.quote(staging), batchsize=self.batch_size,
                                           numPartitions=self.tasks)).save())

    def _execute(self, statements: Sequence[str]) -> None:
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.conn.properties.items():
            props.setProperty(k, v)
        connection = jvm.java.sql.DriverManager.getConnection(self.conn.url, props)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            try:
                for sql in statements:
                    statement.execute(sql)
                connection.commit()
            except Exception:
                connection.rollback()
                raise
            finally:
                statement.close()
        finally:
            connection.close()

    def refresh(self, loads: Sequence[Load], clear_first: Sequence[str] = ()) -> dict[str, int]:
        """Stage every table in parallel, then swap all of them in one
        transaction; return the row counts read back."""
        run = uuid.uuid4().hex[:12]
        staged = []
        try:
            for load in loads:
                frame = load.frame
                if load.table.generates_keys and load.table.key in frame.columns:
                    frame = frame.drop(load.table.key)
                staging = f"{load.table.name}__staging_{run}"
                staged.append((load.table, staging, frame.columns))
                self._write_staging(frame, staging)
            self._execute(refresh_statements(self.conn, staged, clear_first))
            return self.row_counts(load.table.name for load in loads)
        finally:
            if staged:
                self._execute([f"DROP TABLE IF EXISTS {self.conn.quote(s)}" for _, s, _ in staged])
