"""Source catalogs: named source tables, read lazily and checked up front.

A catalog maps a source table name (``tickets``, ``news_media``...) to a
DataFrame. Jobs never read files or databases themselves, so the same job
runs on a Parquet folder, a JDBC database, or DataFrames built in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tableshift.sources.files import path_exists
from tableshift.sources.schemas import check_sources

# Source tables of the four application domains, as the jobs name them.
DOMAIN_SOURCES = (
    "report_types", "tickets", "ticket_comments", "ticket_images",
    "news", "news_media", "news_categories",
    "agenda_events", "event_categories",
    "public_works", "work_images", "work_types",
)


class SourceCatalog(Mapping):
    """Named source tables. Each is read once per catalog and then reused."""

    def __init__(self, spark: SparkSession, loaders: Mapping[str, Callable[[], DataFrame]]):
        self.spark = spark
        self._loaders = dict(loaders)
        self._frames: dict[str, DataFrame] = {}
        self._shared: list[DataFrame] = []

    # Mapping interface
    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in self._loaders:
                raise KeyError(f"no source table named {name!r}")
            self._frames[name] = self._loaders[name]()
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._loaders)

    def __len__(self) -> int:
        return len(self._loaders)

    @classmethod
    def parquet(cls, spark: SparkSession, root: str,
                names: Iterable[str] | None = None) -> SourceCatalog:
        """Tables stored as ``root/<name>.parquet`` or ``root/<name>/``."""
        root = root.rstrip("/")

        def loader(name: str) -> Callable[[], DataFrame]:
            def load() -> DataFrame:
                single = f"{root}/{name}.parquet"
                path = single if path_exists(spark, single) else f"{root}/{name}"
                return spark.read.parquet(path)
            return load

        wanted = DOMAIN_SOURCES if names is None else tuple(names)
        return cls(spark, {name: loader(name) for name in wanted})

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> SourceCatalog:
        """A catalog over ready DataFrames."""
        return cls(spark, {name: (lambda df=df: df) for name, df in tables.items()})

    def with_tables(self, **tables: DataFrame) -> SourceCatalog:
        """This catalog plus (or with replaced) ready DataFrames."""
        loaders = dict(self._loaders)
        loaders.update({name: (lambda df=df: df) for name, df in tables.items()})
        out = SourceCatalog(self.spark, loaders)
        out._frames = {k: v for k, v in self._frames.items() if k not in tables}
        return out

    def check(self, names: Iterable[str]) -> None:
        """Check the columns and types of ``names`` before anything is written."""
        check_sources(self, list(names))

    def share(self, names: Iterable[str]) -> None:
        """Keep tables that several jobs of one run read, so each is read once.

        The copy spills to disk when memory runs short and is rebuilt from
        its source if an executor holding part of it is lost.
        """
        for name in names:
            df = self[name].persist(StorageLevel.MEMORY_AND_DISK)
            self._frames[name] = df
            self._shared.append(df)

    def release(self) -> None:
        """Drop the copies kept by :meth:`share`."""
        for df in self._shared:
            df.unpersist()
        self._shared.clear()
