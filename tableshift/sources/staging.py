"""Staging: copy source tables to Parquet before jobs run on them.

Reading a database once into files lets every job of a run scan columnar,
splittable files instead of querying the database again.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


def stage_tables(tables: Mapping[str, DataFrame], folder: str,
                 names: Iterable[str] | None = None) -> dict[str, int]:
    """Write each table to ``folder/<name>`` unchanged, replacing earlier
    copies; return the row count read back from each folder.

    Column names, order and types are kept (timestamps stay without time
    zone), and every row is written, copies included.
    """
    counts = {}
    for name in (names if names is not None else tables):
        df = tables[name]
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts[name] = df.sparkSession.read.parquet(path).count()
    return counts
