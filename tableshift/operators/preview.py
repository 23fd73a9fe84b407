"""Previews: the first rows of a table in a fixed order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def preview_rows(df: DataFrame, n: int = 20, order_by: str | Sequence[str] = "id") -> DataFrame:
    """The ``n`` first rows by ``order_by``, all columns unchanged.

    Planned as a top-``n`` per task followed by one merge of at most
    ``n`` rows per task, so the table is never sorted as a whole.
    """
    keys = [order_by] if isinstance(order_by, str) else list(order_by)
    return df.orderBy(*keys).limit(n)
