"""Row filters. All of them reject NULL, by SQL three-valued logic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose ``column`` differs from ``value`` (exact, case-sensitive).

    NULL is neither equal nor different, so NULL rows are dropped too.
    """
    return df.where(F.col(column) != F.lit(value))


def require_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is not the empty string; a blank is kept."""
    return df.where(F.col(column) != F.lit(""))


def since_cutoff(df: DataFrame, column: str, cutoff: _dt.datetime | _dt.date | str,
                 inclusive: bool = True) -> DataFrame:
    """Keep rows at or after ``cutoff`` (strictly after when not inclusive).

    The literal is cast to the column's own type, so the comparison stays a
    plain column-to-literal predicate that reaches the Parquet or JDBC scan.
    """
    col_type = df.schema[column].dataType
    # Pass the bound as wall-clock text so no time zone shifts it on the way.
    if isinstance(cutoff, _dt.datetime):
        cutoff = cutoff.isoformat(sep=" ")
    elif isinstance(cutoff, _dt.date):
        cutoff = cutoff.isoformat()
    bound = F.lit(cutoff).cast(col_type)
    cond = F.col(column) >= bound if inclusive else F.col(column) > bound
    return df.where(cond)
