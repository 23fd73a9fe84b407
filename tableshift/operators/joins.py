"""Equi-joins that stay fast when the right side is large or a key is hot.

Two rules guide every join here:

* A side is broadcast only after a count of its rows and text bytes proves it
  small (``tableshift.join.broadcastMaxRows`` and ``BROADCAST_MAX_TEXT_BYTES``).
  Beyond that the join shuffles.
* When the join shuffles, keys of the left side that hold a large share of
  its rows are found exactly with a map-side-combined count. Their rows are
  joined against a broadcast of the matching right rows, and only the
  remaining rows go through the shuffle, so no single task receives a hot
  key. The hot-key list is bounded by ``1 / share`` values.

The right side's key is expected to be unique (a parent or lookup id), which
bounds the broadcast of the right rows for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift.session import setting

BROADCAST_MAX_ROWS_KEY = "tableshift.join.broadcastMaxRows"
HOT_KEY_SHARE_KEY = "tableshift.join.hotKeyShare"
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_TEXT_BYTES = 64 << 20

_RIGHT_KEY = "__right_key"


def broadcast_max_rows(df: DataFrame) -> int:
    return int(setting(df.sparkSession, BROADCAST_MAX_ROWS_KEY, DEFAULT_BROADCAST_MAX_ROWS))


def hot_key_share(df: DataFrame) -> float:
    """Share of rows above which one key counts as hot.

    By default a key is hot when it alone holds more rows than an average
    shuffle partition would.
    """
    spark = df.sparkSession
    configured = setting(spark, HOT_KEY_SHARE_KEY, None)
    if configured is not None:
        return float(configured)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return 1.0 / max(partitions, 1)


def fits_broadcast(df: DataFrame, max_rows: int,
                   max_text_bytes: int = BROADCAST_MAX_TEXT_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and its text columns hold
    at most ``max_text_bytes``.

    One aggregate, reduced inside each task, so no rows are gathered.
    """
    size = F.lit(0).cast("bigint")
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    rows, text_bytes = df.agg(F.count("*"), F.sum(size)).first()
    return rows <= max_rows and (text_bytes or 0) <= max_text_bytes


def hot_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Non-null values of ``key`` that hold at least ``min_share`` of all rows.

    Exact: counted with partial aggregation, so each task ships one row per
    distinct key before the shuffle. At most ``1 / min_share`` values return.
    """
    total = df.count()
    if total == 0:
        return []
    threshold = max(int(total * min_share), 1)
    rows = (df.where(F.col(key).isNotNull())
              .groupBy(key).count()
              .where(F.col("count") >= threshold)
              .select(key).collect())
    return [r[0] for r in rows]


def keyed_join(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
               how: str = "inner", *, max_broadcast_rows: int | None = None,
               min_share: float | None = None) -> DataFrame:
    """Join ``left`` to ``right`` on ``left[left_on] == right[right_on]``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. For
    semi and anti joins only the left columns come out; otherwise the right
    key column is dropped and the other right columns, whose names must not
    repeat left column names, are appended.
    Streaming left sides are joined without the hot-key pass, since a stream
    cannot be counted up front; the static right side is still size-checked.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    r = right.withColumnRenamed(right_on, _RIGHT_KEY)
    max_rows = broadcast_max_rows(left) if max_broadcast_rows is None else max_broadcast_rows

    def join(lhs: DataFrame, rhs: DataFrame) -> DataFrame:
        out = lhs.join(rhs, lhs[left_on] == rhs[_RIGHT_KEY], how)
        return out if how in ("left_semi", "left_anti") else out.drop(_RIGHT_KEY)

    if not right.isStreaming and fits_broadcast(r, max_rows):
        return join(left, F.broadcast(r))
    if left.isStreaming:
        return join(left, r)

    share = hot_key_share(left) if min_share is None else min_share
    hot = hot_keys(left, left_on, share)
    if not hot:
        return join(left, r)
    left_hot = F.col(left_on).isin(hot)
    right_hot = F.col(_RIGHT_KEY).isin(hot)
    hot_part = join(left.where(left_hot), F.broadcast(r.where(right_hot)))
    # Rows with a NULL key fail isin() as well; keep them on the cold side so
    # outer and anti joins still see them.
    cold_part = join(left.where(~left_hot | F.col(left_on).isNull()),
                     r.where(~right_hot))
    return hot_part.unionByName(cold_part)


def filter_by_parent(child: DataFrame, parent: DataFrame, foreign_key: str, key: str = "id",
                     predicate: Column | None = None, **join_options) -> DataFrame:
    """Children whose parent exists and passes ``predicate``; child columns only.

    A semi join: each child row comes out at most once, repeats of a child
    row stay repeated, and NULL or unknown foreign keys are dropped.
    """
    parents = parent if predicate is None else parent.where(predicate)
    parent_keys = parents.select(key).where(F.col(key).isNotNull())
    return keyed_join(child, parent_keys, foreign_key, key, "left_semi", **join_options)


def link_table(entity: DataFrame, lookup: DataFrame, foreign_key: str, key: str = "id",
               columns: Sequence[str | Column] = (), **join_options) -> DataFrame:
    """Pair each entity row with its lookup row; NULL and dangling keys vanish.

    Returns ``columns`` of the joined rows (all columns when empty). The
    lookup's key column is available under the entity's ``foreign_key``.
    """
    joined = keyed_join(entity, lookup, foreign_key, key, "inner", **join_options)
    return joined.select(*columns) if columns else joined
