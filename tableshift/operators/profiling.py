"""Data-quality measurements over whole tables.

Each measurement is one aggregation pipeline with map-side partial
aggregation: rows are reduced per task before any shuffle, so a heavily
repeated key or value costs one row per task, and nothing but the final,
small result reaches the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift.operators.joins import keyed_join


def _sum_if(cond: Column, weight: Column | None = None) -> Column:
    w = F.lit(1) if weight is None else weight
    return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("bigint")


def reference_check(child: DataFrame, foreign_key: str, parent: DataFrame,
                    key: str = "id") -> DataFrame:
    """One row: ``rows``, ``null_rows``, ``missing_rows``, ``missing_values``.

    ``missing_rows`` counts child rows whose non-null key matches no parent
    key; ``missing_values`` counts the distinct such keys. The child is first
    reduced to one row per key with its row count, so the join that follows
    moves one row per distinct key, whatever the skew.
    """
    keys = (child.groupBy(F.col(foreign_key).alias("_fk"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    parents = parent.select(F.col(key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    checked = keys.join(parents, keys["_fk"] == parents["_pk"], "left")
    missing = F.col("_fk").isNotNull() & F.col("_pk").isNull()
    return checked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        _sum_if(F.col("_fk").isNull(), F.col("_n")).alias("null_rows"),
        _sum_if(missing, F.col("_n")).alias("missing_rows"),
        _sum_if(missing).alias("missing_values"))


def key_shares(child: DataFrame, foreign_key: str, min_share: float) -> DataFrame:
    """Non-null key values holding at least ``min_share`` of the child's rows.

    Returns ``key_value``, ``rows`` and ``share`` (of all rows, NULL keys
    included). The total is a single number computed first, so the hot
    filter is a plain predicate on the per-key counts.
    """
    total = child.count()
    if total == 0:
        return child.sparkSession.createDataFrame(
            [], f"key_value {child.schema[foreign_key].dataType.simpleString()}, "
                "rows bigint, share double")
    counts = (child.where(F.col(foreign_key).isNotNull())
                   .groupBy(F.col(foreign_key).alias("key_value"))
                   .agg(F.count(F.lit(1)).alias("rows")))
    # The least whole number of rows that reaches the share, computed exactly
    # so a key holding exactly the share is never lost to rounding.
    least = math.ceil(Fraction(str(min_share)) * total)
    return (counts.where(F.col("rows") >= F.lit(least))
                  .withColumn("share", F.col("rows") / F.lit(float(total))))


def column_profile(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per column: exact ``rows`` and ``null_rows``, approximate distinct count.

    Rows are grouped by column: every task reduces its own to one HyperLogLog
    sketch of ``2**lg_k`` buckets per column (about 0.8% relative error at the
    default, exact for small counts), and the sketches of different columns are
    merged apart from each other. Each value enters its sketch as a 64-bit hash,
    so columns of any type are treated alike. An empty table gives its columns
    with zeros.
    """
    def by_column(rows: DataFrame, present: int, value) -> DataFrame:
        return rows.select(F.inline(F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.lit(present).alias("present"), value(c).alias("value")) for c in df.columns])))

    # One more row for each column, which doesn't count.
    listed = by_column(df.sparkSession.range(0, 1, 1, 1), 0, lambda c: F.lit(None).cast("bigint"))
    values = by_column(df, 1, lambda c: F.when(F.col(c).isNotNull(), F.xxhash64(F.col(c))))
    return values.unionByName(listed).groupBy("column_name").agg(
        F.sum("present").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("present"))), F.lit(0)).cast("bigint").alias("null_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_k)), F.lit(0)).cast("double").alias("approx_distinct"))


def duplicate_profile(df: DataFrame, key: str = "id") -> DataFrame:
    """One row: ``rows``, ``distinct_rows`` (all columns, NULL equal to NULL),
    ``distinct_ids`` and ``conflicting_ids`` (ids on two or more distinct rows).

    Exact, without shuffling whole rows: a row whose id occurs once differs
    from every other row, so only the rows whose id repeats (or is NULL) are
    grouped by their full content. Ids are counted first (one small column,
    combined map-side); the suspect rows are then picked by a semi join on
    the repeated ids, with the usual size check and hot-key handling.
    """
    k = F.col(key)
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    by_key = per_key.select(
        F.col("_n").alias("rows"),
        F.when(k.isNotNull(), 1).otherwise(0).alias("distinct_ids"),
        F.when(k.isNotNull() & (F.col("_n") == 1), 1).otherwise(0).alias("distinct_rows"),
        F.lit(0).alias("conflicting_ids"))
    repeated = per_key.where(F.col("_n") >= 2).select(key)
    suspects = keyed_join(df, repeated, key, key, "left_semi").unionByName(df.where(k.isNull()))
    versions = (suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
                        .groupBy(key).agg(F.count(F.lit(1)).alias("_versions")))
    by_version = versions.select(
        F.lit(0).alias("rows"), F.lit(0).alias("distinct_ids"),
        F.col("_versions").alias("distinct_rows"),
        F.when(k.isNotNull() & (F.col("_versions") >= 2), 1).otherwise(0).alias("conflicting_ids"))
    both = by_key.unionByName(by_version)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("rows", "distinct_rows", "distinct_ids", "conflicting_ids")])


def count_quantiles(counts: DataFrame, column: str, quantiles, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of a numeric column, one row per ``q``.

    Quantiles use Greenwald-Khanna summaries merged across tasks (rank error
    at most ``1/accuracy`` of the rows); ``q = 1.0`` is the exact maximum.
    """
    qs = [float(q) for q in quantiles]
    inner = [q for q in qs if q < 1.0]
    summary = counts.agg(
        F.percentile_approx(F.col(column), inner or [0.5], accuracy).alias("_p"),
        F.max(column).alias("_max"))
    entries = []
    for q in qs:
        value = F.col("_max") if q >= 1.0 else F.col("_p")[inner.index(q)]
        entries.append(F.struct(F.lit(q).alias("q"), value.cast("double").alias("value")))
    return summary.select(F.explode(F.array(*entries)).alias("e")).select("e.q", "e.value")
