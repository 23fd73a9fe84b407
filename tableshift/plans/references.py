"""References between source tables that no schema declares.

Old databases often lack foreign keys, and some columns refer to names instead
of ids. Before a migration drops or renumbers a key, this report shows which
columns depend on it, judged by the values alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tableshift.sources.catalog import DOMAIN_SOURCES

# A column refers to another if so many of its rows hold one of the other's values.
MIN_FOUND = 0.9
# A column can be referred to if it has so many different values per row.
MIN_DISTINCT = 0.95


def undeclared_references(src: Mapping[str, DataFrame], tables: Iterable[str] = DOMAIN_SOURCES,
                          min_found: float = MIN_FOUND, min_distinct: float = MIN_DISTINCT) -> DataFrame:
    """Columns whose values occur in a key column, one row per pair of columns.

    Integers and strings are compared as text; NULLs don't count. Columns that
    are keys themselves are not reported as children, since numbers from 1 up
    lie in every larger table's ids. ``rows`` and ``distinct_values`` are the
    child column's, ``missing_rows`` and ``missing_values`` those of them that
    the parent column lacks. Where several parents hold all values, the one
    with the highest ``parent_share`` (part of its values in use) is the
    likeliest.

    Rows are counted per column and value first, so a frequent value costs one
    row per task. Values are then grouped by the set of columns that hold them,
    and columns are only paired within these few sets.
    """
    columns = [(t, f.name) for t in tables for f in src[t].schema.fields
               if isinstance(f.dataType, (IntegralType, StringType))]

    def cells(table: str) -> DataFrame:
        # Two hashes tell values apart, so long texts aren't sent.
        return src[table].select(F.inline(F.array(*[F.struct(
            F.lit(i).alias("column"), F.xxhash64(F.col(f"`{c}`").cast("string")).alias("hash_a"),
            F.xxhash64(F.lit(1), F.col(f"`{c}`").cast("string")).alias("hash_b"),
            F.col(f"`{c}`").isNotNull().alias("known")) for i, (t, c) in enumerate(columns) if t == table])))

    every = reduce(DataFrame.unionByName, [cells(t) for t in dict.fromkeys(t for t, _ in columns)])
    counted = every.where("known").groupBy("column", "hash_a", "hash_b").agg(F.count(F.lit(1)).alias("rows"))
    held = counted.groupBy("hash_a", "hash_b").agg(F.sort_array(F.collect_list(F.struct("column", "rows"))).alias("held"))
    sets = (held.select(F.col("held.column").alias("together"), F.inline("held"))
                .groupBy("together", "column").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("values")))
    pairs = (sets.withColumn("parent", F.explode("together"))
                 .groupBy("column", "parent").agg(F.sum("rows").alias("rows"), F.sum("values").alias("values")))

    # A column paired with itself has its totals.
    def total(measure: str, of: str) -> Column:
        return F.max(F.when(F.col("column") == F.col("parent"), F.col(measure))).over(Window.partitionBy(of))

    judged = pairs.select("*", *[total(m, of).alias(f"{of}_{m}") for of in ("column", "parent") for m in ("rows", "values")])
    names = F.array(*[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column")) for t, c in columns])
    child, parent = F.get(names, F.col("column")), F.get(names, F.col("parent"))
    return judged.where(
        (F.col("column") != F.col("parent")) & (F.col("rows") >= F.lit(min_found) * F.col("column_rows"))
        & (F.col("column_values") < F.lit(min_distinct) * F.col("column_rows"))
        & (F.col("parent_values") >= F.lit(min_distinct) * F.col("parent_rows"))).select(
        child["table"].alias("child_table"), child["column"].alias("child_column"),
        parent["table"].alias("parent_table"), parent["column"].alias("parent_column"),
        F.col("column_rows").alias("rows"), (F.col("column_rows") - F.col("rows")).alias("missing_rows"),
        F.col("column_values").alias("distinct_values"),
        (F.col("column_values") - F.col("values")).alias("missing_values"),
        (F.col("values") / F.col("parent_values")).alias("parent_share"))


_CELLS_SQL = "\n  UNION ALL\n".join(
    f"  SELECT '{t}' AS t, c, v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {t}) ON COLUMNS(*) INTO NAME c VALUE v)"
    for t in DOMAIN_SOURCES)

UNDECLARED_REFERENCES_SQL = f"""
WITH cells AS (
{_CELLS_SQL}),
counted AS (
  SELECT t, c, v, count(*) AS n FROM cells
  JOIN duckdb_columns() d ON d.table_name = t AND d.column_name = c AND d.data_type IN ('BIGINT', 'INTEGER', 'VARCHAR')
  GROUP BY t, c, v),
totals AS (SELECT t, c, sum(n) AS rows, count(*) AS vals FROM counted GROUP BY t, c),
found AS (
  SELECT a.t, a.c, b.t AS pt, b.c AS pc, sum(a.n) AS rows, count(*) AS vals
  FROM counted a JOIN counted b ON a.v = b.v AND (a.t, a.c) <> (b.t, b.c) GROUP BY ALL)
SELECT f.t AS child_table, f.c AS child_column, pt AS parent_table, pc AS parent_column,
       k.rows AS rows, k.rows - f.rows AS missing_rows, k.vals AS distinct_values,
       k.vals - f.vals AS missing_values, f.vals / p.vals AS parent_share
FROM found f JOIN totals k ON k.t = f.t AND k.c = f.c JOIN totals p ON p.t = pt AND p.c = pc
WHERE f.rows >= {MIN_FOUND}::DOUBLE * k.rows AND k.vals < {MIN_DISTINCT}::DOUBLE * k.rows
  AND p.vals >= {MIN_DISTINCT}::DOUBLE * p.rows"""
