"""Line deduplication by winnowing over line hashes.

A run of lines counts as repeated if it has ``MIN_LINES`` lines, or fewer with
``MIN_WORDS`` words together: long passages go however few lines they take,
and short common lines stay. Of every such run, the line with the lowest hash
is selected as a fingerprint, so equal runs share a fingerprint for certain.
Positions with the same fingerprint are joined, the match is extended to the
lines before and after it, and every run that also stands earlier is deleted.
Longer repeats are deleted whole, as every run inside them is found.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift.llm.pair_blocks import SENT_ROWS, join_counted
from tableshift.session import shared_dir

MIN_LINES = 3
MIN_WORDS = 50
# What may stand around a line without making it another.
BLANKS = " \t\r\x0b\x0c"


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, line_numbers): the lines of each document that repeat earlier
    ones, counted from 0. Documents without any give no row.

    Earlier means a smaller doc_id, or a place further up in the same document.
    Lines end with a line feed and are compared without outer spaces, tabs and
    carriage returns, so other line ends don't matter. Blank lines are passed over,
    and runs may extend across them. Words are what stands between blanks.
    """
    shared_dir(docs.sparkSession)
    numbered = F.transform(F.split("text", "\n"), lambda x, i: F.struct(
        i.alias("number"), F.when(F.trim(x, F.lit(BLANKS)) != "", F.xxhash64(F.trim(x, F.lit(BLANKS)))).alias("hash"),
        F.regexp_count(x, F.lit(r"\S+")).alias("words")))
    lines = (docs.select(F.col("doc_id").alias("doc"), F.filter(numbered, lambda x: x["hash"].isNotNull()).alias("lines"))
                 .select("doc", F.col("lines.number").alias("numbers"), F.col("lines.hash").alias("hashes"),
                         F.col("lines.words").alias("words")))

    def counts(start: Column, n: int) -> Column:
        """Whether the ``n`` lines from ``start`` on are enough for a run."""
        inside = start + n <= F.size("hashes")
        if n == min_lines:
            return inside
        return inside & (reduce(add, [F.get("words", start + i) for i in range(n)]) >= min_words)

    def selected(start: Column, n: int) -> Column:
        return F.array_min(F.transform(F.slice("hashes", start + 1, n), lambda x, i: F.struct(
            x.alias("hash"), (start + i).alias("at"))))["at"]

    def every_run(what: Callable[[Column, int], Column]) -> Column:
        """``what`` for each start and number of lines that make a run, without nulls."""
        def of_length(n: int) -> Column:
            return F.transform("hashes", lambda _, i: F.when(counts(i, n), what(i, n)))

        return F.array_compact(F.concat(*map(of_length, range(1, min_lines + 1))))

    chosen = F.array_distinct(every_run(selected))
    # The lines around a fingerprint are all that the extension needs.
    first = F.greatest(F.col("at") - (min_lines - 1), F.lit(0))
    around = [F.slice(c, first + 1, F.col("at") - first + min_lines).alias(c) for c in ("numbers", "hashes", "words")]
    prints = (lines.withColumn("at", F.explode(chosen))
                   .select("doc", F.get("hashes", F.col("at")).alias("hash"), (F.col("at") - first).alias("at"), *around).checkpoint())
    met = prints.groupBy("hash").agg(F.count("*").alias("places")).where("places > 1")
    around_print = every_run(lambda i, n: F.when(F.col("at").between(i, i + n - 1), F.struct(
        F.slice("numbers", i + 1, n).alias("numbers"), F.slice("hashes", i + 1, n).alias("run"))))
    runs = join_counted(prints, met, ["hash"], "places").select("doc", F.inline(around_print)).checkpoint()
    place = F.struct("doc", "numbers")
    earliest = runs.groupBy("run").agg(F.min(place).alias("earliest"), F.max(place).alias("latest"),
                                           F.count("*").alias("places"))
    later = join_counted(runs, earliest.where("earliest < latest"), ["run"], "places").where(place > F.col("earliest"))
    return later.groupBy(F.col("doc").alias("doc_id")).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("numbers")))).alias("line_numbers"))


def remove_repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeats of runs of lines deleted from ``text``.

    Keeps all rows and columns and sets ``removed_lines``, the number of lines
    deleted. Null texts stay null. Rows with the same doc_id and text don't repeat each other.
    """
    # For each line up to the last repeated one, whether it goes: looking one up takes no search.
    found = repeated_lines(docs, min_lines, min_words).checkpoint()
    marks = F.transform("line_numbers", lambda number, i: F.concat(
        F.array_repeat(F.lit(False), number - F.coalesce(F.get("line_numbers", i - 1), F.lit(-1)) - 1), F.array(F.lit(True))))
    found = found.select(F.col("doc_id").alias("_repeating"), F.flatten(marks).alias("_gone"), F.size("line_numbers").alias("_removed"))
    size = found.agg(F.sum(F.size("_gone"))).first()[0] or 0
    gone = F.col("_gone")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.coalesce(F.get(gone, i), F.lit(False))), "\n")
    columns = [c for c in docs.columns if c != "removed_lines"]
    joined = docs.join(F.broadcast(found) if size <= SENT_ROWS else found, docs["doc_id"] == F.col("_repeating"), "left")
    return joined.select(
        *[F.when(gone.isNull(), F.col("text")).otherwise(kept).alias("text") if c == "text" else docs[c] for c in columns],
        F.coalesce("_removed", F.lit(0)).alias("removed_lines"))
