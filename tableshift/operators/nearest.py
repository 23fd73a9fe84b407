"""Nearest-neighbour join between two tables of places.

Every place finds its exact nearest point without being compared with all of
them. The points are dealt into a grid whose lines follow their own density, so
crowded areas get small cells and far outliers don't stretch it. Each cell knows
the box around its points, which bounds how near and how far its nearest point
can be. A search starts with the coarse cells, drops those that can't hold the
nearest point, looks into the rest more finely, and compares single points only
in the few cells that are left.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableshift.session import shared_dir

# The coarsest cells are 16 x 16; each finer level cuts cells in 4 x 4, until
# they hold about CELL_POINTS points or the grid has 4096 x 4096 cells.
_TOP_BITS, _STEP_BITS, _MOST_BITS = 4, 2, 12
CELL_POINTS = 32


def _squares(a: Column, b: Column) -> Column:
    return a * a + b * b


def _at_least(box: Column) -> Column:
    """The distance to the nearest place a box could hold a point at."""
    zero = F.lit(0.0)
    return _squares(F.greatest(box["south"] - F.col("lat"), F.col("lat") - box["north"], zero),
                    F.greatest(box["west"] - F.col("lng"), F.col("lng") - box["east"], zero))


def _at_most(box: Column) -> Column:
    """A distance within which a box surely holds a point."""
    return _squares(F.greatest(F.abs(box["south"] - F.col("lat")), F.abs(box["north"] - F.col("lat"))),
                    F.greatest(F.abs(box["west"] - F.col("lng")), F.abs(box["east"] - F.col("lng"))))


def _boxes(cells: DataFrame, shift: int) -> DataFrame:
    """The boxes of cells ``shift`` bits coarser than those given."""
    sides = [f("box." + side).alias(side) for f, side in
             ((F.min, "south"), (F.max, "north"), (F.min, "west"), (F.max, "east"))]
    return (cells.groupBy(F.shiftright("row", shift).alias("row"), F.shiftright("column", shift).alias("column"))
                 .agg(*sides).select("row", "column", F.struct("south", "north", "west", "east").alias("box")))


def nearest_point(places: DataFrame, points: DataFrame, carry: Sequence[str] = (),
                  cell_points: int = CELL_POINTS) -> DataFrame:
    """The nearest of ``points`` for every row of ``places``.

    Both have id (unique), lat and lng (finite numbers). Distance is the sum of
    the squared differences, in double precision; the smallest id wins among
    equals. Returns id, nearest_id and the point's columns named in ``carry``;
    without any points there are no rows.
    """
    shared_dir(places.sparkSession)
    # Points at the same place differ only by id.
    spots = points.groupBy("lat", "lng").agg(F.min(F.struct("id", *carry)).alias("point")).checkpoint()
    count = spots.count()
    names = ["id", "nearest_id", *carry]
    if not count:
        return places.limit(0).select("id", F.col("id").alias("nearest_id"), *[F.lit(None).alias(c) for c in carry])
    wanted = math.log2(max(1.0, count / cell_points)) / 2
    steps = range(0, max(0, math.ceil(min(_MOST_BITS, wanted) - _TOP_BITS)), _STEP_BITS)
    bits = _TOP_BITS + _STEP_BITS * len(steps)
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    lines = [sorted(set(cuts)) for cuts in spots.approxQuantile(["lat", "lng"], shares, 0.25 / (1 << bits))]
    cut = Bucketizer(inputCols=["lat", "lng"], outputCols=["row", "column"],
                     splitsArray=[[-math.inf, *cuts, math.inf] for cuts in lines])
    placed = cut.transform(spots).withColumns({c: F.col(c).cast("int") for c in ("row", "column")})
    here = F.struct(F.col("lat").alias("south"), F.col("lat").alias("north"),
                    F.col("lng").alias("west"), F.col("lng").alias("east"))
    cells = _boxes(placed.select("row", "column", here.alias("box")), 0).checkpoint()

    # At most 16 x 16 boxes, given to all tasks with the plan.
    top = F.expr("array(" + ", ".join(
        f"struct({r.row} as row, {r.column} as column, struct({r.box.south!r}D as south, {r.box.north!r}D as north, "
        f"{r.box.west!r}D as west, {r.box.east!r}D as east) as box)" for r in _boxes(cells, bits - _TOP_BITS).collect()) + ")")
    search = (places.select("id", F.col("lat").cast("double").alias("lat"), F.col("lng").cast("double").alias("lng"))
                    .withColumn("reach", F.array_min(F.transform(top, lambda c: _at_most(c["box"]))))
                    .select("*", F.inline(F.filter(top, lambda c: _at_least(c["box"]) <= F.col("reach")))).drop("box"))
    for finer in steps:
        shift = bits - _TOP_BITS - _STEP_BITS - finer
        inner = _boxes(cells, shift).select(
            F.shiftright("row", _STEP_BITS).alias("row"), F.shiftright("column", _STEP_BITS).alias("column"),
            F.struct("row", "column").alias("cell"), "box")
        near = search.join(inner, ["row", "column"]).where(_at_least(F.col("box")) <= F.col("reach"))
        reach = F.min(_at_most(F.col("box"))).over(Window.partitionBy("id"))
        search = (near.withColumn("reach", F.least("reach", reach)).where(_at_least(F.col("box")) <= F.col("reach"))
                      .select("id", "lat", "lng", "reach", "cell.row", "cell.column"))
    spot = placed.select("row", "column", F.col("lat").alias("spot_lat"), F.col("lng").alias("spot_lng"), "point")
    distance = _squares(F.col("spot_lat") - F.col("lat"), F.col("spot_lng") - F.col("lng"))
    best = F.min_by("point", F.struct(distance, F.col("point.id"))).alias("point")
    return (search.join(spot, ["row", "column"]).groupBy("id").agg(best)
                  .select("id", F.col("point.id").alias("nearest_id"), *[F.col(f"point.{c}") for c in carry])
                  .select(names))
