"""Jobs over where things are: tickets, calendar events and public works."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableshift.operators.nearest import nearest_point
from tableshift.plans.tickets import MIGRATED_TICKETS_SQL, migrate_tickets

# Hot spots: cells of a thousandth of a degree with enough of all tickets.
CELLS_PER_DEGREE = 1000
DENSE_TICKETS = 3
DENSE_SHARE = 10_000
# Events and works closer than 0.002 degrees, as a squared distance.
NEAR_WORK = 0.000004
_WORK_CELLS_PER_DEGREE = 480  # cells somewhat wider than that distance
_WORK_SPAN_DAYS = 91


def propose_districts(tickets: DataFrame) -> DataFrame:
    """A district for each migrated ticket whose own is missing or unknown.

    Returns id, nearest_id and district_id: those of the nearest migrated ticket
    with a known district. A ticket without a usable place gets NULLs, and so do
    all if no district is known.
    """
    kept = migrate_tickets(tickets.withColumn("labelled", F.col("district").isNotNull())).select(
        "id", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"), "district_id", "labelled")
    known = F.col("labelled") & F.col("district_id").isNotNull()
    finite = [(F.abs(F.col(c)) < float("inf")) for c in ("lat", "lng")]
    located = F.coalesce(finite[0] & finite[1] & ((F.col("lat") != 0) | (F.col("lng") != 0)), F.lit(False))
    unknown = kept.where(~known)
    found = nearest_point(unknown.where(located), kept.where(known & located), ["district_id"])
    return unknown.select("id").join(found, "id", "left").select(
        "id", F.col("nearest_id").cast("bigint").alias("nearest_id"), F.col("district_id").cast("int").alias("district_id"))


def on_the_map(lat: str = "lat", lng: str = "lng") -> Column:
    """Whether coordinates can be real: in range, and not both zero."""
    inside = F.col(lat).between(-90, 90) & F.col(lng).between(-180, 180)
    return F.coalesce(inside & ((F.col(lat) != 0) | (F.col(lng) != 0)), F.lit(False))


def _cell(column: str, per_degree: int) -> Column:
    return F.floor(F.col(column) * F.lit(float(per_degree))).alias(f"cell_{column}")


def ticket_hot_spots(tickets: DataFrame) -> DataFrame:
    """Connected areas of cells in which many tickets lie.

    A cell is dense with ``DENSE_TICKETS`` tickets and one in ``DENSE_SHARE`` of
    all located ones, so there are ``DENSE_SHARE`` dense cells at most, however
    many tickets. Their sums alone are linked on the driver; dense cells that
    touch, also by a corner, are one hot spot.
    """
    cells = tickets.where(on_the_map()).groupBy(
        _cell("lat", CELLS_PER_DEGREE), _cell("lng", CELLS_PER_DEGREE)).agg(
        F.count("*").alias("tickets"), F.min("id").alias("spot"), F.sum("lat").alias("lat"), F.sum("lng").alias("lng"))
    located = tickets.where(on_the_map()).count()
    dense = cells.where(F.col("tickets") >= max(DENSE_TICKETS, -(-located // DENSE_SHARE)))
    left = {(r.cell_lat, r.cell_lng): r for r in dense.collect()}
    spots = []
    while left:
        edge = [left.popitem()]
        spot = []
        while edge:
            (y, x), row = edge.pop()
            spot.append(row)
            around = [(y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
            edge += [(cell, left.pop(cell)) for cell in around if cell in left]
        total = sum(r.tickets for r in spot)
        spots.append((min(r.spot for r in spot), len(spot), total,
                      sum(r.lat for r in spot) / total, sum(r.lng for r in spot) / total))
    return tickets.sparkSession.createDataFrame(
        spots, "spot_id bigint, cells bigint, tickets bigint, latitude double, longitude double")


def events_near_works(events: DataFrame, works: DataFrame) -> DataFrame:
    """For each calendar event near public works under way at the time, the nearest.

    Returns event_id and work_id (the lowest id among equally near works). An
    event without a valid end lasts a moment, a work without an end goes on.
    Both are dealt into map cells and quarters of a year. A work stands in each
    quarter it lasts, and an event looks into all cells around its own, so only
    rows that may meet are compared.
    """
    start, end = F.col("start"), F.col("end")
    placed = on_the_map() & start.isNotNull()
    happening = events.where(placed).select("id", "lat", "lng", "start", F.when(end >= start, end).otherwise(start).alias("end"))
    under_way = works.where(placed & (end.isNull() | (end >= start))).select("id", "lat", "lng", "start", "end")
    first, last = happening.agg(F.min("start"), F.max("end")).first()
    begun = under_way.agg(F.min("start")).first()[0]
    if first is None or begun is None:
        return events.limit(0).select(F.col("id").alias("event_id"), F.col("id").alias("work_id"))

    def spans(rows: DataFrame, low, high) -> DataFrame:
        """A row for each quarter in which a row may meet another."""
        days = [F.floor(F.datediff(c, F.lit("1970-01-01").cast("date")) / _WORK_SPAN_DAYS)
                for c in (F.greatest("start", F.lit(low)), F.least("end", F.lit(high)))]
        return rows.where(F.coalesce(days[0] <= days[1], F.lit(False))).withColumn("span", F.explode(F.sequence(*days)))

    around = F.explode(F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y in (-1, 0, 1) for x in (-1, 0, 1)]))
    cells = [_cell(c, _WORK_CELLS_PER_DEGREE) for c in ("lat", "lng")]
    looking = (spans(happening, begun, last).select("*", *cells, around.alias("to"))
               .select(F.col("id").alias("event_id"), F.struct("lat", "lng", "start", "end").alias("event"), "span",
                       (F.col("cell_lat") + F.col("to.y")).alias("cell_lat"), (F.col("cell_lng") + F.col("to.x")).alias("cell_lng")))
    met = looking.join(spans(under_way, first, last).select("*", *cells), ["span", "cell_lat", "cell_lng"])
    apart = [F.col(f"event.{c}") - F.col(c) for c in ("lat", "lng")]
    distance = apart[0] * apart[0] + apart[1] * apart[1]
    together = (start <= F.col("event.end")) & (end.isNull() | (end >= F.col("event.start")))
    return met.where(together & (distance <= NEAR_WORK)).groupBy("event_id").agg(
        F.min_by("id", F.struct(distance, F.col("id"))).alias("work_id"))


# Reference SQL -----------------------------------------------------------

DISTRICT_PROPOSALS_SQL = f"""
WITH kept AS (
  SELECT m.id, latitude AS lat, longitude AS lng, district_id, t.district IS NOT NULL AND district_id IS NOT NULL AS known,
         coalesce(isfinite(latitude) AND isfinite(longitude) AND (latitude <> 0 OR longitude <> 0), false) AS located
  FROM ({MIGRATED_TICKETS_SQL}) m JOIN tickets t ON t.id = m.id),
nearest AS (
  SELECT q.id, arg_min(p.id, ((p.lat - q.lat) * (p.lat - q.lat) + (p.lng - q.lng) * (p.lng - q.lng), p.id)) AS nearest_id
  FROM kept q JOIN kept p ON p.known AND p.located WHERE q.located AND NOT q.known GROUP BY q.id)
SELECT q.id, nearest_id, p.district_id
FROM kept q LEFT JOIN nearest n ON n.id = q.id LEFT JOIN kept p ON p.id = n.nearest_id WHERE NOT q.known
"""

HOT_SPOTS_SQL = f"""
WITH RECURSIVE located AS (
  SELECT id, lat, lng, floor(lat * {CELLS_PER_DEGREE}) AS y, floor(lng * {CELLS_PER_DEGREE}) AS x FROM tickets
  WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND (lat <> 0 OR lng <> 0)),
dense AS (
  SELECT y, x, min(id) AS spot FROM located GROUP BY y, x
  HAVING count(*) >= {DENSE_TICKETS} AND count(*) * {DENSE_SHARE} >= (SELECT count(*) FROM located)),
reached AS (
  SELECT y, x, spot FROM dense
  UNION SELECT d.y, d.x, r.spot FROM reached r JOIN dense d ON abs(d.y - r.y) <= 1 AND abs(d.x - r.x) <= 1)
SELECT spot AS spot_id, count(DISTINCT (y, x)) AS cells, count(*) AS tickets, avg(lat) AS latitude, avg(lng) AS longitude
FROM (SELECT y, x, min(spot) AS spot FROM reached GROUP BY y, x) JOIN located USING (y, x) GROUP BY spot
"""

EVENTS_NEAR_WORKS_SQL = f"""
WITH e AS (SELECT id, lat, lng, start, CASE WHEN "end" >= start THEN "end" ELSE start END AS "end" FROM agenda_events)
SELECT e.id AS event_id, arg_min(w.id, ((e.lat - w.lat) * (e.lat - w.lat) + (e.lng - w.lng) * (e.lng - w.lng), w.id)) AS work_id
FROM e JOIN public_works w ON w.start <= e."end" AND (w."end" IS NULL OR w."end" >= e.start)
WHERE (w."end" IS NULL OR w."end" >= w.start)
  AND (e.lat - w.lat) * (e.lat - w.lat) + (e.lng - w.lng) * (e.lng - w.lng) <= {NEAR_WORK}
  AND e.lat BETWEEN -90 AND 90 AND e.lng BETWEEN -180 AND 180 AND (e.lat <> 0 OR e.lng <> 0)
  AND w.lat BETWEEN -90 AND 90 AND w.lng BETWEEN -180 AND 180 AND (w.lat <> 0 OR w.lng <> 0)
GROUP BY e.id
"""
