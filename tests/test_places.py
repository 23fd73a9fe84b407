"""Jobs over places, against brute force on made-up rows."""

import datetime as dt
import random

import pytest

from tableshift.operators.nearest import nearest_point
from tableshift.plans import places


@pytest.mark.parametrize("cell_points", [32, 0.01])
def test_nearest_points_equal_brute_force(spark, cell_points):
    rng = random.Random(4)

    def some(n, first):
        # A dense town, repeated places on a coarse grid, and far outliers.
        rows = [(rng.gauss(12, 0.01), rng.gauss(-86, 0.01)) for _ in range(n)]
        rows += [(12 + rng.randint(-3, 3) / 10, -86 + rng.randint(-3, 3) / 10) for _ in range(n)]
        rows += [(rng.choice([0.0, -0.0, 1e6, -1e300, 12.0]), rng.uniform(-1e3, 1e3)) for _ in range(n // 5)]
        return [(first + i, *place) for i, place in enumerate(rng.sample(rows, len(rows)))]

    queries, points = some(150, 0), some(200, 1000)
    got = nearest_point(*(spark.createDataFrame(rows, "id bigint, lat double, lng double") for rows in (queries, points)),
                        carry=["lng"], cell_points=cell_points).collect()
    by_id = {i: lng for i, _, lng in points}
    want = {i: min(((a - y) * (a - y) + (b - x) * (b - x), j) for j, a, b in points)[1] for i, y, x in queries}
    assert {r.id: r.nearest_id for r in got} == want and len(got) == len(queries)
    assert all(r.lng == by_id[r.nearest_id] for r in got)


def test_district_proposals_without_known_districts(spark):
    rows = [(1, "a", "Abierto", "x", None, 12.0, -86.0, dt.datetime(2020, 1, 1)),
            (2, "b", "Abierto", None, None, None, -86.0, dt.datetime(2020, 1, 1))]
    schema = ("id bigint, name string, status string, district string, report_id string, lat double, lng double, "
              "created_at timestamp_ntz")
    got = places.propose_districts(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(r) for r in got} == {(1, None, None), (2, None, None)}


def test_hot_spots_join_over_corners(spark):
    near = [(0.0005, 0.0005), (0.0015, 0.0015), (0.0015, 0.0035), (-0.0005, -0.0005)]
    rows = [(i * 10 + k, *place) for i, place in enumerate(near) for k in range(3)] + [(99, 0.0025, 0.0025), (98, 0.0, 0.0), (97, 91.0, 0.0)]
    got = places.ticket_hot_spots(spark.createDataFrame(rows, "id bigint, lat double, lng double")).collect()
    assert {(r.spot_id, r.cells, r.tickets) for r in got} == {(0, 3, 9), (20, 1, 3)}
    assert places.ticket_hot_spots(spark.createDataFrame([], "id bigint, lat double, lng double")).collect() == []


def test_events_near_works_equal_brute_force(spark):
    rng = random.Random(5)
    day = dt.datetime(2020, 1, 1)

    def some(n, longest):
        for i in range(n):
            start = day + dt.timedelta(days=rng.randint(0, 900)) if rng.random() < 0.95 else None
            end = start + dt.timedelta(days=rng.randint(-5, longest)) if start and rng.random() < 0.8 else None
            yield i, rng.randint(1, 60) / 1000, rng.choice([-0.001, 0.0, 0.001, 200.0]), start, end

    events, works = list(some(300, 3)), list(some(300, 400))
    schema = "id bigint, lat double, lng double, start timestamp_ntz, end timestamp_ntz"
    got = places.events_near_works(spark.createDataFrame(events, schema), spark.createDataFrame(works, schema)).collect()
    want = {}
    for i, y, x, start, end in events:
        near = [((y - b) * (y - b) + (x - a) * (x - a), j) for j, b, a, begun, done in works
                if start and begun and x < 180 and a < 180 and (done is None or done >= begun)
                and begun <= max(start, end or start) and (done is None or done >= start)]
        near = [n for n in near if n[0] <= places.NEAR_WORK]
        if near:
            want[i] = min(near)[1]
    assert len(want) > 50 and {r.event_id: r.work_id for r in got} == want
    assert places.events_near_works(spark.createDataFrame([], schema), spark.createDataFrame(works, schema)).collect() == []
