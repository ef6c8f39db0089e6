"""Queries stay exact when one route, destination or user holds a third of
all rows: made-up tables with such hot keys, checked against DuckDB."""

import datetime as dt
import random

import pytest

from tests.helpers import assert_same, duck
from wayfarer import queries as q
from wayfarer.plans import activity, places, route_star


@pytest.fixture(scope="module")
def hot_base(spark, tmp_path_factory):
    # Made-up planning data with deliberately hot keys.
    rnd = random.Random(13)
    base = tmp_path_factory.mktemp("hot")
    t0 = dt.datetime(2024, 3, 1, 8, 0)
    destinations = [(d, f"Place {d}", 10.0 + d % 7, 100.0 + d % 11) for d in range(1, 201)]
    users = [(u, f"user{u}") for u in range(1, 41)]
    routes, stops, sid = [], [], 0
    for r in range(1, 301):
        owner = 1 if r <= 100 else rnd.randint(2, 45)          # user 1 owns a third; 41-45 unknown
        created = t0 + dt.timedelta(minutes=17 * r if owner == 1 else rnd.randint(0, 90000))
        routes.append((r, owner, created))
    for r in range(1, 301):
        n = 2400 if r == 7 else rnd.randint(0, 8)               # route 7 holds about a third of stops
        for o in range(1, n + 1):
            sid += 1
            dest = 12 if rnd.random() < 0.33 else rnd.choice([None, 999] + list(range(1, 201)))
            start = rnd.randint(6, 20) * 3600 + rnd.choice([0, 900, 1800])
            end = start + rnd.choice([-600, 1800, 3600, 7200])
            lat = None if dest is None else 10.0 + (dest % 7)
            row = (sid, r, dest, o if rnd.random() > 0.05 else max(1, o - 1), lat, 100.0 + (sid % 11),
                   f"{start // 3600:02d}:{start % 3600 // 60:02d}:00",
                   None if rnd.random() < 0.03 else f"{end // 3600:02d}:{end % 3600 // 60:02d}:00")
            stops.append(row)
            if rnd.random() < 0.02:
                stops.append(row)                                # a replayed copy
    spark.createDataFrame(destinations, "id bigint, name string, latitude double, longitude double") \
        .write.parquet(str(base / "destinations.parquet"))
    spark.createDataFrame(users, "id bigint, username string").write.parquet(str(base / "users.parquet"))
    spark.createDataFrame(routes, "id bigint, user_id bigint, created_at timestamp_ntz") \
        .write.parquet(str(base / "routes.parquet"))
    spark.createDataFrame(stops, "id bigint, route_id bigint, destination_id bigint, `order` int, "
                                 "latitude double, longitude double, visit_start string, visit_end string") \
        .write.parquet(str(base / "route_details.parquet"))
    return str(base)


def _duck(base):
    import glob
    import os
    con = duck(base)
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE OR REPLACE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con


CASES = [
    (q.routes_fact, route_star.ROUTES_FACT_SQL),
    (q.route_distance_km, activity.ROUTE_DISTANCE_KM_SQL),
    (q.route_schedule_conflicts, activity.ROUTE_SCHEDULE_CONFLICTS_SQL),
    (q.route_planning_sessions, activity.ROUTE_PLANNING_SESSIONS_SQL),
    (q.top_destinations_by_stops, places.TOP_DESTINATIONS_BY_STOPS_SQL),
    (q.route_itinerary, activity.ROUTE_ITINERARY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_keys(spark, hot_base, run, sql):
    assert_same(run(spark, hot_base), _duck(hot_base), sql)
