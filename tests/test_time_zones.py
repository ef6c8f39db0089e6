"""Wall-clock results do not depend on the session time zone."""

import pytest

from tests.helpers import assert_same, duck
from wayfarer import queries as q
from wayfarer.plans import activity, dashboard, route_star
from wayfarer.streaming import live

CASES = [
    (q.dim_users, route_star.DIM_USERS_SQL),
    (q.dim_users_text_dates, route_star.DIM_USERS_TEXT_DATES_SQL),
    (q.monthly_new_users, dashboard.MONTHLY_NEW_USERS_SQL),
    (q.route_planning_sessions, activity.ROUTE_PLANNING_SESSIONS_SQL),
    (q.stream_route_stop_counts_hourly, live.HOURLY_STOP_COUNTS_SQL),
    (q.visit_start_heatmap, activity.VISIT_START_HEATMAP_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_under_a_zone_with_daylight_saving(spark, sf_small, run, sql):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(run(spark, sf_small), duck(sf_small), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
