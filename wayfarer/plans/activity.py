"""User and route analyses: planning activity, route shape, sessions, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.dates import clock_seconds, hour_start, month_index
from wayfarer.functions.geo import haversine_km, is_valid_point
from wayfarer.functions.text import email_key, name_key
from wayfarer.operators.relational import with_group_count
from wayfarer.operators.sequences import previous_row, sessionize
from wayfarer.plans.places import distinct_stops
from wayfarer.plans.route_star import nan_to_null
from wayfarer.session import stored_copy

# Stops of one route are bucketed by position for ordered work, so even a
# route with a huge number of stops is spread over many window tasks.
STOP_BUCKET_SIZE = 1024


def _stop_bucket():
    return F.floor(F.col("order") / STOP_BUCKET_SIZE)


def user_route_summary(users: DataFrame, routes: DataFrame, route_details: DataFrame) -> DataFrame:
    """Per user: routes made, distinct stops on them, summed price, first route time."""
    r = routes.select(F.col("id").alias("route_id"), "user_id", nan_to_null("price").alias("price"),
                      "created_at")
    per_user = r.groupBy("user_id").agg(F.count(F.lit(1)).alias("routes"),
                                        F.sum("price").alias("total_price"),
                                        F.min("created_at").alias("first_route_at"))
    stops = (distinct_stops(route_details, "route_id")
             .join(r.select("route_id", "user_id"), "route_id")
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("stops")))
    u = users.select(F.col("id").alias("user_id"))
    out = u.join(per_user, "user_id", "left").join(stops, "user_id", "left")
    return out.select("user_id", F.coalesce("routes", F.lit(0)).cast("bigint").alias("routes"),
                      F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
                      "total_price", "first_route_at")


def monthly_new_routes(routes: DataFrame, route_details: DataFrame) -> DataFrame:
    """Routes created per month, and how many of them have at least one stop."""
    with_stops = route_details.select(F.col("route_id").alias("id")).distinct().withColumn(
        "__has", F.lit(1))
    r = routes.select("id", "created_at").join(with_stops, "id", "left")
    return (r.groupBy(F.year("created_at").alias("tahun"), F.month("created_at").alias("month_no"))
             .agg(F.count(F.lit(1)).alias("new_routes"),
                  F.count("__has").alias("routes_with_stops")))


def users_by_region_rollup(users: DataFrame) -> DataFrame:
    """User counts per (province, gender), per province, and in total, as typed.

    ``level`` 2, 1 and 0 tell the detail, subtotal and grand-total rows
    apart, since a stored null province or gender looks like a rolled-up one.
    """
    g = users.rollup("province", "gender").agg(
        F.count(F.lit(1)).alias("users"), F.grouping_id("province", "gender").alias("__gid"))
    level = F.when(F.col("__gid") == 0, 2).when(F.col("__gid") == 1, 1).otherwise(0)
    return g.select(level.cast("int").alias("level"), "province", "gender", "users")


def users_without_routes(users: DataFrame, routes: DataFrame) -> DataFrame:
    """Users no routes row points at."""
    owners = routes.select(F.col("user_id").alias("id"))
    return (users.join(owners, "id", "left_anti")
                 .select(F.col("id").alias("user_id"), "username", "created_at"))


def route_itinerary(routes: DataFrame, route_details: DataFrame, destinations: DataFrame) -> DataFrame:
    """Each route with a stop: stop count and destination names in visiting order.

    Stops are ordered by ``order`` then id; stops with a null or unknown
    destination are skipped in the list but counted in ``stops``.
    """
    stops = distinct_stops(route_details, "route_id", "destination_id", "order")
    names = destinations.select(F.col("id").alias("destination_id"), F.col("name").alias("__name"))
    named = stops.join(names, "destination_id", "left")
    per_route = named.groupBy("route_id").agg(
        F.count(F.lit(1)).alias("stops"),
        F.array_sort(F.collect_list(F.when(F.col("__name").isNotNull(),
                                           F.struct("order", "id", "__name")))).alias("__seq"))
    r = routes.select(F.col("id").alias("route_id"), "user_id")
    return per_route.join(r, "route_id").select(
        "route_id", "user_id", "stops", F.transform("__seq", lambda s: s["__name"]).alias("itinerary"))


def route_entry_cost(routes: DataFrame, route_details: DataFrame, destinations: DataFrame) -> DataFrame:
    """Per route: its price beside the summed entry prices of its known stops."""
    stops = distinct_stops(route_details, "route_id", "destination_id")
    prices = destinations.select(F.col("id").alias("destination_id"), "entry_price")
    per_route = (stops.join(prices, "destination_id")
                 .groupBy("route_id")
                 .agg(F.count("entry_price").alias("priced_stops"),
                      F.sum(F.col("entry_price").cast("bigint")).alias("entry_total")))
    r = routes.select(F.col("id").alias("route_id"), nan_to_null("price").alias("price"))
    return per_route.join(r, "route_id").select("route_id", "price", "priced_stops", "entry_total")


def route_stop_stats(routes: DataFrame, route_details: DataFrame, destinations: DataFrame) -> DataFrame:
    """Per route: distinct stops, distinct known destinations, summed duration."""
    stops = distinct_stops(route_details, "route_id", "destination_id", "duration")
    known = destinations.select(F.col("id").alias("destination_id"), F.lit(True).alias("__known"))
    per_route = (stops.join(known, "destination_id", "left")
                 .groupBy("route_id")
                 .agg(F.count(F.lit(1)).alias("stops"),
                      F.count_distinct(F.when(F.col("__known"), F.col("destination_id")))
                      .alias("known_destinations"),
                      F.sum("duration").alias("total_duration")))
    r = routes.select(F.col("id").alias("route_id"))
    out = r.join(per_route, "route_id", "left")
    return out.select("route_id", F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
                      F.coalesce("known_destinations", F.lit(0)).cast("bigint").alias("known_destinations"),
                      "total_duration")


def consecutive_stops(stops: DataFrame, cols) -> DataFrame:
    """Each distinct stop with the previous stop of its route (``prev``), by
    order then id; replayed copies of a stop are dropped on the way."""
    return previous_row(stops, "route_id", ["order", "id"], _stop_bucket(), ["id", *cols], "prev",
                        copies_of="id")


def route_distance_km(route_details: DataFrame) -> DataFrame:
    """Haversine length of each route along its usable stops in visiting order."""
    stops = (route_details.select("id", "route_id", "order", "latitude", "longitude")
             .where(is_valid_point("latitude", "longitude")))
    pairs = consecutive_stops(stops, ["latitude", "longitude"])
    leg = F.when(F.col("prev").isNotNull(),
                 haversine_km(F.col("prev")["latitude"], F.col("prev")["longitude"],
                              F.col("latitude"), F.col("longitude")))
    return (pairs.groupBy("route_id")
                 .agg(F.count(F.lit(1)).alias("stops_used"), F.sum(leg).alias("distance_km"))
                 .where(F.col("stops_used") >= 2))


def route_schedule_conflicts(route_details: DataFrame) -> DataFrame:
    """Stops whose visit ends after the next stop of the route starts."""
    stops = (route_details.select("id", "route_id", "order", clock_seconds("visit_start").alias("__start"),
                                  clock_seconds("visit_end").alias("__end"))
             .where(F.col("__start").isNotNull()))
    pairs = consecutive_stops(stops, ["__end"])
    overlap = F.col("prev")["__end"] - F.col("__start")
    return (pairs.where(F.col("prev").isNotNull() & (overlap > 0))
                 .select("route_id", F.col("prev")["id"].alias("stop_id"),
                         F.col("id").alias("next_stop_id"), overlap.cast("bigint").alias("overlap_seconds")))


def user_cohort_retention(users: DataFrame, routes: DataFrame) -> DataFrame:
    """Monthly sign-up cohorts and their users active k months later."""
    cohorts = (users.where(F.col("created_at").isNotNull())
               .select(F.col("id").alias("user_id"), month_index("created_at").alias("__cm")))
    sizes = cohorts.groupBy("__cm").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = routes.select("user_id", month_index("created_at").alias("__am")).distinct()
    offsets = (active.join(cohorts, "user_id")
               .withColumn("month_offset", (F.col("__am") - F.col("__cm")).cast("int"))
               .where(F.col("month_offset") >= 0)
               .groupBy("__cm", "month_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return (offsets.join(sizes, "__cm")
            .select(F.floor(F.col("__cm") / 12).cast("int").alias("cohort_year"),
                    (F.col("__cm") % 12 + 1).cast("int").alias("cohort_month"),
                    "month_offset", "cohort_size", "active_users"))


SESSION_GAP_SECONDS = 30 * 60


def route_planning_sessions(routes: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Bursts of route creation per user with gaps of at most ``gap_seconds``.

    A busy user's routes are split by hour of creation; only per-hour
    summaries cross task boundaries.
    """
    r = routes.select("id", "user_id", "created_at").where(F.col("created_at").isNotNull())
    tagged = sessionize(r, "user_id", "created_at", gap_seconds, hour_start("created_at"), tie="id")
    return (tagged.groupBy("user_id", "session_start")
                  .agg(F.max("created_at").alias("session_end"), F.count(F.lit(1)).alias("routes"))
                  .select("user_id", "session_start", "session_end", "routes"))


def _shared_key_groups(df: DataFrame, id_col: str, key_expr, key_name: str, id_name: str) -> DataFrame:
    keyed = df.select(F.col(id_col).alias(id_name), key_expr.alias(key_name)).where(
        F.col(key_name).isNotNull())
    # Keys are worked out once, though counting and joining both read them.
    counted = with_group_count(stored_copy(keyed, "shared-keys"), key_name, "group_size")
    return counted.where(F.col("group_size") >= 2).select(key_name, id_name, "group_size")


def duplicate_user_emails(users: DataFrame) -> DataFrame:
    """Users sharing an email once case and edge blanks are ignored."""
    return _shared_key_groups(users, "id", email_key("email"), "email_key", "user_id")


def duplicate_destination_names(destinations: DataFrame) -> DataFrame:
    """Destinations sharing a name once case, accents and white space are ignored."""
    return _shared_key_groups(destinations, "id", name_key("name"), "name_key", "destination_id")


def quarantine_route_details(route_details: DataFrame, routes: DataFrame, users: DataFrame,
                             destinations: DataFrame) -> DataFrame:
    """Stored stops that cannot enter the route fact, or whose visit ends
    before it starts, each with the first reason that applies."""
    known_dest = destinations.select(F.col("id").alias("destination_id"), F.lit(True).alias("__dest"))
    user_ids = users.select(F.col("id").alias("user_id"), F.lit(True).alias("__user"))
    route_owner = (routes.select(F.col("id").alias("route_id"), "user_id")
                   .join(user_ids, "user_id", "left")
                   .select("route_id", F.lit(True).alias("__route"),
                           F.coalesce(F.col("__user"), F.lit(False)).alias("__owner")))
    # Visit times are parsed once, before the joins; the reason filter sits
    # above the outer joins and so reads the parsed columns.
    checked = (route_details.select("id", "route_id", "destination_id",
                                    clock_seconds("visit_start").alias("__start"),
                                    clock_seconds("visit_end").alias("__end"))
               .join(known_dest, "destination_id", "left")
               .join(route_owner, "route_id", "left"))
    start, end = F.col("__start"), F.col("__end")
    reason = (F.when(F.col("destination_id").isNull(), "null_destination")
               .when(F.col("__dest").isNull(), "unknown_destination")
               .when(F.col("__route").isNull(), "unknown_route")
               .when(~F.col("__owner"), "unknown_user")
               .when(start.isNotNull() & end.isNotNull() & (end < start), "end_before_start"))
    return (checked.select("id", "route_id", "destination_id", reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


USER_ROUTE_SUMMARY_SQL = """
WITH r AS (SELECT id, user_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, created_at FROM routes),
pu AS (SELECT user_id, count(*) AS routes, sum(price) AS total_price, min(created_at) AS first_route_at
       FROM r GROUP BY user_id),
ps AS (SELECT r.user_id, count(DISTINCT d.id) AS stops FROM route_details d JOIN r ON r.id = d.route_id
       GROUP BY r.user_id)
SELECT u.id AS user_id, CAST(coalesce(pu.routes, 0) AS BIGINT) AS routes,
       CAST(coalesce(ps.stops, 0) AS BIGINT) AS stops, pu.total_price, pu.first_route_at
FROM users u LEFT JOIN pu ON pu.user_id = u.id LEFT JOIN ps ON ps.user_id = u.id
"""

MONTHLY_NEW_ROUTES_SQL = """
SELECT CAST(year(created_at) AS INTEGER) AS tahun, CAST(month(created_at) AS INTEGER) AS month_no,
       CAST(count(*) AS BIGINT) AS new_routes,
       CAST(count(*) FILTER (WHERE id IN (SELECT route_id FROM route_details)) AS BIGINT) AS routes_with_stops
FROM routes GROUP BY 1, 2
"""

USERS_BY_REGION_ROLLUP_SQL = """
SELECT CAST(CASE grouping(province, gender) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       province, gender, CAST(count(*) AS BIGINT) AS users
FROM users GROUP BY ROLLUP (province, gender)
"""

USERS_WITHOUT_ROUTES_SQL = """
SELECT u.id AS user_id, u.username, u.created_at FROM users u
WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.user_id = u.id)
"""

ROUTE_ITINERARY_SQL = """
WITH s AS (SELECT DISTINCT id, route_id, destination_id, "order" FROM route_details),
n AS (SELECT s.*, d.name FROM s LEFT JOIN destinations d ON d.id = s.destination_id)
SELECT n.route_id, r.user_id, CAST(count(*) AS BIGINT) AS stops,
       coalesce(list(n.name ORDER BY n."order", n.id) FILTER (WHERE n.name IS NOT NULL), []::VARCHAR[]) AS itinerary
FROM n JOIN routes r ON r.id = n.route_id
GROUP BY n.route_id, r.user_id
"""

ROUTE_ENTRY_COST_SQL = """
WITH s AS (SELECT DISTINCT id, route_id, destination_id FROM route_details)
SELECT s.route_id, CASE WHEN isnan(r.price) THEN NULL ELSE r.price END AS price,
       CAST(count(d.entry_price) AS BIGINT) AS priced_stops, CAST(sum(d.entry_price) AS BIGINT) AS entry_total
FROM s JOIN destinations d ON d.id = s.destination_id JOIN routes r ON r.id = s.route_id
GROUP BY s.route_id, r.price
"""

ROUTE_STOP_STATS_SQL = """
WITH s AS (SELECT DISTINCT id, route_id, destination_id, duration FROM route_details),
a AS (SELECT route_id, count(*) AS stops,
             count(DISTINCT destination_id) FILTER (WHERE destination_id IN (SELECT id FROM destinations)) AS kd,
             sum(duration) AS total_duration
      FROM s GROUP BY route_id)
SELECT r.id AS route_id, CAST(coalesce(a.stops, 0) AS BIGINT) AS stops,
       CAST(coalesce(a.kd, 0) AS BIGINT) AS known_destinations, CAST(a.total_duration AS BIGINT) AS total_duration
FROM routes r LEFT JOIN a ON a.route_id = r.id
"""

ROUTE_DISTANCE_KM_SQL = """
WITH s AS (
  SELECT DISTINCT id, route_id, "order", latitude, longitude FROM route_details
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
), p AS (
  SELECT route_id, latitude AS la2, longitude AS lo2,
         lag(latitude) OVER w AS la1, lag(longitude) OVER w AS lo1
  FROM s WINDOW w AS (PARTITION BY route_id ORDER BY "order", id)
)
SELECT route_id, CAST(count(*) AS BIGINT) AS stops_used,
       sum(CASE WHEN la1 IS NULL THEN NULL ELSE
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(la2 - la1) / 2), 2)
           + cos(radians(la1)) * cos(radians(la2)) * pow(sin(radians(lo2 - lo1) / 2), 2)))) END) AS distance_km
FROM p GROUP BY route_id HAVING count(*) >= 2
"""

_SECONDS = """(CAST(split_part({c}, ':', 1) AS BIGINT) * 3600 + CAST(split_part({c}, ':', 2) AS BIGINT) * 60
               + CAST(split_part({c}, ':', 3) AS BIGINT))"""

ROUTE_SCHEDULE_CONFLICTS_SQL = f"""
WITH s AS (
  SELECT DISTINCT id, route_id, "order", {_SECONDS.format(c='visit_start')} AS vs,
         CASE WHEN visit_end IS NULL THEN NULL ELSE {_SECONDS.format(c='visit_end')} END AS ve
  FROM route_details WHERE visit_start IS NOT NULL
), p AS (
  SELECT route_id, id, vs, lag(id) OVER w AS pid, lag(ve) OVER w AS pve
  FROM s WINDOW w AS (PARTITION BY route_id ORDER BY "order", id)
)
SELECT route_id, pid AS stop_id, id AS next_stop_id, CAST(pve - vs AS BIGINT) AS overlap_seconds
FROM p WHERE pid IS NOT NULL AND pve > vs
"""

USER_COHORT_RETENTION_SQL = """
WITH c AS (SELECT id AS user_id, year(created_at) * 12 + month(created_at) - 1 AS cm FROM users
           WHERE created_at IS NOT NULL),
sz AS (SELECT cm, count(*) AS n FROM c GROUP BY cm),
a AS (SELECT DISTINCT user_id, year(created_at) * 12 + month(created_at) - 1 AS am FROM routes),
o AS (SELECT c.cm, a.am - c.cm AS k, count(*) AS active FROM a JOIN c ON c.user_id = a.user_id
      WHERE a.am >= c.cm GROUP BY 1, 2)
SELECT CAST(o.cm // 12 AS INTEGER) AS cohort_year, CAST(o.cm % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(o.k AS INTEGER) AS month_offset, CAST(sz.n AS BIGINT) AS cohort_size,
       CAST(o.active AS BIGINT) AS active_users
FROM o JOIN sz ON sz.cm = o.cm
"""

ROUTE_PLANNING_SESSIONS_SQL = """
WITH r AS (
  SELECT id, user_id, created_at,
         CASE WHEN lag(created_at) OVER w IS NULL
                OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS st
  FROM routes WHERE created_at IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)
), g AS (
  SELECT user_id, created_at,
         sum(st) OVER (PARTITION BY user_id ORDER BY created_at, id ROWS UNBOUNDED PRECEDING) AS sid
  FROM r
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
       CAST(count(*) AS BIGINT) AS routes
FROM g GROUP BY user_id, sid
"""

DUPLICATE_USER_EMAILS_SQL = """
WITH k AS (SELECT id, lower(trim(email, ' \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000')) AS email_key
           FROM users WHERE email IS NOT NULL),
g AS (SELECT email_key, count(*) AS n FROM k GROUP BY email_key HAVING count(*) >= 2)
SELECT k.email_key, k.id AS user_id, CAST(g.n AS BIGINT) AS group_size FROM k JOIN g USING (email_key)
"""

QUARANTINE_ROUTE_DETAILS_SQL = f"""
SELECT d.id, d.route_id, d.destination_id,
  CASE WHEN d.destination_id IS NULL THEN 'null_destination'
       WHEN d.destination_id NOT IN (SELECT id FROM destinations) THEN 'unknown_destination'
       WHEN d.route_id NOT IN (SELECT id FROM routes) THEN 'unknown_route'
       WHEN (SELECT r.user_id FROM routes r WHERE r.id = d.route_id) NOT IN (SELECT id FROM users) THEN 'unknown_user'
       WHEN d.visit_start IS NOT NULL AND d.visit_end IS NOT NULL
            AND {_SECONDS.format(c='d.visit_end')} < {_SECONDS.format(c='d.visit_start')} THEN 'end_before_start'
  END AS reason
FROM route_details d
WHERE reason IS NOT NULL
"""


def visit_start_hours(route_details: DataFrame) -> DataFrame:
    """Distinct stops per planned start hour (0 to 23, later hours wrap to the
    next day's hour), with their summed and average planned duration, to plan
    opening hours and staffing; stops without a readable start are left out."""
    stops = (route_details.select("id", clock_seconds("visit_start").alias("__s"), "duration")
             .where(F.col("__s").isNotNull()).distinct())
    return (stops.groupBy((F.floor(F.col("__s") / 3600) % 24).cast("int").alias("start_hour"))
                 .agg(F.count(F.lit(1)).alias("stops"), F.sum("duration").alias("total_duration"),
                      F.avg("duration").alias("avg_duration")))


VISIT_START_HOURS_SQL = f"""
WITH s AS (
  SELECT DISTINCT id, {_SECONDS.format(c='visit_start')} AS secs, duration FROM route_details
  WHERE visit_start IS NOT NULL
)
SELECT CAST((secs // 3600) % 24 AS INTEGER) AS start_hour, CAST(count(*) AS BIGINT) AS stops,
       CAST(sum(duration) AS BIGINT) AS total_duration, avg(duration) AS avg_duration
FROM s GROUP BY 1
"""


def visit_start_heatmap(route_details: DataFrame, routes: DataFrame) -> DataFrame:
    """Distinct planned stops by weekday of the route's creation (1 = Sunday
    to 7 = Saturday) and planned start hour (0 to 23), to see on which days
    people plan which hours; stops of unknown routes or without a readable start are left out."""
    stops = (route_details.select("id", "route_id", clock_seconds("visit_start").alias("__s"))
             .where(F.col("__s").isNotNull()).distinct())
    made = routes.select(F.col("id").alias("route_id"), F.dayofweek("created_at").alias("weekday"))
    return (stops.join(made, "route_id")
                 .groupBy("weekday", (F.floor(F.col("__s") / 3600) % 24).cast("int").alias("start_hour"))
                 .agg(F.count(F.lit(1)).alias("stops")))


VISIT_START_HEATMAP_SQL = f"""
WITH s AS (
  SELECT DISTINCT id, route_id, {_SECONDS.format(c='visit_start')} AS secs FROM route_details
  WHERE visit_start IS NOT NULL
)
SELECT CAST(dayofweek(r.created_at) + 1 AS INTEGER) AS weekday, CAST((s.secs // 3600) % 24 AS INTEGER) AS start_hour,
       CAST(count(*) AS BIGINT) AS stops
FROM s JOIN routes r ON r.id = s.route_id
GROUP BY 1, 2
"""


DWELL_FENCE = 1.5


def destination_dwell_outliers(route_details: DataFrame, destinations: DataFrame,
                               fence: float = DWELL_FENCE) -> DataFrame:
    """Stops whose planned duration lies far outside the usual range for their
    destination, to catch planning mistakes.

    Per known destination, the quartiles of its distinct stops' durations
    come from mergeable quantile sketches (exact for small groups), so a
    destination holding a large share of all stops is summarised map-side.
    A stop is an outlier beyond ``fence`` interquartile ranges below the
    first or above the third quartile: ``direction`` is 'short' or 'long'.
    """
    known = destinations.select(F.col("id").alias("destination_id"))
    stops = (distinct_stops(route_details, "route_id", "destination_id", "duration")
             .where(F.col("duration").isNotNull())
             .join(known, "destination_id", "left_semi"))
    quartiles = (stops.groupBy("destination_id")
                 .agg(F.percentile_approx("duration", [0.25, 0.75], 10_000).alias("__q"))
                 .select("destination_id", F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    direction = (F.when(F.col("duration") < F.col("q1") - F.lit(fence) * iqr, F.lit("short"))
                  .when(F.col("duration") > F.col("q3") + F.lit(fence) * iqr, F.lit("long")))
    return (stops.join(quartiles, "destination_id")
                 .select(F.col("id").alias("stop_id"), "route_id", "destination_id", "duration",
                         "q1", "q3", direction.alias("direction"))
                 .where(F.col("direction").isNotNull()))


def underpriced_routes(routes: DataFrame, route_details: DataFrame, destinations: DataFrame) -> DataFrame:
    """Routes whose own price is below the summed entry fees of their known
    stops, to flag plans whose price cannot cover the tickets: route_id,
    price, entry_total and shortfall (entry_total minus price)."""
    cost = route_entry_cost(routes, route_details, destinations)
    return (cost.where(F.col("price").isNotNull() & F.col("entry_total").isNotNull()
                       & (F.col("price") < F.col("entry_total")))
                .select("route_id", "price", "entry_total",
                        (F.col("entry_total") - F.col("price")).alias("shortfall")))


UNDERPRICED_ROUTES_SQL = """
WITH s AS (SELECT DISTINCT id, route_id, destination_id FROM route_details),
c AS (
  SELECT s.route_id, CASE WHEN isnan(r.price) THEN NULL ELSE r.price END AS price,
         sum(d.entry_price) AS entry_total
  FROM s JOIN destinations d ON d.id = s.destination_id JOIN routes r ON r.id = s.route_id
  GROUP BY s.route_id, r.price
)
SELECT route_id, price, CAST(entry_total AS BIGINT) AS entry_total, entry_total - price AS shortfall
FROM c WHERE price IS NOT NULL AND entry_total IS NOT NULL AND price < entry_total
"""
