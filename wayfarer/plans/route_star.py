"""The route star schema: four dimensions and the route fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import clock_seconds, day_start, month_label, seconds_text, timestamp_text
from wayfarer.operators.relational import constant_columns

DESTINATION_COLUMNS = ["id", "name", "description", "open_time", "close_time",
                       "entry_price", "longitude", "latitude", "visit_count"]
USER_COLUMNS = ["id", "email", "username", "fullname", "phone_number", "gender", "city",
                "province"]


def nan_to_null(c):
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def dim_destinations_routes(destinations: DataFrame) -> DataFrame:
    """The route refresh's destination dimension: exactly nine listed columns."""
    return destinations.select(*DESTINATION_COLUMNS)


def dim_routes(routes: DataFrame) -> DataFrame:
    """Every route: id, name, start point and price, NaN stored as null."""
    return routes.select("id", "name", nan_to_null("start_longitude").alias("start_longitude"),
                         nan_to_null("start_latitude").alias("start_latitude"),
                         nan_to_null("price").alias("price"))


def dim_route_details(route_details: DataFrame) -> DataFrame:
    """Every stored stop with its point, duration, position and visit times as
    ``D days HH:MM:SS`` text."""
    secs = route_details.select(
        "id", "longitude", "latitude", "duration", "order",
        clock_seconds("visit_start").alias("__s"), clock_seconds("visit_end").alias("__e"))
    return secs.select(
        "id", nan_to_null("longitude").alias("longitude"),
        nan_to_null("latitude").alias("latitude"), "duration", "order",
        F.when(F.col("__s").isNotNull(), seconds_text("__s")).alias("visit_start"),
        F.when(F.col("__e").isNotNull(), seconds_text("__e")).alias("visit_end"))


def _date_parts(users: DataFrame):
    c = F.col("created_at")
    return [F.year(c).alias("tahun"), month_label(c).alias("bulan"),
            F.dayofmonth(c).alias("tanggal")]


def dim_users(users: DataFrame) -> DataFrame:
    """Users with sign-up year, Indonesian month label, day and date at midnight."""
    return users.select(*USER_COLUMNS, *_date_parts(users),
                        day_start("created_at").alias("tanggallengkap"))


def dim_users_text_dates(users: DataFrame) -> DataFrame:
    """The hourly job's user dimension: the full sign-up time kept, as text."""
    return users.select(*USER_COLUMNS, *_date_parts(users),
                        timestamp_text("created_at").alias("tanggallengkap"))


def _owned_routes(routes: DataFrame, users: DataFrame) -> DataFrame:
    return (routes.where(F.col("id").isNotNull()).select(F.col("id").alias("route_id"), "user_id")
                  .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi"))


def _stops_at_known_places(route_details: DataFrame, destinations: DataFrame) -> DataFrame:
    known = destinations.select(F.col("id").alias("destinations_id"))
    return (route_details.select(F.col("id").alias("route_details_id"), "route_id",
                                 F.col("destination_id").alias("destinations_id"))
                         .join(known, "destinations_id", "left_semi"))


def matched_stops(routes: DataFrame, route_details: DataFrame, users: DataFrame,
                  destinations: DataFrame) -> DataFrame:
    """Stored stops whose route, route owner and destination all exist.

    ``(route_id, user_id, route_details_id, destinations_id)``, one row per
    stored stop row (a replayed stop stays twice).  Each existence test is a
    semi join, so a repeated id on the looked-up side never multiplies stops.
    """
    return (_stops_at_known_places(route_details, destinations)
            .join(_owned_routes(routes, users), "route_id")
            .select("route_id", "user_id", "route_details_id", "destinations_id"))


def routes_fact(routes: DataFrame, route_details: DataFrame, users: DataFrame,
                destinations: DataFrame) -> DataFrame:
    """One row per matched stored stop, with constant measures and the route's
    count of matched stops as ``total_destination``.

    Stops are counted per route with a partial aggregate, the count goes to
    the route, and the stops meet their routes once; adaptive skew handling
    can split the stops of a hot route.
    """
    stops = _stops_at_known_places(route_details, destinations)
    per_route = stops.groupBy("route_id").agg(F.count(F.lit(1)).alias("__stops"))
    # A route stored twice gives each of its stops twice.
    owned = _owned_routes(routes, users).withColumn(
        "__stored", F.count(F.lit(1)).over(Window.partitionBy("route_id")))
    counted = owned.join(per_route, "route_id").select(
        "route_id", "user_id", (F.col("__stops") * F.col("__stored")).alias("total_destination"))
    return constant_columns(stops.join(counted, "route_id"), {"user_count": 1, "route_count": 1}).select(
        "route_id", "user_id", "route_details_id", "destinations_id", "user_count", "route_count",
        "total_destination")


_MONTHS_SQL = "['Jan','Feb','Mar','Apr','Mei','Jun','Jul','Agu','Sep','Okt','Nov','Des']"

DIM_DESTINATIONS_ROUTES_SQL = """
SELECT id, name, description, open_time, close_time, entry_price, longitude, latitude, visit_count
FROM destinations
"""

DIM_ROUTES_SQL = """
SELECT id, name,
       CASE WHEN isnan(start_longitude) THEN NULL ELSE start_longitude END AS start_longitude,
       CASE WHEN isnan(start_latitude) THEN NULL ELSE start_latitude END AS start_latitude,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price
FROM routes
"""

def _seconds_sql(c: str) -> str:
    return (f"CAST(split_part({c}, ':', 1) AS BIGINT) * 3600 + CAST(split_part({c}, ':', 2) AS BIGINT) * 60"
            f" + CAST(split_part({c}, ':', 3) AS BIGINT)")


def _days_text_sql(s: str) -> str:
    return f"printf('%d days %02d:%02d:%02d', {s} // 86400, ({s} % 86400) // 3600, ({s} % 3600) // 60, {s} % 60)"


DIM_ROUTE_DETAILS_SQL = f"""
WITH t AS (
  SELECT *, {_seconds_sql('visit_start')} AS ss, {_seconds_sql('visit_end')} AS es FROM route_details
)
SELECT id,
       CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
       CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
       duration, "order",
       {_days_text_sql('ss')} AS visit_start,
       {_days_text_sql('es')} AS visit_end
FROM t
"""

DIM_USERS_SQL = f"""
SELECT id, email, username, fullname, phone_number, gender, city, province,
       CAST(year(created_at) AS INTEGER) AS tahun,
       {_MONTHS_SQL}[month(created_at)] AS bulan,
       CAST(day(created_at) AS INTEGER) AS tanggal,
       CAST(date_trunc('day', created_at) AS TIMESTAMP) AS tanggallengkap
FROM users
"""

DIM_USERS_TEXT_DATES_SQL = f"""
SELECT id, email, username, fullname, phone_number, gender, city, province,
       CAST(year(created_at) AS INTEGER) AS tahun,
       {_MONTHS_SQL}[month(created_at)] AS bulan,
       CAST(day(created_at) AS INTEGER) AS tanggal,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS tanggallengkap
FROM users
"""

ROUTES_FACT_SQL = """
WITH f AS (
  SELECT r.id AS route_id, r.user_id, d.id AS route_details_id, d.destination_id AS destinations_id
  FROM route_details d
  JOIN routes r ON d.route_id = r.id
  WHERE r.user_id IN (SELECT id FROM users)
    AND d.destination_id IN (SELECT id FROM destinations)
)
SELECT route_id, user_id, route_details_id, destinations_id,
       CAST(1 AS BIGINT) AS user_count, CAST(1 AS BIGINT) AS route_count,
       CAST(count(*) OVER (PARTITION BY route_id) AS BIGINT) AS total_destination
FROM f
"""
