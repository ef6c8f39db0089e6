"""Runnable queries: each reads the source tables it needs from ``base`` (a
folder of ``<table>.parquet`` datasets) and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; the logic lives in
the builders they compose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators import cleaning
from wayfarer.plans import (activity, coordinates, dashboard, estimates, forecast, home_places, jobs, merging,
                            opening_hours, places, route_order, search_index)
from wayfarer.plans import destination_star as ds
from wayfarer.plans import route_star as rs
from wayfarer.session import scratch_path
from wayfarer.sources import json_records, schemas, staging
from wayfarer.sources.tables import AUDITED_TABLES, SOURCE_TABLES, read_table, read_tables
from wayfarer.sources.warehouse import replace_table
from wayfarer.streaming import live

_FACT_SOURCES = ("destinations", "categories", "destination_media",
                 "destination_facilities", "destination_addresses")
_ROUTE_SOURCES = ("routes", "route_details", "users", "destinations")


def _t(spark, base, name):
    return read_table(spark, base, name)


# Admins ---------------------------------------------------------------------

def copy_admins(spark: SparkSession, base: str) -> DataFrame:
    """Replace the warehouse table of admins by the source's; returns it as stored."""
    path = replace_table(_t(spark, base, "admins"), scratch_path(spark, "warehouse"), "admins")
    return spark.read.parquet(path)


def total_admins(spark: SparkSession, base: str) -> DataFrame:
    """Tile: every admins row."""
    return dashboard.total_admins(_t(spark, base, "admins"))


# Destination star -----------------------------------------------------------

def dim_facilities(spark: SparkSession, base: str) -> DataFrame:
    """Facilities used by at least one destination link, each once: id, name, url."""
    return ds.dim_facilities(_t(spark, base, "destination_facilities"), _t(spark, base, "facilities"))


def dim_address(spark: SparkSession, base: str) -> DataFrame:
    """Addresses with province, city and subdistrict ids replaced by names."""
    t = read_tables(spark, base, ["destination_addresses", "provinces", "cities", "subdistricts"])
    return ds.dim_address(**t)


def dim_destinations(spark: SparkSession, base: str) -> DataFrame:
    """Every destination without `category_id` and the audit columns."""
    return ds.dim_destinations(_t(spark, base, "destinations"))


def dim_categories(spark: SparkSession, base: str) -> DataFrame:
    """Every category without `url` and the audit columns."""
    return ds.dim_categories(_t(spark, base, "categories"))


def dim_medias(spark: SparkSession, base: str) -> DataFrame:
    """Every media item without `destination_id` and the audit columns."""
    return ds.dim_medias(_t(spark, base, "destination_media"))


def destination_fact(spark: SparkSession, base: str) -> DataFrame:
    """The destination fact: distinct rows, sorted by `destinations_id`."""
    return ds.destination_fact(**read_tables(spark, base, _FACT_SOURCES))


# Route star -----------------------------------------------------------------

def dim_destinations_routes(spark: SparkSession, base: str) -> DataFrame:
    """The route refresh's destination dimension: exactly nine listed columns."""
    return rs.dim_destinations_routes(_t(spark, base, "destinations"))


def dim_routes(spark: SparkSession, base: str) -> DataFrame:
    """Every route: id, name, start point and price, NaN stored as null."""
    return rs.dim_routes(_t(spark, base, "routes"))


def dim_route_details(spark: SparkSession, base: str) -> DataFrame:
    """Every stored stop with its point, duration, position and visit times as `D days HH:MM:SS`
    text.
    """
    return rs.dim_route_details(_t(spark, base, "route_details"))


def dim_users(spark: SparkSession, base: str) -> DataFrame:
    """Users with sign-up year, Indonesian month label, day and date at midnight."""
    return rs.dim_users(_t(spark, base, "users"))


def dim_users_text_dates(spark: SparkSession, base: str) -> DataFrame:
    """The hourly job's user dimension: the full sign-up time kept, as text."""
    return rs.dim_users_text_dates(_t(spark, base, "users"))


def routes_fact(spark: SparkSession, base: str) -> DataFrame:
    """One row per matched stored stop, with constant measures and the route's count of matched
    stops as `total_destination`.
    """
    return rs.routes_fact(**read_tables(spark, base, _ROUTE_SOURCES))


# Dashboard ------------------------------------------------------------------

def total_users(spark: SparkSession, base: str) -> DataFrame:
    """Tile: every users row, soft-deleted and undated ones included."""
    return dashboard.total_users(_t(spark, base, "users"))


def total_routes(spark: SparkSession, base: str) -> DataFrame:
    """Tile: every routes row."""
    return dashboard.total_routes(_t(spark, base, "routes"))


def total_destinations(spark: SparkSession, base: str) -> DataFrame:
    """Tile: every destinations row."""
    return dashboard.total_destinations(_t(spark, base, "destinations"))


def total_video_content(spark: SparkSession, base: str) -> DataFrame:
    """Tile: distinct media items of type exactly 'video' that the fact holds, i.e. belonging to a
    destination with a known category.
    """
    t = read_tables(spark, base, ["destinations", "categories", "destination_media"])
    return dashboard.total_video_content(**t)


def destinations_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Chart: distinct fact destinations per category, with the category name."""
    t = read_tables(spark, base, ["destinations", "categories", "destination_media"])
    return dashboard.destinations_by_category(**t)


def user_routes(spark: SparkSession, base: str) -> DataFrame:
    """Table: each route with a matched stop, its owner's name, its name, price and matched stop
    count (replayed stops counted as stored).
    """
    return dashboard.user_routes(**read_tables(spark, base, _ROUTE_SOURCES))


def monthly_new_users(spark: SparkSession, base: str) -> DataFrame:
    """Chart: sign-ups per calendar month present; undated users left out."""
    return dashboard.monthly_new_users(_t(spark, base, "users"))


def monthly_total_users(spark: SparkSession, base: str) -> DataFrame:
    """Chart: sign-ups per month and the running total up to each month."""
    return dashboard.monthly_total_users(_t(spark, base, "users"))


# Quality ----------------------------------------------------------------------


def validate_source_schemas(spark: SparkSession, base: str) -> DataFrame:
    """One row per required column that is missing or has an incompatible type."""
    return schemas.validate_sources(spark, read_tables(spark, base, SOURCE_TABLES))


# Destination analyses -------------------------------------------------------------

def top_destinations_by_stops(spark: SparkSession, base: str) -> DataFrame:
    """The twenty destinations with most planned stops, ties kept."""
    return places.top_destinations_by_stops(_t(spark, base, "route_details"), _t(spark, base, "destinations"))


def rank_destinations_in_province(spark: SparkSession, base: str) -> DataFrame:
    """Per province, the five destinations with most planned stops, ties kept."""
    t = read_tables(spark, base, ["route_details", "destinations", "destination_addresses", "provinces"])
    return places.rank_destinations_in_province(**t)


def destination_profile(spark: SparkSession, base: str) -> DataFrame:
    """One denormalised row per destination for its detail page."""
    t = read_tables(spark, base, ["destinations", "categories", "destination_addresses", "provinces",
                                  "destination_facilities", "facilities", "destination_media"])
    return places.destination_profile(**t)


def monthly_stops_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stops of known destinations per month of the stop and category."""
    t = read_tables(spark, base, ["route_details", "destinations", "categories"])
    return places.monthly_stops_by_category(**t)


def destination_monthly_trend(spark: SparkSession, base: str) -> DataFrame:
    """Stops per destination and month, with the previous calendar month's stops (0 when none) and
    the change.
    """
    return places.destination_monthly_trend(_t(spark, base, "route_details"), _t(spark, base, "destinations"))


def revenue_per_destination(spark: SparkSession, base: str) -> DataFrame:
    """Entry price times visit count, once per destination."""
    return places.revenue_per_destination(_t(spark, base, "destinations"))


def revenue_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Destinations and summed revenue per category id, null and unknown included."""
    return places.revenue_by_category(_t(spark, base, "destinations"), _t(spark, base, "categories"))


def destinations_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Distinct known destinations with an address in each province."""
    t = read_tables(spark, base, ["destinations", "destination_addresses", "provinces"])
    return places.destinations_by_province(**t)


def facility_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per facility: distinct known destinations linked to it and their share of all destinations
    (a scalar subquery supplies the total).
    """
    t = read_tables(spark, base, ["facilities", "destination_facilities", "destinations"])
    return places.facility_coverage(**t)


def media_counts_per_destination(spark: SparkSession, base: str) -> DataFrame:
    """Image, video and other media items of each destination (exact type match)."""
    return places.media_counts_per_destination(_t(spark, base, "destinations"),
                                               _t(spark, base, "destination_media"))


def destinations_absent_from_fact(spark: SparkSession, base: str) -> DataFrame:
    """Destinations the destination fact leaves out, with the first reason."""
    t = read_tables(spark, base, ["destinations", "categories", "destination_media"])
    return places.destinations_absent_from_fact(**t)


def duplicate_destination_names(spark: SparkSession, base: str) -> DataFrame:
    """Destinations sharing a name once case, accents and white space are ignored."""
    return activity.duplicate_destination_names(_t(spark, base, "destinations"))


# User and route analyses ------------------------------------------------------------

def user_route_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per user: routes made, distinct stops on them, summed price, first route time."""
    return activity.user_route_summary(**read_tables(spark, base, ["users", "routes", "route_details"]))


def monthly_new_routes(spark: SparkSession, base: str) -> DataFrame:
    """Routes created per month, and how many of them have at least one stop."""
    return activity.monthly_new_routes(_t(spark, base, "routes"), _t(spark, base, "route_details"))


def users_by_region_rollup(spark: SparkSession, base: str) -> DataFrame:
    """User counts per (province, gender), per province, and in total, as typed."""
    return activity.users_by_region_rollup(_t(spark, base, "users"))


def users_without_routes(spark: SparkSession, base: str) -> DataFrame:
    """Users no routes row points at."""
    return activity.users_without_routes(_t(spark, base, "users"), _t(spark, base, "routes"))


def route_itinerary(spark: SparkSession, base: str) -> DataFrame:
    """Each route with a stop: its stop count and destination names in visiting order."""
    return activity.route_itinerary(**read_tables(spark, base, ["routes", "route_details", "destinations"]))


def route_entry_cost(spark: SparkSession, base: str) -> DataFrame:
    """Per route: its price beside the summed entry prices of its known stops."""
    return activity.route_entry_cost(**read_tables(spark, base, ["routes", "route_details", "destinations"]))


def route_stop_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per route: distinct stops, distinct known destinations, summed duration."""
    return activity.route_stop_stats(**read_tables(spark, base, ["routes", "route_details", "destinations"]))


def route_distance_km(spark: SparkSession, base: str) -> DataFrame:
    """Haversine length of each route along its usable stops in visiting order."""
    return activity.route_distance_km(_t(spark, base, "route_details"))


def route_schedule_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Stops whose visit ends after the next stop of the route starts."""
    return activity.route_schedule_conflicts(_t(spark, base, "route_details"))


def user_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sign-up cohorts and their users active k months later."""
    return activity.user_cohort_retention(_t(spark, base, "users"), _t(spark, base, "routes"))


def route_planning_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Bursts of route creation per user with gaps of at most thirty minutes."""
    return activity.route_planning_sessions(_t(spark, base, "routes"))


def duplicate_user_emails(spark: SparkSession, base: str) -> DataFrame:
    """Users sharing an email once case and edge blanks are ignored."""
    return activity.duplicate_user_emails(_t(spark, base, "users"))


def quarantine_route_details(spark: SparkSession, base: str) -> DataFrame:
    """Stops that cannot enter the route fact, or whose visit ends before it starts, each with its
    first reason, written to a table.
    """
    t = read_tables(spark, base, ["route_details", "routes", "users", "destinations"])
    return activity.quarantine_route_details(**t)


# Jobs that write ----------------------------------------------------------------



def refresh_destination_star(spark: SparkSession, base: str) -> DataFrame:
    """Refresh the destination star into a fresh warehouse folder below the
    checkpoint root; returns the manifest."""
    sources = read_tables(spark, base, jobs.DESTINATION_SOURCES)
    return jobs.refresh_destination_star(spark, sources, scratch_path(spark, "warehouse"),
                                         protected=(base,))


def refresh_route_star(spark: SparkSession, base: str) -> DataFrame:
    """Full refresh of the route star (five tables); returns the manifest."""
    sources = read_tables(spark, base, jobs.ROUTE_SOURCES)
    return jobs.refresh_route_star(spark, sources, scratch_path(spark, "warehouse"),
                                   protected=(base,))


def stage_source_tables(spark: SparkSession, base: str) -> DataFrame:
    """Validate every source, then stage each unchanged as Parquet; returns the staged row counts.
    """
    return staging.stage_sources(spark, read_tables(spark, base, SOURCE_TABLES),
                                 scratch_path(spark, "staging"), protected=(base,))


def clean_source_tables(spark: SparkSession, base: str) -> DataFrame:
    """The cleaning pass over every source (timestamps to text, all-date text columns normalised,
    NaN to null), written out; returns row counts.
    """
    return jobs.clean_sources(spark, read_tables(spark, base, SOURCE_TABLES),
                              scratch_path(spark, "cleaned"))


def export_import_json_records(spark: SparkSession, base: str) -> DataFrame:
    """Route stops handed between stages as JSON Lines and read back: timestamps as second-
    precision text, NaN and missing values as null.
    """
    return json_records.round_trip(spark, _t(spark, base, "route_details"),
                                   scratch_path(spark, "records"))


def quarantine_route_details_table(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantined stops to a table and return it as stored."""
    path = scratch_path(spark, "quarantine")
    quarantine_route_details(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Estimates --------------------------------------------------------------------

def approx_distinct_planners_per_destination(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct users who planned each destination (HyperLogLog++)."""
    return estimates.approx_distinct_planners_per_destination(_t(spark, base, "route_details"),
                                                              _t(spark, base, "routes"))


def route_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate price deciles and quartiles of routes (Greenwald-Khanna)."""
    return estimates.route_price_quantiles(_t(spark, base, "routes"))


# Destination network ----------------------------------------------------------


def nearest_destinations(spark: SparkSession, base: str) -> DataFrame:
    """For every placed destination, its five nearest other placed destinations by great-circle
    distance.
    """
    return places.nearest_destinations(_t(spark, base, "destinations"))


# Learned features ---------------------------------------------------------------


# Streams ------------------------------------------------------------------------

def _table_stream(spark: SparkSession, base: str, name: str) -> DataFrame:
    schema = _t(spark, base, name).schema
    return live.table_stream(spark, base, name, schema)


def stream_ingest_route_details(spark: SparkSession, base: str) -> DataFrame:
    """Stream route stops into a fresh table, replays dropped; returns the table."""
    root = scratch_path(spark, "stream-ingest")
    live.run_available(live.ingest_unique(_table_stream(spark, base, "route_details"), "id",
                                          f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def stream_route_stop_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stops per hour of creation and destination, late rows included."""
    root = scratch_path(spark, "stream-hourly")
    updates = live.hourly_stop_counts(_table_stream(spark, base, "route_details"))
    live.run_available(live.start_changelog(updates, f"{root}/log", f"{root}/checkpoint"))
    return live.latest_values(spark, f"{root}/log", ["window_start", "destination_id"]).select(
        "window_start", "destination_id", "stops")


def stream_monthly_new_users(spark: SparkSession, base: str) -> DataFrame:
    """Sign-ups per calendar month, however late a user row arrives."""
    root = scratch_path(spark, "stream-users")
    updates = live.monthly_sign_ups(_table_stream(spark, base, "users"))
    live.run_available(live.start_changelog(updates, f"{root}/log", f"{root}/checkpoint"))
    return live.with_month_label(live.latest_values(spark, f"{root}/log", ["tahun", "month_no"]))


def stream_route_planning_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Planning sessions written as they close on the stream of routes.

    The table is read to its end, so the last sessions have closed as well.
    """
    root = scratch_path(spark, "stream-sessions")
    live.run_available(live.start_session_log(_table_stream(spark, base, "routes"), f"{root}/log",
                                              f"{root}/checkpoint"))
    return live.closed_sessions(spark, f"{root}/log").unionByName(live.open_sessions(spark, f"{root}/log"))


# Cleaning steps shown on one table each ------------------------------------------

def format_timestamps_text(spark: SparkSession, base: str) -> DataFrame:
    """Every timestamp column as `yyyy-MM-dd HH:mm:ss` text, fraction cut."""
    users = _t(spark, base, "users").select("id", "created_at", "updated_at", "deleted_at")
    return cleaning.format_timestamps(users)


def normalize_datetime_text(spark: SparkSession, base: str) -> DataFrame:
    """Rewrite qualifying text columns as `yyyy-MM-dd HH:mm:ss`; leave the rest exactly as they
    are.
    """
    d = _t(spark, base, "destinations").select("id", "name", "description", "open_time", "close_time")
    return cleaning.normalize_datetime_text(d)


def normalize_missing_floats(spark: SparkSession, base: str) -> DataFrame:
    """Every NaN in a floating column becomes null; all else is unchanged."""
    r = _t(spark, base, "routes").select("id", "start_longitude", "start_latitude", "price")
    return cleaning.normalize_missing(r)


# Further analyses -----------------------------------------------------------------

def destination_price_bands(spark: SparkSession, base: str) -> DataFrame:
    """Destinations per category and entry-price band, free entry and unknown prices included; a
    null or unknown category is its own group.
    """
    return places.destination_price_bands(_t(spark, base, "destinations"), _t(spark, base, "categories"))


def visit_start_hours(spark: SparkSession, base: str) -> DataFrame:
    """Distinct stops per planned start hour (0 to 23, later hours wrap to the next day's hour),
    with their summed and average planned duration, to plan opening hours and staffing; stops
    without a readable start are left out.
    """
    return activity.visit_start_hours(_t(spark, base, "route_details"))


def visit_start_heatmap(spark: SparkSession, base: str) -> DataFrame:
    """Distinct planned stops by weekday of the route's creation (1 = Sunday to 7 = Saturday) and
    planned start hour (0 to 23), to see on which days people plan which hours; stops of unknown routes or
    without a readable start are left out.
    """
    return activity.visit_start_heatmap(_t(spark, base, "route_details"), _t(spark, base, "routes"))


def destination_dwell_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Stops whose planned duration is far outside their destination's usual range."""
    return activity.destination_dwell_outliers(_t(spark, base, "route_details"), _t(spark, base, "destinations"))


def underpriced_routes(spark: SparkSession, base: str) -> DataFrame:
    """Routes priced below the summed entry fees of their known stops."""
    return activity.underpriced_routes(**read_tables(spark, base, ["routes", "route_details", "destinations"]))


# Places and travellers --------------------------------------------------------------

def destination_opening_hours(spark: SparkSession, base: str) -> DataFrame:
    """Opening and closing minute of each destination, read from free text."""
    return opening_hours.destination_opening_hours(_t(spark, base, "destinations"))


def stops_outside_opening_hours(spark: SparkSession, base: str) -> DataFrame:
    """Planned visits during which the destination is closed, with the seconds."""
    return opening_hours.stops_outside_opening_hours(_t(spark, base, "route_details"), _t(spark, base, "destinations"))


def resolve_user_home_cities(spark: SparkSession, base: str) -> DataFrame:
    """The city and province records that each user's typed home matches."""
    return home_places.resolve_user_home_cities(**read_tables(spark, base, ["users", "cities", "provinces"]))


def travel_flows_between_provinces(spark: SparkSession, base: str) -> DataFrame:
    """Planned stops and travellers from each home province to each destination province."""
    return home_places.travel_flows_between_provinces(**read_tables(
        spark, base, ["route_details", "routes", "users", "cities", "provinces", "destination_addresses"]))


def merge_duplicate_destinations(spark: SparkSession, base: str) -> DataFrame:
    """Merge destinations that were collected twice, and sum up what then points at each."""
    return merging.merge_duplicate_destinations(spark, scratch_path(spark, "merged"), **read_tables(
        spark, base, ["destinations", *merging.REFERRING]))


def repair_destination_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """The best known point of every destination, and whether it is its own, its own with exchanged
    coordinates, or that of most of its stops.
    """
    return coordinates.repair_destination_coordinates(**read_tables(spark, base, ["destinations", "route_details"]))


def suggest_shorter_routes(spark: SparkSession, base: str) -> DataFrame:
    """A shorter visiting order for the stops of each route."""
    return route_order.suggest_shorter_routes(_t(spark, base, "route_details"))


def destination_search_index(spark: SparkSession, base: str) -> DataFrame:
    """The words of destinations' names and descriptions, with relevance scores."""
    return search_index.destination_search_index(_t(spark, base, "destinations"))


def forecast_destination_stops(spark: SparkSession, base: str) -> DataFrame:
    """Write the forecast of stops for the first quarter of 2025; returns the one for the quarter before
    beside the stops that came, which shows how far off it is.
    """
    t = read_tables(spark, base, ["route_details", "destinations"])
    replace_table(forecast.forecast_destination_stops(**t, first=dt.date(2025, 1, 1)), scratch_path(spark, "warehouse"),
                  "forecast_destination_stops")
    return forecast.forecast_beside_stops(**t, first=dt.date(2024, 10, 1))
