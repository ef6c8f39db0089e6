"""The route fact kept current from changed rows.

The state is a log of runs.  Each run adds the rows that it was given and the
fact rows of every route that they touch; a route's fact rows are those of the
last run that touched it.  Stops whose route, owner or destination is not known
yet wait in the log and enter the fact with the run that brings what they lack.
Rows that are no newer than what the log has of them are left out, so a repeated
run costs little.  A stop that comes again names the route that it was in before;
the log's rows of a route thus tell which stops have left it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.relational import constant_columns, with_group_count
from wayfarer.plans.route_star import matched_stops
from wayfarer.session import stored_copy
from wayfarer.sources.run_log import finish_run, finished_runs, read_runs

FACT = ("route_id bigint, user_id bigint, route_details_id bigint, destinations_id bigint, user_count bigint, "
        "route_count bigint, total_destination bigint")
STATE = {
    "stops": "id bigint, changed timestamp_ntz, route_id bigint, destination_id bigint, before bigint",
    "routes": "id bigint, changed timestamp_ntz, user_id bigint",
    "users": "id bigint",
    "destinations": "id bigint",
    "touched": "route_id bigint, run bigint",
    "fact": f"{FACT}, run bigint",
}


def _latest(rows: DataFrame) -> DataFrame:
    """The last changed version of each id, whatever order versions came in."""
    values = [c for c in rows.columns if c != "id"]
    return rows.groupBy("id").agg(F.max(F.struct(*values)).alias("last")).select("id", "last.*")


def _given(rows: DataFrame, *columns: str) -> DataFrame:
    return _latest(rows.where("id is not null").select(
        "id", F.coalesce("updated_at", "created_at").alias("changed"), *columns))


def _newer(given: DataFrame, log: DataFrame) -> DataFrame:
    """The rows of ``given`` that are newer than all versions in ``log``, with the last one as ``known``."""
    values = given.columns[1:]
    known = _latest(_with(log.select(given.columns), "id", given, "id")).select("id", F.struct(*values).alias("known"))
    return given.join(known, "id", "left").where(F.col("known").isNull() | (F.struct(*values) > F.col("known")))


def _stops_now(stops: DataFrame, touched: DataFrame) -> DataFrame:
    """The last version of each stop that is in one of the ``touched`` routes now."""
    there = stops.withColumn("at", F.explode(F.array_distinct(F.array("route_id", "before"))))
    last = F.struct("changed", "route_id", "destination_id", (F.col("at") == F.col("route_id")).alias("stays"))
    return (_with(there, "at", touched, "route_id").groupBy("id").agg(F.max(last).alias("last"))
            .select("id", "last.*").where("stays").drop("stays"))


def _with(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``column`` is among ``keys``."""
    return rows.join(keys.select(F.col(key).alias(column)), column, "left_semi")


def _current_fact(log: dict[str, DataFrame]) -> DataFrame:
    last = log["touched"].groupBy("route_id").agg(F.max("run").alias("run"))
    return log["fact"].join(last, ["route_id", "run"], "left_semi").drop("run")


def _read(spark: SparkSession, state: str) -> tuple[int, dict[str, DataFrame]]:
    runs = finished_runs(spark, state)
    return runs[-1][0] if runs else 0, {name: read_runs(spark, runs, name, schema) for name, schema in STATE.items()}


def current_routes_fact(spark: SparkSession, state: str) -> DataFrame:
    """The route fact as of the last finished run."""
    return _current_fact(_read(spark, state)[1])


def merge_into_routes_fact(spark: SparkSession, state: str, routes: DataFrame, route_details: DataFrame,
                           users: DataFrame, destinations: DataFrame) -> DataFrame:
    """Bring the stored fact up to date with new and changed rows; return it.

    Each table holds only the rows that are new or changed since the last run
    and may be empty.  Of several versions of a row the last changed one counts,
    so rows may come in any order and in any number of runs, and a repeated run
    changes nothing.  Nothing is ever deleted.
    """
    last, log = _read(spark, state)
    stops = stored_copy(_newer(stored_copy(_given(route_details, "route_id", "destination_id"), "given-stops"), log["stops"])
                        .withColumn("before", F.col("known.route_id")).drop("known"), "changed-stops")
    owners = stored_copy(_newer(stored_copy(_given(routes, "user_id"), "given-routes"), log["routes"])
                         .drop("known"), "changed-routes")
    new_users = stored_copy(users.select("id").distinct().join(log["users"], "id", "left_anti"), "new-users")
    new_places = stored_copy(destinations.select("id").distinct().join(log["destinations"], "id", "left_anti"), "new-places")
    all_stops, all_routes = log["stops"].unionByName(stops), log["routes"].unionByName(owners)

    # Every route whose fact rows can differ from now on.
    touched = stored_copy(reduce(DataFrame.union, [
        stops.select("route_id"),
        stops.select("before"),
        owners.select(F.col("id").alias("route_id")),
        _with(all_routes, "user_id", new_users, "id").select(F.col("id").alias("route_id")),
        _with(all_stops, "destination_id", new_places, "id").select("route_id"),
    ]).where("route_id is not null").distinct(), "touched-routes")

    now = _stops_now(all_stops, touched)
    owned = _latest(_with(all_routes, "id", touched, "route_id"))
    # Stored, as each stop is both counted and given its route's count.
    matched = stored_copy(matched_stops(owned, now, log["users"].union(new_users),
                                        log["destinations"].union(new_places)), "matched-stops")
    fact = constant_columns(with_group_count(matched, "route_id", "total_destination"),
                            {"user_count": 1, "route_count": 1})
    run = last + 1
    finish_run(spark, state, run, {
        "stops": stops, "routes": owners, "users": new_users, "destinations": new_places,
        "touched": touched.withColumn("run", F.lit(run).cast("bigint")),
        "fact": fact.withColumn("run", F.lit(run).cast("bigint"))})
    return current_routes_fact(spark, state)


def compact(spark: SparkSession, state: str) -> DataFrame:
    """Replace the log by one run that holds only what still counts.

    Worth doing once many runs have piled up, as each is read again by the next.
    """
    last, log = _read(spark, state)
    run = F.lit(last + 1).cast("bigint")
    finish_run(spark, state, last + 1, {
        "stops": _latest(log["stops"]), "routes": _latest(log["routes"]), "users": log["users"].distinct(),
        "destinations": log["destinations"].distinct(),
        "touched": log["touched"].select("route_id").distinct().withColumn("run", run),
        "fact": _current_fact(log).withColumn("run", run)}, whole=True)
    return current_routes_fact(spark, state)
