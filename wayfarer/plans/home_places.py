"""Where users live, and how they travel between provinces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.text import spaced_key

# Words that city names begin with and that users often leave out.
CITY_WORDS = ("kota", "kabupaten")


def resolve_user_home_cities(users: DataFrame, cities: DataFrame, provinces: DataFrame) -> DataFrame:
    """Match the city and province that each user typed to the app's records.

    ``(user_id, province_id, city_id, status)``.  A city matches by its name,
    with or without its leading word; a province that exactly one record has
    narrows the search to its cities.  ``status`` tells a missing, an unknown
    and an ambiguous city from a matched one.  Case and spacing don't matter.
    """
    known = (provinces.groupBy(spaced_key("name").alias("typed_province"))
             .agg(F.min("id").alias("typed_province_id"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n"))
    name = spaced_key("name")
    bare = F.regexp_replace(name, f"^({'|'.join(CITY_WORDS)}) ", "")
    named = cities.select("id", "province_id", F.explode(F.array_distinct(F.array(name, bare))).alias("typed_city"))
    # Each name is looked up within a province, or under null in all of them.
    places = named.select("id", "province_id", "typed_city", F.explode(F.array(
        F.col("province_id"), F.lit(None).cast("bigint"))).alias("within"))
    found = places.groupBy("typed_city", "within").agg(
        F.count_distinct("id").alias("matches"), F.min("id").alias("city"), F.min("province_id").alias("city_province"))
    typed = (users.select(F.col("id").alias("user_id"), spaced_key("city").alias("typed_city"),
                          spaced_key("province").alias("typed_province"))
             .join(known, "typed_province", "left"))
    matched = typed.join(found, (typed["typed_city"] == found["typed_city"])
                         & typed["typed_province_id"].eqNullSafe(found["within"]), "left").drop(found["typed_city"])
    missing = F.coalesce(F.col("typed_city") == "", F.lit(True))
    status = (F.when(missing, "missing").when(F.col("matches").isNull(), "unknown")
              .when(F.col("matches") > 1, "ambiguous").otherwise("matched"))
    one = F.col("status") == "matched"
    return matched.withColumn("status", status).select(
        "user_id", F.coalesce("typed_province_id", F.when(one, F.col("city_province"))).alias("province_id"),
        F.when(one, F.col("city")).alias("city_id"), "status")


def travel_flows_between_provinces(route_details: DataFrame, routes: DataFrame, users: DataFrame, cities: DataFrame,
                                   provinces: DataFrame, destination_addresses: DataFrame) -> DataFrame:
    """Planned stops and travellers from each home province to each destination's.

    ``(home_province_id, destination_province_id, stops, travellers)``; an
    unknown end is null and a group of its own, so stops add up to all those on
    known routes.  A replayed stop counts once.  Stops are counted for each user
    first, so that a busy pair of provinces needs no list of its travellers.
    """
    where = (destination_addresses.join(provinces.select(F.col("id").alias("province_id")), "province_id", "left_semi")
             .groupBy("destination_id").agg(F.min_by("province_id", "id").alias("destination_province_id")))
    home = resolve_user_home_cities(users, cities, provinces).select(
        "user_id", F.col("province_id").alias("home_province_id"))
    on_routes = route_details.groupBy("route_id", "destination_id").agg(F.count_distinct("id").alias("stops"))
    per_user = (on_routes.join(where, "destination_id", "left")
                .join(routes.select(F.col("id").alias("route_id"), "user_id"), "route_id")
                .groupBy("user_id", "destination_province_id").agg(F.sum("stops").alias("stops")))
    return (per_user.join(home, "user_id", "left").groupBy("home_province_id", "destination_province_id")
            .agg(F.sum("stops").alias("stops"), F.count("user_id").alias("travellers")))
