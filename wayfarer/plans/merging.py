"""Merging destinations that were collected twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.text import name_key
from wayfarer.operators.graph import connected_components
from wayfarer.session import stored_copy
from wayfarer.sources.warehouse import publish_tables, table_location

# Tables that refer to destinations, as they are rewritten.
REFERRING = ("route_details", "destination_media", "destination_facilities", "destination_addresses")


def merged_destination_ids(destinations: DataFrame, destination_addresses: DataFrame) -> DataFrame:
    """``(merged_id, destination_id)``: each double and the destination that stays.

    Two destinations are one place if their names are equal but for case,
    accents and spacing and both have an address in the same province, and so
    is whatever else is one place with either.  The smallest id stays.
    """
    named = stored_copy(destinations.select("id", name_key("name").alias("name_key")), "name-keys")
    placed = (destination_addresses.where("province_id is not null")
              .select(F.col("destination_id").alias("id"), "province_id").distinct()
              .join(named.where("name_key is not null"), "id"))
    # Linking every member of a group with its smallest one is enough.
    first = placed.groupBy("name_key", "province_id").agg(F.min("id").alias("dst"), F.count(F.lit(1)).alias("n"))
    links = stored_copy(placed.join(first.where("n > 1"), ["name_key", "province_id"])
                        .select(F.col("id").alias("src"), "dst").where("src != dst"), "double-places")
    groups = connected_components(links.select(F.col("src").alias("node")), links)
    return groups.where("node != component").select(F.col("node").alias("merged_id"),
                                                    F.col("component").alias("destination_id"))


def _redirected(rows: DataFrame, merged: DataFrame, column: str) -> DataFrame:
    """``rows`` with every merged id in ``column`` replaced by the one that stays."""
    to = merged.select(F.col("merged_id").alias(column), F.col("destination_id").alias("__stays"))
    return rows.join(to, column, "left").withColumn(column, F.coalesce("__stays", column)).select(rows.columns)


def merge_duplicate_destinations(spark: SparkSession, target: str, destinations: DataFrame, route_details: DataFrame,
                                 destination_media: DataFrame, destination_facilities: DataFrame,
                                 destination_addresses: DataFrame) -> DataFrame:
    """Merge doubles, write the tables below ``target`` and sum up what stays.

    Writes ``merged_destinations`` (which id went into which), the destinations
    that stay, unchanged, and each table that refers to them with its
    ``destination_id`` replaced; all other columns and rows are as before.
    Merging the written tables again changes nothing.

    Returns ``(destination_id, merged_ids, stops, media, facilities)`` for each
    destination that stays, with the distinct stops and facilities and the media
    that now point at it.
    """
    merged = stored_copy(merged_destination_ids(destinations, destination_addresses), "merged-ids")
    referring = dict(zip(REFERRING, (route_details, destination_media, destination_facilities, destination_addresses)))
    gone = merged.select(F.col("merged_id").alias("id"))
    publish_tables(spark, {
        "merged_destinations": merged, "destinations": destinations.join(gone, "id", "left_anti").select(destinations.columns),
        **{name: _redirected(rows, merged, "destination_id") for name, rows in referring.items()}}, target)

    def written(name: str) -> DataFrame:
        return spark.read.parquet(table_location(target, name))

    counts = [written("merged_destinations").groupBy("destination_id").agg(F.sort_array(F.collect_list("merged_id")).alias("merged_ids"))]
    for name, count in (("route_details", F.count_distinct("id").alias("stops")),
                        ("destination_media", F.count(F.lit(1)).alias("media")),
                        ("destination_facilities", F.count_distinct("facility_id").alias("facilities"))):
        counts.append(written(name).groupBy("destination_id").agg(count))
    result = written("destinations").select(F.col("id").alias("destination_id"))
    for count in counts:
        result = result.join(count, "destination_id", "left")
    return result.withColumn("merged_ids", F.coalesce("merged_ids", F.array().cast("array<bigint>"))).na.fill(
        0, ["stops", "media", "facilities"]).select("destination_id", "merged_ids", "stops", "media", "facilities")
