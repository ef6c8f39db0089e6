"""Importing collected destinations, which name their category and place in words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.text import edge_key
from wayfarer.session import stored_copy
from wayfarer.sources.warehouse import publish_tables


def _ids_by_name(lookup: DataFrame, name: str, *within: str) -> DataFrame:
    """The smallest id of each name, compared without case and edge white space."""
    return lookup.groupBy(*within, edge_key("name").alias(f"{name}_key")).agg(F.min("id").alias(f"{name}_id"))


def match_collected(collected: DataFrame, categories: DataFrame, provinces: DataFrame, cities: DataFrame,
                    facilities: DataFrame) -> DataFrame:
    """``collected`` with ids in place of names, and why a record cannot be imported.

    Adds ``category_id``, ``province_id``, ``city_id`` and ``facility_ids``, and
    ``reason``: the first of ``no_category``, ``no_province`` and ``no_city``
    that applies, else null.  Cities are sought in the matched province only;
    facilities that nobody knows are left out.
    """
    keyed = collected.select("*", *[edge_key(name).alias(f"{name}_key") for name in ("category", "province", "city")])
    facility_ids = (collected.select("record_id", F.explode("facilities").alias("facility"))
                    .select("record_id", edge_key("facility").alias("facility_key"))
                    .join(_ids_by_name(facilities, "facility"), "facility_key")
                    .groupBy("record_id").agg(F.sort_array(F.collect_set("facility_id")).alias("facility_ids")))
    found = (keyed.join(_ids_by_name(categories, "category"), "category_key", "left")
             .join(_ids_by_name(provinces, "province"), "province_key", "left")
             .join(_ids_by_name(cities, "city", "province_id"), ["province_id", "city_key"], "left")
             .join(facility_ids, "record_id", "left"))
    reason = (F.when(F.col("category_id").isNull(), "no_category").when(F.col("province_id").isNull(), "no_province")
              .when(F.col("city_id").isNull(), "no_city"))
    return found.select(*collected.columns, "category_id", "province_id", "city_id",
                        F.coalesce("facility_ids", F.array().cast("array<bigint>")).alias("facility_ids"),
                        reason.alias("reason"))


def import_collected(spark: SparkSession, target: str, collected: DataFrame, categories: DataFrame,
                     provinces: DataFrame, cities: DataFrame, facilities: DataFrame) -> DataFrame:
    """Write the records that match as the app's tables and set the others aside.

    ``collected`` has a unique ``record_id``, ``name``, ``category``,
    ``province``, ``city`` and an array ``facilities``, all names.  Below
    ``target`` this writes ``destinations``, ``destination_addresses`` and
    ``destination_facilities``, and ``quarantine`` with the whole record and its
    reason.  Returns ``(record_id, category_id, province_id, city_id,
    facility_ids, reason)`` for every record.
    """
    matched = stored_copy(match_collected(collected, categories, provinces, cities, facilities), "matched-records")
    taken = matched.where("reason is null")
    destination = F.col("record_id").alias("destination_id")
    publish_tables(spark, {
        "destinations": taken.select(F.col("record_id").alias("id"), "category_id", "name"),
        "destination_addresses": taken.select(destination, "province_id", "city_id"),
        "destination_facilities": taken.select(destination, F.explode("facility_ids").alias("facility_id")),
        "quarantine": matched.where("reason is not null").select(*collected.columns, "reason")}, target)
    return matched.select("record_id", "category_id", "province_id", "city_id", "facility_ids", "reason")
