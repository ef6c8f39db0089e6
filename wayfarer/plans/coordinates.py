"""Points of destinations, repaired from what else is stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_on_map(longitude, latitude) -> Column:
    """Whether a point lies within the ranges of both coordinates and is not the
    0, 0 that unset fields hold; never null.  NaN is beyond any range."""
    longitude, latitude = (F.col(c) if isinstance(c, str) else c for c in (longitude, latitude))
    return F.coalesce(longitude.between(-180, 180) & latitude.between(-90, 90)
                      & ((longitude != 0) | (latitude != 0)), F.lit(False))


def repair_destination_coordinates(destinations: DataFrame, route_details: DataFrame) -> DataFrame:
    """The best known point of every destination and where it comes from.

    ``source`` is ``own`` (stored and valid), ``swapped`` (valid once longitude
    and latitude are exchanged), ``stops`` (the valid point that most distinct
    stops of the destination have, the smaller longitude and then latitude on a
    tie) or ``none``.
    """
    stored = destinations.select(
        F.col("id").alias("destination_id"), "longitude", "latitude",
        F.when(is_on_map("longitude", "latitude"), "own")
         .when(is_on_map("latitude", "longitude"), "swapped").alias("source"))
    # Only stops of destinations without a usable point of their own are counted.
    lost = stored.where(F.col("source").isNull()).select("destination_id")
    point = (route_details.where(is_on_map("longitude", "latitude"))
             .join(lost, "destination_id", "left_semi")
             .groupBy("destination_id", "longitude", "latitude").agg(F.count_distinct("id").alias("stops"))
             .groupBy("destination_id")
             .agg(F.min(F.struct(-F.col("stops"), "longitude", "latitude")).alias("__stop")))
    swapped, lacking, stop = F.col("source") == "swapped", F.col("source").isNull(), F.col("__stop")
    return stored.join(point, "destination_id", "left").select(
        "destination_id",
        F.when(swapped, F.col("latitude")).when(lacking, stop["longitude"])
         .otherwise(F.col("longitude")).alias("longitude"),
        F.when(swapped, F.col("longitude")).when(lacking, stop["latitude"])
         .otherwise(F.col("latitude")).alias("latitude"),
        F.coalesce("source", F.when(stop.isNotNull(), "stops"), F.lit("none")).alias("source"))


_ON_MAP = """coalesce({x} BETWEEN -180 AND 180 AND {y} BETWEEN -90 AND 90 AND NOT ({x} = 0 AND {y} = 0), false)"""

REPAIR_DESTINATION_COORDINATES_SQL = f"""
WITH n AS (
  SELECT destination_id, longitude, latitude, count(DISTINCT id) AS stops FROM route_details
  WHERE {_ON_MAP.format(x="longitude", y="latitude")} GROUP BY ALL
), p AS (
  SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY destination_id ORDER BY stops DESC, longitude, latitude) = 1
), d AS (
  SELECT id, d.longitude AS x, d.latitude AS y, p.longitude AS px, p.latitude AS py,
         CASE WHEN {_ON_MAP.format(x="d.longitude", y="d.latitude")} THEN 'own'
              WHEN {_ON_MAP.format(x="d.latitude", y="d.longitude")} THEN 'swapped'
              WHEN p.stops > 0 THEN 'stops' ELSE 'none' END AS source
  FROM destinations d LEFT JOIN p ON p.destination_id = d.id
)
SELECT id AS destination_id,
       CASE source WHEN 'own' THEN x WHEN 'swapped' THEN y WHEN 'stops' THEN px END AS longitude,
       CASE source WHEN 'own' THEN y WHEN 'swapped' THEN x WHEN 'stops' THEN py END AS latitude, source
FROM d
"""
