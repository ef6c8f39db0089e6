"""Destination analyses: popularity, revenue, location, facilities, media."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.dates import month_index
from wayfarer.functions.geo import is_valid_point
from wayfarer.operators.neighbors import nearest_neighbors
from wayfarer.operators.ranking import top_k_with_ties
from wayfarer.plans.destination_star import revenue


def distinct_stops(route_details: DataFrame, *cols: str) -> DataFrame:
    """Stored stops with replays removed, projected to ``id`` and ``cols``.

    Rows sharing an id are copies, so distinct over any projection that
    holds ``id`` keeps exactly one row per stop.
    """
    return route_details.select("id", *[c for c in cols if c != "id"]).distinct()


def stops_per_destination(route_details: DataFrame, destinations: DataFrame) -> DataFrame:
    """``(destination_id, stops)``: distinct stop ids per known destination.

    Counting distinct (destination, stop) pairs first aggregates on a key
    that includes the stop id, so the hot destination is spread over many
    tasks until its partial counts are combined.
    """
    known = destinations.select(F.col("id").alias("destination_id"))
    return (distinct_stops(route_details, "destination_id")
            .join(known, "destination_id", "left_semi")
            .groupBy("destination_id").agg(F.count(F.lit(1)).alias("stops")))


def top_destinations_by_stops(route_details: DataFrame, destinations: DataFrame,
                              k: int = 20) -> DataFrame:
    """The ``k`` destinations with most stops, ties kept; rank 1 is the most."""
    stops = stops_per_destination(route_details, destinations)
    top = top_k_with_ties(stops, [], "stops", k, tie_salt="destination_id")
    names = destinations.select(F.col("id").alias("destination_id"), "name")
    return (top.join(names, "destination_id")
               .select("destination_id", "name", "stops", F.col("rank").cast("int").alias("rank")))


def destination_provinces(destination_addresses: DataFrame, provinces: DataFrame) -> DataFrame:
    """Distinct ``(province_id, destination_id)`` of addresses in a known province."""
    prov = provinces.select(F.col("id").alias("province_id"))
    return (destination_addresses.select("province_id", "destination_id")
            .join(prov, "province_id", "left_semi").distinct())


def rank_destinations_in_province(route_details: DataFrame, destinations: DataFrame,
                                  destination_addresses: DataFrame, provinces: DataFrame,
                                  k: int = 5) -> DataFrame:
    """Per province, the ``k`` destinations with most stops, ties kept."""
    stops = stops_per_destination(route_details, destinations)
    members = destination_provinces(destination_addresses, provinces)
    scored = members.join(stops, "destination_id")
    top = top_k_with_ties(scored, ["province_id"], "stops", k, tie_salt="destination_id")
    return top.select("province_id", "destination_id", "stops", F.col("rank").cast("int").alias("rank"))


def destination_profile(destinations: DataFrame, categories: DataFrame,
                        destination_addresses: DataFrame, provinces: DataFrame,
                        destination_facilities: DataFrame, facilities: DataFrame,
                        destination_media: DataFrame) -> DataFrame:
    """One denormalised row per destination for its detail page.

    Every part is aggregated to one row per destination before it is joined,
    so the joins never fan out and share the destination-id partitioning.
    """
    d = destinations.select(F.col("id").alias("destination_id"), "name", "category_id",
                            revenue().alias("revenue"))
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    prov_names = provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province"))
    first_addr = (destination_addresses
                  .join(prov_names.select("province_id"), "province_id", "left_semi")
                  .groupBy("destination_id")
                  .agg(F.min_by("province_id", "id").alias("province_id"))
                  .join(prov_names, "province_id")
                  .select("destination_id", "province"))
    fac_names = facilities.select(F.col("id").alias("facility_id"), F.col("name").alias("facility"))
    facs = (destination_facilities.select("destination_id", "facility_id")
            .join(fac_names, "facility_id")
            .groupBy("destination_id")
            .agg(F.array_sort(F.collect_set("facility")).alias("facilities")))
    media = (destination_media.groupBy("destination_id")
             .agg(F.count_if(F.col("type") == "image").alias("images"),
                  F.count_if(F.col("type") == "video").alias("videos")))
    out = (d.join(cats, "category_id", "left")
             .join(first_addr, "destination_id", "left")
             .join(facs, "destination_id", "left")
             .join(media, "destination_id", "left"))
    return out.select(
        "destination_id", "name", "category", "province",
        F.coalesce(F.col("facilities"), F.array().cast("array<string>")).alias("facilities"),
        F.coalesce(F.col("images"), F.lit(0)).cast("bigint").alias("images"),
        F.coalesce(F.col("videos"), F.lit(0)).cast("bigint").alias("videos"),
        "revenue")


def monthly_stops_by_category(route_details: DataFrame, destinations: DataFrame,
                              categories: DataFrame) -> DataFrame:
    """Distinct stops of known destinations per month of the stop and category."""
    stops = distinct_stops(route_details, "destination_id", "created_at")
    d = destinations.select(F.col("id").alias("destination_id"), "category_id")
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    counts = (stops.join(d, "destination_id")
              .groupBy(F.year("created_at").alias("tahun"), F.month("created_at").alias("month_no"),
                       "category_id")
              .agg(F.count(F.lit(1)).alias("stops")))
    return (counts.join(cats, "category_id", "left")
            .select("tahun", "month_no", "category_id", "category", "stops"))


def destination_monthly_trend(route_details: DataFrame, destinations: DataFrame) -> DataFrame:
    """Stops per destination and month, with the previous calendar month's
    stops (0 when none) and the change.

    The previous month is found by joining each (destination, month) to
    (destination, month - 1), not by a window, so no destination's history
    has to sit in one task.
    """
    known = destinations.select(F.col("id").alias("destination_id"))
    stops = (distinct_stops(route_details, "destination_id", "created_at")
             .join(known, "destination_id", "left_semi")
             .groupBy("destination_id", month_index("created_at").alias("__m"))
             .agg(F.count(F.lit(1)).alias("stops")))
    prev = stops.select("destination_id", (F.col("__m") + 1).alias("__m"),
                        F.col("stops").alias("prev_stops"))
    out = stops.join(prev, ["destination_id", "__m"], "left")
    prev_stops = F.coalesce(F.col("prev_stops"), F.lit(0)).cast("bigint")
    return out.select("destination_id", F.floor(F.col("__m") / 12).cast("int").alias("tahun"),
                      (F.col("__m") % 12 + 1).cast("int").alias("month_no"), "stops",
                      prev_stops.alias("prev_stops"), (F.col("stops") - prev_stops).alias("change"))


def revenue_per_destination(destinations: DataFrame) -> DataFrame:
    """Entry price times visit count, once per destination."""
    return destinations.select(F.col("id").alias("destination_id"), revenue().alias("revenue"))


def revenue_by_category(destinations: DataFrame, categories: DataFrame) -> DataFrame:
    """Destinations and summed revenue per category id, null and unknown included."""
    groups = (destinations.groupBy("category_id")
              .agg(F.count(F.lit(1)).alias("destinations"), F.sum(revenue()).alias("revenue")))
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return (groups.join(cats, "category_id", "left")
            .select("category_id", "category", "destinations", "revenue"))


def destinations_by_province(destinations: DataFrame, destination_addresses: DataFrame,
                             provinces: DataFrame) -> DataFrame:
    """Distinct known destinations with an address in each province."""
    known = destinations.select(F.col("id").alias("destination_id"))
    members = (destination_provinces(destination_addresses, provinces)
               .join(known, "destination_id", "left_semi"))
    counts = members.groupBy("province_id").agg(F.count(F.lit(1)).alias("destinations"))
    names = provinces.select(F.col("id").alias("province_id"), F.col("name").alias("province"))
    return counts.join(names, "province_id").select("province_id", "province", "destinations")


def facility_coverage(facilities: DataFrame, destination_facilities: DataFrame,
                      destinations: DataFrame) -> DataFrame:
    """Per facility: distinct known destinations linked to it and their share
    of all destinations (a scalar subquery supplies the total)."""
    known = destinations.select(F.col("id").alias("destination_id"))
    linked = (destination_facilities.select("facility_id", "destination_id")
              .join(known, "destination_id", "left_semi").distinct()
              .groupBy("facility_id").agg(F.count(F.lit(1)).alias("destinations")))
    total = destinations.agg(F.count(F.lit(1)))
    out = (facilities.select(F.col("id").alias("facility_id"), "name")
           .join(linked, "facility_id", "left")
           .withColumn("destinations", F.coalesce(F.col("destinations"), F.lit(0)).cast("bigint")))
    return out.select("facility_id", "name", "destinations",
                      F.coalesce(F.try_divide(F.col("destinations"), total.scalar()), F.lit(0.0)).alias("share"))


def media_counts_per_destination(destinations: DataFrame, destination_media: DataFrame) -> DataFrame:
    """Image, video and other media items of each destination (exact type match)."""
    counts = (destination_media.groupBy("destination_id")
              .agg(F.count_if(F.col("type") == "image").alias("images"),
                   F.count_if(F.col("type") == "video").alias("videos"),
                   F.count(F.lit(1)).alias("__all")))
    out = destinations.select(F.col("id").alias("destination_id")).join(counts, "destination_id", "left")
    images = F.coalesce(F.col("images"), F.lit(0)).cast("bigint")
    videos = F.coalesce(F.col("videos"), F.lit(0)).cast("bigint")
    return out.select("destination_id", images.alias("images"), videos.alias("videos"),
                      (F.coalesce(F.col("__all"), F.lit(0)) - images - videos).cast("bigint")
                      .alias("other_media"))


def destinations_absent_from_fact(destinations: DataFrame, categories: DataFrame,
                                  destination_media: DataFrame) -> DataFrame:
    """Destinations the destination fact leaves out, with the first reason."""
    cats = categories.select(F.col("id").alias("__c"), F.lit(True).alias("__has_cat")).distinct()
    media = destination_media.select(F.col("destination_id").alias("__d"),
                                     F.lit(True).alias("__has_media")).distinct()
    d = destinations.select(F.col("id").alias("destination_id"), "category_id")
    flagged = (d.join(cats, d["category_id"] == cats["__c"], "left")
                .join(media, d["destination_id"] == media["__d"], "left"))
    reason = (F.when(F.col("__has_cat").isNull(), F.lit("no_category"))
               .when(F.col("__has_media").isNull(), F.lit("no_media")))
    return (flagged.select("destination_id", reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


_MONTHS_SQL = "['Jan','Feb','Mar','Apr','Mei','Jun','Jul','Agu','Sep','Okt','Nov','Des']"

_STOPS_SQL = """
  SELECT destination_id, count(DISTINCT id) AS stops FROM route_details
  WHERE destination_id IN (SELECT id FROM destinations) GROUP BY destination_id
"""

TOP_DESTINATIONS_BY_STOPS_SQL = f"""
WITH s AS ({_STOPS_SQL}),
r AS (SELECT destination_id, stops, rank() OVER (ORDER BY stops DESC) AS rnk FROM s)
SELECT r.destination_id, d.name, CAST(r.stops AS BIGINT) AS stops, CAST(r.rnk AS INTEGER) AS rank
FROM r JOIN destinations d ON d.id = r.destination_id
WHERE r.rnk <= 20 AND r.stops > 0
"""

RANK_DESTINATIONS_IN_PROVINCE_SQL = f"""
WITH s AS ({_STOPS_SQL}),
m AS (SELECT DISTINCT province_id, destination_id FROM destination_addresses
      WHERE province_id IN (SELECT id FROM provinces)),
r AS (SELECT m.province_id, m.destination_id, s.stops,
             rank() OVER (PARTITION BY m.province_id ORDER BY s.stops DESC) AS rnk
      FROM m JOIN s ON s.destination_id = m.destination_id)
SELECT province_id, destination_id, CAST(stops AS BIGINT) AS stops, CAST(rnk AS INTEGER) AS rank
FROM r WHERE rnk <= 5 AND stops > 0
"""

DESTINATION_PROFILE_SQL = """
WITH fa AS (
  SELECT a.destination_id, arg_min(a.province_id, a.id) AS province_id
  FROM destination_addresses a WHERE a.province_id IN (SELECT id FROM provinces)
  GROUP BY a.destination_id
), fc AS (
  SELECT destination_id, list_sort(list(DISTINCT f.name)) AS facilities
  FROM destination_facilities l JOIN facilities f ON l.facility_id = f.id
  GROUP BY destination_id
), md AS (
  SELECT destination_id, count(*) FILTER (WHERE type = 'image') AS images,
         count(*) FILTER (WHERE type = 'video') AS videos
  FROM destination_media GROUP BY destination_id
)
SELECT d.id AS destination_id, d.name, c.name AS category, p.name AS province,
       coalesce(fc.facilities, []::VARCHAR[]) AS facilities,
       CAST(coalesce(md.images, 0) AS BIGINT) AS images, CAST(coalesce(md.videos, 0) AS BIGINT) AS videos,
       CAST(d.entry_price AS BIGINT) * CAST(d.visit_count AS BIGINT) AS revenue
FROM destinations d
LEFT JOIN categories c ON c.id = d.category_id
LEFT JOIN fa ON fa.destination_id = d.id
LEFT JOIN provinces p ON p.id = fa.province_id
LEFT JOIN fc ON fc.destination_id = d.id
LEFT JOIN md ON md.destination_id = d.id
"""

MONTHLY_STOPS_BY_CATEGORY_SQL = """
WITH s AS (SELECT DISTINCT id, destination_id, created_at FROM route_details)
SELECT CAST(year(s.created_at) AS INTEGER) AS tahun, CAST(month(s.created_at) AS INTEGER) AS month_no,
       d.category_id, c.name AS category, CAST(count(*) AS BIGINT) AS stops
FROM s JOIN destinations d ON d.id = s.destination_id
LEFT JOIN categories c ON c.id = d.category_id
GROUP BY 1, 2, 3, 4
"""

DESTINATION_MONTHLY_TREND_SQL = """
WITH s AS (
  SELECT destination_id, year(created_at) * 12 + month(created_at) - 1 AS m, count(DISTINCT id) AS stops
  FROM route_details WHERE destination_id IN (SELECT id FROM destinations)
  GROUP BY 1, 2
)
SELECT a.destination_id, CAST(a.m // 12 AS INTEGER) AS tahun, CAST(a.m % 12 + 1 AS INTEGER) AS month_no,
       CAST(a.stops AS BIGINT) AS stops, CAST(coalesce(b.stops, 0) AS BIGINT) AS prev_stops,
       CAST(a.stops - coalesce(b.stops, 0) AS BIGINT) AS change
FROM s a LEFT JOIN s b ON a.destination_id = b.destination_id AND b.m = a.m - 1
"""

REVENUE_PER_DESTINATION_SQL = """
SELECT id AS destination_id, CAST(entry_price AS BIGINT) * CAST(visit_count AS BIGINT) AS revenue
FROM destinations
"""

REVENUE_BY_CATEGORY_SQL = """
SELECT d.category_id, c.name AS category, CAST(count(*) AS BIGINT) AS destinations,
       CAST(sum(CAST(d.entry_price AS BIGINT) * CAST(d.visit_count AS BIGINT)) AS BIGINT) AS revenue
FROM destinations d LEFT JOIN categories c ON c.id = d.category_id
GROUP BY d.category_id, c.name
"""

DESTINATIONS_BY_PROVINCE_SQL = """
SELECT p.id AS province_id, p.name AS province, CAST(count(DISTINCT a.destination_id) AS BIGINT) AS destinations
FROM destination_addresses a JOIN provinces p ON p.id = a.province_id
WHERE a.destination_id IN (SELECT id FROM destinations)
GROUP BY p.id, p.name
"""

FACILITY_COVERAGE_SQL = """
WITH l AS (
  SELECT facility_id, count(DISTINCT destination_id) AS n FROM destination_facilities
  WHERE destination_id IN (SELECT id FROM destinations) GROUP BY facility_id
)
SELECT f.id AS facility_id, f.name, CAST(coalesce(l.n, 0) AS BIGINT) AS destinations,
       CAST(coalesce(l.n, 0) AS DOUBLE) / (SELECT count(*) FROM destinations) AS share
FROM facilities f LEFT JOIN l ON l.facility_id = f.id
"""

MEDIA_COUNTS_PER_DESTINATION_SQL = """
WITH m AS (
  SELECT destination_id, count(*) FILTER (WHERE type = 'image') AS images,
         count(*) FILTER (WHERE type = 'video') AS videos, count(*) AS n
  FROM destination_media GROUP BY destination_id
)
SELECT d.id AS destination_id, CAST(coalesce(images, 0) AS BIGINT) AS images,
       CAST(coalesce(videos, 0) AS BIGINT) AS videos,
       CAST(coalesce(n, 0) - coalesce(images, 0) - coalesce(videos, 0) AS BIGINT) AS other_media
FROM destinations d LEFT JOIN m ON m.destination_id = d.id
"""

DESTINATIONS_ABSENT_FROM_FACT_SQL = """
SELECT d.id AS destination_id,
       CASE WHEN d.category_id IS NULL OR d.category_id NOT IN (SELECT id FROM categories) THEN 'no_category'
            ELSE 'no_media' END AS reason
FROM destinations d
WHERE d.category_id IS NULL OR d.category_id NOT IN (SELECT id FROM categories)
   OR d.id NOT IN (SELECT destination_id FROM destination_media)
"""


def nearest_destinations(destinations: DataFrame, k: int = 5) -> DataFrame:
    """For every placed destination, its ``k`` nearest other placed destinations.

    Placed means both coordinates present, not NaN, and not both 0.
    """
    placed = (destinations.where(is_valid_point("latitude", "longitude") &
                                 ~((F.col("latitude") == 0) & (F.col("longitude") == 0)))
              .select("id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    return nearest_neighbors(placed, k).select(F.col("id").alias("destination_id"), "rank",
                                               "neighbor_id", "distance_km")


NEAREST_DESTINATIONS_SQL = """
WITH p AS (
  SELECT id, latitude AS lat, longitude AS lon FROM destinations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND NOT (latitude = 0 AND longitude = 0)
), d AS (
  SELECT a.id, b.id AS neighbor_id,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM p a JOIN p b ON a.id <> b.id
), r AS (
  SELECT id, neighbor_id, distance_km, row_number() OVER (PARTITION BY id ORDER BY distance_km, neighbor_id) AS rk
  FROM d
)
SELECT id AS destination_id, CAST(rk AS INTEGER) AS rank, neighbor_id, distance_km FROM r WHERE rk <= 5
"""


# Entry-price bands in currency units: (label, lowest price in the band).
PRICE_BANDS = (("free", 0), ("under_10k", 1), ("10k_to_50k", 10_000), ("50k_and_more", 50_000))


def destination_price_bands(destinations: DataFrame, categories: DataFrame) -> DataFrame:
    """Destinations per category and entry-price band, free entry and unknown
    prices included; a null or unknown category is its own group."""
    price = F.col("entry_price")
    band = F.lit("unknown")
    for label, low in PRICE_BANDS:
        band = F.when(price >= low, F.lit(label)).otherwise(band)
    counts = (destinations.groupBy("category_id", band.alias("price_band"))
              .agg(F.count(F.lit(1)).alias("destinations")))
    cats = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return (counts.join(cats, "category_id", "left")
            .select("category_id", "category", "price_band", "destinations"))


DESTINATION_PRICE_BANDS_SQL = """
SELECT d.category_id, c.name AS category,
       CASE WHEN d.entry_price >= 50000 THEN '50k_and_more' WHEN d.entry_price >= 10000 THEN '10k_to_50k'
            WHEN d.entry_price >= 1 THEN 'under_10k' WHEN d.entry_price >= 0 THEN 'free' ELSE 'unknown' END
         AS price_band,
       CAST(count(*) AS BIGINT) AS destinations
FROM destinations d LEFT JOIN categories c ON c.id = d.category_id
GROUP BY 1, 2, 3
"""
