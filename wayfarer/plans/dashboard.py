"""Dashboard tiles and charts over the two star schemas.

Measures in the facts repeat across their fan-out (a destination's revenue
sits on every media x facility x address row), so every metric here counts
distinct keys or reads a dimension; none sums a fact measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import month_label
from wayfarer.plans.route_star import matched_stops, nan_to_null


def row_count(df: DataFrame, name: str) -> DataFrame:
    """One row with the number of rows of ``df`` as ``name``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def total_users(users: DataFrame) -> DataFrame:
    """Tile: every users row, soft-deleted and undated ones included."""
    return row_count(users, "total_users")


def total_routes(routes: DataFrame) -> DataFrame:
    """Tile: every routes row."""
    return row_count(routes, "total_routes")


def total_destinations(destinations: DataFrame) -> DataFrame:
    """Tile: every destinations row."""
    return row_count(destinations, "total_destinations")


def total_admins(admins: DataFrame) -> DataFrame:
    """Tile: every admins row."""
    return row_count(admins, "total_admins")


def fact_destinations(destinations: DataFrame, categories: DataFrame,
                      destination_media: DataFrame) -> DataFrame:
    """``(destinations_id, categories_id)`` of the destinations the destination
    fact holds: a known category and at least one media item.

    The fact's outer joins to facilities and addresses never remove a
    destination, so two semi joins give the same set without the fan-out.
    """
    cats = categories.select(F.col("id").alias("__c"))
    media = destination_media.select(F.col("destination_id").alias("__d"))
    d = destinations.select(F.col("id").alias("destinations_id"),
                            F.col("category_id").alias("categories_id"))
    return (d.join(cats, d["categories_id"] == cats["__c"], "left_semi")
             .join(media, d["destinations_id"] == media["__d"], "left_semi"))


def destinations_by_category(destinations: DataFrame, categories: DataFrame,
                             destination_media: DataFrame) -> DataFrame:
    """Chart: distinct fact destinations per category, with the category name."""
    counts = (fact_destinations(destinations, categories, destination_media)
              .groupBy(F.col("categories_id").alias("category_id"))
              .agg(F.count_distinct("destinations_id").alias("total_destinations")))
    names = categories.select(F.col("id").alias("category_id"), F.col("name").alias("category"))
    return counts.join(names, "category_id").select("category_id", "category",
                                                    "total_destinations")


def total_video_content(destinations: DataFrame, categories: DataFrame,
                        destination_media: DataFrame) -> DataFrame:
    """Tile: distinct media items of type exactly 'video' that the fact holds,
    i.e. belonging to a destination with a known category."""
    d = fact_destinations(destinations, categories, destination_media).select(
        F.col("destinations_id").alias("__d"))
    videos = destination_media.where(F.col("type") == "video")
    return (videos.join(d, videos["destination_id"] == d["__d"], "left_semi")
                  .agg(F.count_distinct("id").alias("total_video_content")))


def user_routes(routes: DataFrame, route_details: DataFrame, users: DataFrame,
                destinations: DataFrame) -> DataFrame:
    """Table: each route with a matched stop, its owner's name, its name, price
    and matched stop count (replayed stops counted as stored)."""
    per_route = (matched_stops(routes, route_details, users, destinations)
                 .groupBy("route_id").agg(F.count(F.lit(1)).alias("total_destination")))
    r = routes.select(F.col("id").alias("route_id"), "user_id", F.col("name").alias("route_name"),
                      nan_to_null("price").alias("price"))
    u = users.select(F.col("id").alias("user_id"), "username")
    return (per_route.join(r, "route_id").join(u, "user_id")
            .select("user_id", "username", "route_id", "route_name", "price", "total_destination"))


def monthly_new_users(users: DataFrame) -> DataFrame:
    """Chart: sign-ups per calendar month present; undated users left out."""
    c = F.col("created_at")
    return (users.where(c.isNotNull())
            .groupBy(F.year(c).alias("tahun"), F.month(c).alias("month_no"))
            .agg(F.count(F.lit(1)).alias("new_users"))
            .select("tahun", "month_no", month_label(F.make_date("tahun", "month_no", F.lit(1)))
                    .alias("bulan"), "new_users"))


def monthly_total_users(users: DataFrame) -> DataFrame:
    """Chart: sign-ups per month and the running total up to each month.

    The running sum runs over the monthly rows only (one per calendar month
    present), so a single ordered partition is small whatever the user count.
    """
    months = monthly_new_users(users)
    w = Window.orderBy("tahun", "month_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.withColumn("total_users", F.sum("new_users").over(w))


_MONTHS_SQL = "['Jan','Feb','Mar','Apr','Mei','Jun','Jul','Agu','Sep','Okt','Nov','Des']"

TOTAL_USERS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_users FROM users"
TOTAL_ROUTES_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_routes FROM routes"
TOTAL_DESTINATIONS_SQL = "SELECT CAST(count(*) AS BIGINT) AS total_destinations FROM destinations"

_FACT_SQL = """
  SELECT DISTINCT d.id AS destinations_id, d.category_id AS categories_id, m.id AS medias_id,
         f.facility_id AS facilities_id, a.id AS address_id,
         CASE WHEN m.type = 'video' THEN 1 ELSE 0 END AS total_content_video
  FROM destinations d
  JOIN categories c ON d.category_id = c.id
  JOIN destination_media m ON m.destination_id = d.id
  LEFT JOIN destination_facilities f ON f.destination_id = d.id
  LEFT JOIN destination_addresses a ON a.destination_id = d.id
"""

DESTINATIONS_BY_CATEGORY_SQL = f"""
WITH fact AS ({_FACT_SQL})
SELECT f.categories_id AS category_id, c.name AS category,
       CAST(count(DISTINCT f.destinations_id) AS BIGINT) AS total_destinations
FROM fact f JOIN categories c ON f.categories_id = c.id
GROUP BY f.categories_id, c.name
"""

TOTAL_VIDEO_CONTENT_SQL = f"""
WITH fact AS ({_FACT_SQL})
SELECT CAST(count(DISTINCT medias_id) AS BIGINT) AS total_video_content
FROM fact WHERE total_content_video = 1
"""

USER_ROUTES_SQL = """
WITH f AS (
  SELECT d.route_id, count(*) AS n
  FROM route_details d
  JOIN routes r ON d.route_id = r.id
  WHERE r.user_id IN (SELECT id FROM users) AND d.destination_id IN (SELECT id FROM destinations)
  GROUP BY d.route_id
)
SELECT r.user_id, u.username, r.id AS route_id, r.name AS route_name,
       CASE WHEN isnan(r.price) THEN NULL ELSE r.price END AS price,
       CAST(f.n AS BIGINT) AS total_destination
FROM f JOIN routes r ON f.route_id = r.id JOIN users u ON r.user_id = u.id
"""

MONTHLY_NEW_USERS_SQL = f"""
SELECT CAST(year(created_at) AS INTEGER) AS tahun, CAST(month(created_at) AS INTEGER) AS month_no,
       {_MONTHS_SQL}[month(created_at)] AS bulan, CAST(count(*) AS BIGINT) AS new_users
FROM users WHERE created_at IS NOT NULL
GROUP BY 1, 2, 3
"""

MONTHLY_TOTAL_USERS_SQL = f"""
WITH m AS ({MONTHLY_NEW_USERS_SQL})
SELECT tahun, month_no, bulan, new_users,
       CAST(sum(new_users) OVER (ORDER BY tahun, month_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS total_users
FROM m
"""
