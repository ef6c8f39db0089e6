"""The destination star schema: five dimensions and the destination fact.

Builders take source DataFrames and return lazy plans.  Columns are picked
by meaning (the fact's ``address_id`` is the address row's id, not the
destination's), and soft-deleted rows are kept, as the warehouse does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.relational import (distinct_sorted, drop_columns, equality_flag,
                                           rows_in_use)
from wayfarer.sources.tables import AUDIT_COLUMNS


def dim_facilities(destination_facilities: DataFrame, facilities: DataFrame) -> DataFrame:
    """Facilities used by at least one destination link, each once: id, name, url."""
    return rows_in_use(facilities.select("id", "name", "url"), "id",
                       destination_facilities, "facility_id")


def dim_address(destination_addresses: DataFrame, provinces: DataFrame,
                cities: DataFrame, subdistricts: DataFrame) -> DataFrame:
    """Addresses with province, city and subdistrict ids replaced by names.

    Inner joins: an address with any null or unmatched id is dropped.  The
    three lookups are small fixed-size tables, so Spark broadcasts them from
    their measured size and the address table is never shuffled.
    """
    a = destination_addresses.alias("a")
    p = provinces.select(F.col("id").alias("p_id"), F.col("name").alias("provinces"))
    c = cities.select(F.col("id").alias("c_id"), F.col("name").alias("cities"))
    s = subdistricts.select(F.col("id").alias("s_id"), F.col("name").alias("subdistricts"))
    return (a.join(p, F.col("a.province_id") == p["p_id"])
             .join(c, F.col("a.city_id") == c["c_id"])
             .join(s, F.col("a.subdistrict_id") == s["s_id"])
             .select(F.col("a.id").alias("id"), "provinces", "cities", "subdistricts",
                     F.col("a.street_name").alias("street_name"),
                     F.col("a.postal_code").alias("postal_code")))


def dim_destinations(destinations: DataFrame) -> DataFrame:
    """Every destination without ``category_id`` and the audit columns."""
    return drop_columns(destinations, ["category_id", *AUDIT_COLUMNS])


def dim_categories(categories: DataFrame) -> DataFrame:
    """Every category without ``url`` and the audit columns."""
    return drop_columns(categories, ["url", *AUDIT_COLUMNS])


def dim_medias(destination_media: DataFrame) -> DataFrame:
    """Every media item without ``destination_id`` and the audit columns."""
    return drop_columns(destination_media, ["destination_id", *AUDIT_COLUMNS])


def revenue(entry_price="entry_price", visit_count="visit_count"):
    """Entry price times visit count as a 64-bit integer; null if either is null."""
    ep = F.col(entry_price) if isinstance(entry_price, str) else entry_price
    vc = F.col(visit_count) if isinstance(visit_count, str) else visit_count
    return ep.cast("bigint") * vc.cast("bigint")


def destination_fact_rows(destinations: DataFrame, categories: DataFrame,
                          destination_media: DataFrame, destination_facilities: DataFrame,
                          destination_addresses: DataFrame) -> DataFrame:
    """Destination fact rows before deduplication and ordering.

    Destinations with a known category (inner) x their media (inner) x their
    facility links (left) x their addresses (left).  Links are reduced to
    distinct (destination, facility) pairs before the fan-out, which the
    final distinct would collapse anyway.
    """
    d = destinations.select(F.col("id").alias("destinations_id"),
                            F.col("category_id").alias("categories_id"),
                            revenue().alias("total_pendapatan"))
    cat = categories.select(F.col("id").alias("__cat"))
    m = destination_media.select(F.col("destination_id").alias("__m_dest"),
                                 F.col("id").alias("medias_id"),
                                 equality_flag("type", "video").alias("total_content_video"))
    links = (destination_facilities
             .select(F.col("destination_id").alias("__f_dest"),
                     F.col("facility_id").alias("facilities_id"))
             .distinct())
    addr = destination_addresses.select(F.col("destination_id").alias("__a_dest"),
                                        F.col("id").alias("address_id"))
    rows = (d.join(cat, d["categories_id"] == cat["__cat"], "left_semi")
             .join(m, F.col("destinations_id") == m["__m_dest"])
             .join(links, F.col("destinations_id") == links["__f_dest"], "left")
             .join(addr, F.col("destinations_id") == addr["__a_dest"], "left"))
    return rows.select("destinations_id", "categories_id", "medias_id", "facilities_id",
                       "address_id", "total_content_video", "total_pendapatan")


def destination_fact(destinations: DataFrame, categories: DataFrame,
                     destination_media: DataFrame, destination_facilities: DataFrame,
                     destination_addresses: DataFrame) -> DataFrame:
    """The destination fact: distinct rows, sorted by ``destinations_id``."""
    rows = destination_fact_rows(destinations, categories, destination_media,
                                 destination_facilities, destination_addresses)
    return distinct_sorted(rows, "destinations_id", "medias_id", "facilities_id")


# DuckDB statements over the source tables, used by the tests as an
# independent statement of what each builder returns.
DIM_FACILITIES_SQL = """
SELECT DISTINCT f.id, f.name, f.url FROM facilities f
WHERE f.id IN (SELECT facility_id FROM destination_facilities WHERE facility_id IS NOT NULL)
"""

DIM_ADDRESS_SQL = """
SELECT a.id, p.name AS provinces, c.name AS cities, s.name AS subdistricts, a.street_name, a.postal_code
FROM destination_addresses a
JOIN provinces p ON a.province_id = p.id
JOIN cities c ON a.city_id = c.id
JOIN subdistricts s ON a.subdistrict_id = s.id
"""

DIM_DESTINATIONS_SQL = """
SELECT id, name, description, open_time, close_time, entry_price, longitude, latitude, visit_count
FROM destinations
"""

DIM_CATEGORIES_SQL = "SELECT id, name FROM categories"

DIM_MEDIAS_SQL = "SELECT id, type, url FROM destination_media"

DESTINATION_FACT_SQL = """
SELECT DISTINCT d.id AS destinations_id, d.category_id AS categories_id, m.id AS medias_id,
       f.facility_id AS facilities_id, a.id AS address_id,
       CAST(CASE WHEN m.type = 'video' THEN 1 ELSE 0 END AS INTEGER) AS total_content_video,
       CAST(d.entry_price AS BIGINT) * CAST(d.visit_count AS BIGINT) AS total_pendapatan
FROM destinations d
JOIN categories c ON d.category_id = c.id
JOIN destination_media m ON m.destination_id = d.id
LEFT JOIN destination_facilities f ON f.destination_id = d.id
LEFT JOIN destination_addresses a ON a.destination_id = d.id
ORDER BY destinations_id
"""
