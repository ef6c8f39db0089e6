"""End-to-end batch jobs: the two hourly star refreshes, the cleaning pass and
the incremental user dimension.

Each job reads its sources once, computes every table before it
replaces one, replaces each warehouse table whole and returns a manifest of what is
now stored.  A rerun on unchanged sources, or after a stop part-way through,
leaves the same tables.  The files that sources are read from are never
written over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.dates import wall_time_literal
from wayfarer.operators.cleaning import clean_table
from wayfarer.operators.quality import duplicate_count, null_counts
from wayfarer.plans import destination_star as ds
from wayfarer.plans import route_star as rs
from wayfarer.session import stored_copy
from wayfarer.sources.schemas import require_columns
from wayfarer.sources.warehouse import path_exists, publish_tables, replace_table, source_files, table_location

DESTINATION_SOURCES = ("destinations", "categories", "facilities", "destination_facilities",
                       "destination_addresses", "provinces", "cities", "subdistricts",
                       "destination_media")
ROUTE_SOURCES = ("destinations", "routes", "route_details", "users")


def snapshot(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """One consistent read of every source.

    Each source is read once into Parquet files below the cluster's
    checkpoint folder; every table of the run is then built from those
    copies, so a source changing mid-run (a live database) cannot give the
    tables different views, and losing an executor re-reads the copy,
    not the source.
    """
    return {name: stored_copy(df, f"snapshot-{name}") for name, df in sources.items()}


def build_destination_star(s: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "dim_facilities": ds.dim_facilities(s["destination_facilities"], s["facilities"]),
        "dim_address": ds.dim_address(s["destination_addresses"], s["provinces"], s["cities"],
                                      s["subdistricts"]),
        "dim_destinations": ds.dim_destinations(s["destinations"]),
        "dim_categories": ds.dim_categories(s["categories"]),
        "dim_medias": ds.dim_medias(s["destination_media"]),
        "destination_fact": ds.destination_fact(s["destinations"], s["categories"],
                                                s["destination_media"],
                                                s["destination_facilities"],
                                                s["destination_addresses"]),
    }


def refresh_destination_star(spark: SparkSession, sources: dict[str, DataFrame], warehouse: str,
                             protected: tuple[str, ...] = (), consistent_read: bool = True) -> DataFrame:
    """Full refresh of the destination star into ``warehouse``.

    Writes the six tables, then the fact's null counts and duplicate count
    (``quality/destination_fact_null_counts`` and
    ``quality/destination_fact_duplicate_count``), which report but never
    fail the run.  Returns ``(table_name, row_count)`` of the six tables.
    ``consistent_read=False`` skips the source snapshot, for sources that
    are already an immutable staged copy.
    """
    require_columns({n: sources[n] for n in DESTINATION_SOURCES})
    picked = {n: sources[n] for n in DESTINATION_SOURCES}
    s = snapshot(picked) if consistent_read else picked
    tables = build_destination_star(s)
    manifest = publish_tables(spark, tables, warehouse, protected=(*protected, *source_files(picked.values())))
    fact = spark.read.parquet(table_location(warehouse, "destination_fact"))
    quality = f"{warehouse.rstrip('/')}/quality"
    replace_table(null_counts(fact), quality, "destination_fact_null_counts")
    replace_table(duplicate_count(fact), quality, "destination_fact_duplicate_count")
    return manifest


def build_route_star(s: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "dim_destinations": rs.dim_destinations_routes(s["destinations"]),
        "dim_routes": rs.dim_routes(s["routes"]),
        "dim_route_details": rs.dim_route_details(s["route_details"]),
        "dim_users": rs.dim_users(s["users"]),
        "routes_fact": rs.routes_fact(s["routes"], s["route_details"], s["users"], s["destinations"]),
    }


def refresh_route_star(spark: SparkSession, sources: dict[str, DataFrame], warehouse: str,
                       protected: tuple[str, ...] = (), consistent_read: bool = True) -> DataFrame:
    """Full refresh of the route star into ``warehouse``; returns the manifest.

    Its destination dimension is stored as ``dim_destinations``; when both
    refreshes share a warehouse, the last writer of that table wins.
    ``consistent_read`` as for the destination refresh.
    """
    require_columns({n: sources[n] for n in ROUTE_SOURCES})
    picked = {n: sources[n] for n in ROUTE_SOURCES}
    s = snapshot(picked) if consistent_read else picked
    return publish_tables(spark, build_route_star(s), warehouse,
                          protected=(*protected, *source_files(picked.values())))


def clean_sources(spark: SparkSession, sources: dict[str, DataFrame], target: str) -> DataFrame:
    """The hourly jobs' cleaning pass over every table, written to ``target``.

    Returns ``(table_name, row_count)`` of the cleaned tables as stored.
    """
    return publish_tables(spark, {n: clean_table(df) for n, df in sources.items()}, target)


# Incremental user dimension ----------------------------------------------------

def change_time(users: DataFrame):
    return F.coalesce(F.col("updated_at"), F.col("created_at"))


def _latest_mark(spark: SparkSession, state: str):
    """``(version, mark)`` of the last committed merge, or ``(0, None)``."""
    if not path_exists(spark, f"{state}/marks"):
        return 0, None
    row = spark.read.parquet(f"{state}/marks").orderBy(F.col("version").desc()).select("version", "mark").first()
    return (0, None) if row is None else (row["version"], row["mark"])


def merge_changed_users(spark: SparkSession, users: DataFrame, state: str) -> DataFrame:
    """Merge users changed since the stored high-water mark into ``dim_users``.

    ``state`` holds versioned copies of the table and an append-only log of
    committed marks.  A run builds the changed users' rows (change time above
    the mark, or no change time at all), replaces rows with the same id and
    inserts new ids, writes the next version, and only then appends the new
    mark.  A run stopped before the mark is committed is repeated by the
    next run with the same mark and the same version number, so it does no
    harm.  Returns the new table.
    """
    state = state.rstrip("/")
    version, mark = _latest_mark(spark, state)
    ct = change_time(users)
    changed = users.where(ct.isNull() | (ct > wall_time_literal(mark)) if mark is not None else F.lit(True))
    changed = changed.withColumn("__ct", ct)
    new_rows = rs.dim_users(changed)
    if version:
        current = spark.read.parquet(f"{state}/versions/v={version}")
        merged = current.join(new_rows.select("id"), "id", "left_anti").unionByName(new_rows)
    else:
        merged = new_rows
    target = f"{state}/versions/v={version + 1}"
    merged.write.mode("overwrite").parquet(target)
    new_mark = changed.agg(F.max("__ct")).first()[0]
    if new_mark is None or (mark is not None and new_mark < mark):
        new_mark = mark
    log_row = spark.createDataFrame([(version + 1, new_mark)], "version bigint, mark timestamp_ntz")
    log_row.write.mode("append").parquet(f"{state}/marks")
    return spark.read.parquet(target)


def _manifest_sql(statements: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql.strip()}) t"
        for name, sql in statements.items())


REFRESH_DESTINATION_STAR_SQL = _manifest_sql({
    "dim_facilities": ds.DIM_FACILITIES_SQL,
    "dim_address": ds.DIM_ADDRESS_SQL,
    "dim_destinations": ds.DIM_DESTINATIONS_SQL,
    "dim_categories": ds.DIM_CATEGORIES_SQL,
    "dim_medias": ds.DIM_MEDIAS_SQL,
    "destination_fact": ds.DESTINATION_FACT_SQL.replace("ORDER BY destinations_id", ""),
})

REFRESH_ROUTE_STAR_SQL = _manifest_sql({
    "dim_destinations": rs.DIM_DESTINATIONS_ROUTES_SQL,
    "dim_routes": rs.DIM_ROUTES_SQL,
    "dim_route_details": rs.DIM_ROUTE_DETAILS_SQL,
    "dim_users": rs.DIM_USERS_SQL,
    "routes_fact": rs.ROUTES_FACT_SQL,
})
