"""The app's source tables and how to read them.

A source set is a folder holding one Parquet dataset per table, named
``<table>.parquet``; the folder is always passed in by the caller.  Reads are
lazy, so every query scans only the columns and row groups its plan needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOOKUP_TABLES = ("categories", "facilities", "provinces", "cities", "subdistricts")
DESTINATION_SIDE = ("destinations", "destination_addresses",
                    "destination_facilities", "destination_media")
USER_SIDE = ("users", "routes", "route_details")
SOURCE_TABLES = LOOKUP_TABLES + DESTINATION_SIDE + USER_SIDE

# Tables that carry the audit columns created_at, updated_at and deleted_at.
AUDITED_TABLES = ("categories", "destinations", "destination_media", "users",
                  "routes", "route_details")
AUDIT_COLUMNS = ("created_at", "updated_at", "deleted_at")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table from ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    """Read several source tables from ``base`` into a name -> DataFrame map."""
    return {name: read_table(spark, base, name) for name in names}
