"""Hand tables between job stages as JSON Lines records.

Timestamps travel as ``yyyy-MM-dd HH:mm:ss`` text of the stored wall time,
NaN and other missing values as explicit ``null``, and every column is
present in every record.  Reading back uses a declared schema, never
inference, so types do not drift between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wayfarer.operators.cleaning import format_timestamps, normalize_missing


def record_schema(df: DataFrame) -> T.StructType:
    """The schema records of ``df`` have once exported: timestamps become text."""
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(
            f.dataType, (T.TimestampType, T.TimestampNTZType)) else f.dataType, True)
        for f in df.schema.fields])


def export_records(df: DataFrame, path: str) -> T.StructType:
    """Write ``df`` as JSON Lines, replacing earlier output; returns the record schema."""
    records = normalize_missing(format_timestamps(df))
    records.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return records.schema


def import_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines records with a declared schema; malformed lines fail the read."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Export ``df`` and read it back."""
    return import_records(spark, path, export_records(df, path))


ROUTE_DETAILS_RECORDS_SQL = """
SELECT id, route_id, destination_id,
       CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
       CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
       duration, "order", visit_start, visit_end,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at,
       strftime(deleted_at, '%Y-%m-%d %H:%M:%S') AS deleted_at
FROM route_details
"""
