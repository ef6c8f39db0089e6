"""The refresh jobs' cleaning pass: timestamps to text, all-date text columns
normalised, NaN to null.

Each step keeps column order and names and touches only the columns of its
kind, so it can run on any table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.functions.dates import parse_timestamp, timestamp_text

def format_timestamps(df: DataFrame) -> DataFrame:
    """Every timestamp column as ``yyyy-MM-dd HH:mm:ss`` text, fraction cut."""
    return df.select(*[
        timestamp_text(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else F.col(f.name)
        for f in df.schema.fields])


def parsed_datetime(c):
    """``c`` read as a wall-clock date or date-time, or null.

    A value must start with a valid ``yyyy-MM-dd`` and parse as a whole, so
    times of day (``08:00``) and bare numbers (``40115``) never qualify.
    """
    return parse_timestamp(c, strict=False)


def datetime_text_columns(df: DataFrame, columns=None) -> list[str]:
    """The text columns in which every value is a date or date-time.

    One aggregate over the table decides for all candidate columns at once; a
    single null or unparsable value disqualifies a column, and an empty table
    qualifies none.
    """
    candidates = [f.name for f in df.schema.fields
                  if isinstance(f.dataType, T.StringType) and (columns is None or f.name in columns)]
    if not candidates:
        return []
    verdict = df.agg(*[
        F.bool_and(F.coalesce(parsed_datetime(c).isNotNull(), F.lit(False))).alias(c)
        for c in candidates]).first()
    return [c for c in candidates if verdict[c] is True]


def normalize_datetime_text(df: DataFrame, columns=None) -> DataFrame:
    """Rewrite qualifying text columns as ``yyyy-MM-dd HH:mm:ss``; leave the rest
    exactly as they are."""
    qualifying = set(datetime_text_columns(df, columns))
    if not qualifying:
        return df
    return df.select(*[
        timestamp_text(parsed_datetime(c)).alias(c) if c in qualifying
        else F.col(c) for c in df.columns])


def normalize_missing(df: DataFrame) -> DataFrame:
    """Every NaN in a floating column becomes null; all else is unchanged."""
    return df.select(*[
        F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name)
        for f in df.schema.fields])


def clean_table(df: DataFrame) -> DataFrame:
    """The whole cleaning pass on one table, in the jobs' order."""
    return normalize_missing(normalize_datetime_text(format_timestamps(df)))


USERS_TIMESTAMPS_TEXT_SQL = """
SELECT id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at,
       strftime(deleted_at, '%Y-%m-%d %H:%M:%S') AS deleted_at
FROM users
"""

# No text column of destinations holds only dates, so none is rewritten.
DESTINATIONS_DATETIME_TEXT_SQL = "SELECT id, name, description, open_time, close_time FROM destinations"

ROUTES_MISSING_FLOATS_SQL = """
SELECT id, CASE WHEN isnan(start_longitude) THEN NULL ELSE start_longitude END AS start_longitude,
       CASE WHEN isnan(start_latitude) THEN NULL ELSE start_latitude END AS start_latitude,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price
FROM routes
"""
