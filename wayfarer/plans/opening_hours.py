"""Opening hours of destinations, and planned visits that fall outside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.dates import clock_seconds
from wayfarer.functions.text import edge_key

DAY = 86400

# Hour and minute from 0:00 to 24:00, with a colon or a full stop between them.
_CLOCK = r"^(?:([01]?[0-9]|2[0-3])[:.]([0-5][0-9])|(24)[:.](00))$"


def minute_of_day(text: str, always: int) -> Column:
    """Minutes from midnight; ``always`` for '24 hours', null for other texts."""
    key = edge_key(text)
    hour = F.concat(F.regexp_extract(key, _CLOCK, 1), F.regexp_extract(key, _CLOCK, 3))
    minute = F.concat(F.regexp_extract(key, _CLOCK, 2), F.regexp_extract(key, _CLOCK, 4))
    return (F.when(key == "24 hours", F.lit(always))
            .when(key.rlike(_CLOCK), hour.try_cast("int") * 60 + minute.try_cast("int")))


def destination_opening_hours(destinations: DataFrame) -> DataFrame:
    """Opening and closing minute of each destination, read from free text.

    ``(destination_id, open_minute, close_minute)``.  A place that closes after
    midnight has a closing minute below its opening minute.
    """
    return destinations.select(F.col("id").alias("destination_id"), minute_of_day("open_time", 0).alias("open_minute"),
                               minute_of_day("close_time", 1440).alias("close_minute"))


def open_seconds_before(moment: Column, opens: Column, lasts: Column) -> Column:
    """Seconds open up to ``moment``, for a place that opens every day at second
    ``opens`` and stays open for ``lasts`` seconds, a day at most.

    Only differences between two moments have a meaning.
    """
    since = moment - opens
    return F.floor(since / DAY) * lasts + F.least(F.pmod(since, F.lit(DAY)), lasts)


def stops_outside_opening_hours(route_details: DataFrame, destinations: DataFrame) -> DataFrame:
    """Planned visits during which the destination is closed, with the seconds.

    ``(stop_id, route_id, destination_id, closed_seconds)``; a replayed stop
    counts once.  Hours hold every day, also those that began the day before a
    visit.  Visits without readable times, or to places without readable hours,
    are left out.
    """
    opens, closes = F.col("open_minute") * 60, F.col("close_minute") * 60
    hours = (destination_opening_hours(destinations)
             .where("open_minute is not null and close_minute is not null")
             .select("destination_id", opens.alias("opens"),
                     F.when(closes > opens, closes - opens).otherwise(closes - opens + DAY).alias("lasts")))
    visits = route_details.select(F.col("id").alias("stop_id"), "route_id", "destination_id",
                                  clock_seconds("visit_start").alias("begin"), clock_seconds("visit_end").alias("end"))
    opened = (open_seconds_before(F.col("end"), F.col("opens"), F.col("lasts"))
              - open_seconds_before(F.col("begin"), F.col("opens"), F.col("lasts")))
    # Replays are dropped last, when few rows are left.
    return (visits.where(F.col("end") > F.col("begin")).join(hours, "destination_id")
            .select("stop_id", "route_id", "destination_id",
                    (F.col("end") - F.col("begin") - opened).alias("closed_seconds"))
            .where("closed_seconds > 0").dropDuplicates(["stop_id"]))


DESTINATION_OPENING_HOURS_SQL = """
WITH t AS (
  SELECT id, lower(trim(open_time)) AS o, lower(trim(close_time)) AS c FROM destinations
), parsed AS (
  SELECT id, o, c, replace(o, '.', ':') AS oc, replace(c, '.', ':') AS cc FROM t
)
SELECT id AS destination_id,
       CASE WHEN o = '24 hours' THEN 0
            WHEN regexp_full_match(o, '([01]?[0-9]|2[0-3])[:.][0-5][0-9]|24[:.]00')
            THEN CAST(split_part(oc, ':', 1) AS INTEGER) * 60 + CAST(split_part(oc, ':', 2) AS INTEGER)
       END AS open_minute,
       CASE WHEN c = '24 hours' THEN 1440
            WHEN regexp_full_match(c, '([01]?[0-9]|2[0-3])[:.][0-5][0-9]|24[:.]00')
            THEN CAST(split_part(cc, ':', 1) AS INTEGER) * 60 + CAST(split_part(cc, ':', 2) AS INTEGER)
       END AS close_minute
FROM parsed
"""
