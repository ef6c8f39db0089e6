"""How often destinations will be planned in the coming months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.functions.dates import wall_time_literal
from wayfarer.session import stored_copy

SHARE_MONTHS = 12  # a destination's share of all stops is taken over these months
TREND_MONTHS = 6  # the growth of all stops is taken over these


def months_from(first: dt.date, step: int) -> dt.date:
    """The first day of the month ``step`` months after that of ``first``."""
    year, month = divmod(first.year * 12 + first.month - 1 + step, 12)
    return dt.date(year, month + 1, 1)


def _created_from(month: dt.date):
    return F.col("created_at") >= wall_time_literal(dt.datetime(month.year, month.month, 1))


def monthly_stops(route_details: DataFrame, first: dt.date, months: int) -> DataFrame:
    """Distinct stops per destination and month: ``(destination_id, month, stops)``."""
    return (route_details.where(_created_from(first) & ~_created_from(months_from(first, months)))
            .groupBy("destination_id", F.trunc(F.col("created_at").cast("date"), "month").alias("month"))
            .agg(F.count_distinct("id").alias("stops")))


def forecast_destination_stops(route_details: DataFrame, destinations: DataFrame, first: dt.date,
                               months: int = 3) -> DataFrame:
    """Expected stops of every destination in ``months`` months from ``first`` on.

    All stops are carried forward by their steady growth over the last half
    year, and each destination gets its share of the last year.  One stop is
    added to each destination's count, so that a new one is expected to be
    planned, too.  Only stops created before ``first`` are read.

    Returns ``(destination_id, month, forecast)``.
    """
    past = monthly_stops(route_details, months_from(first, -SHARE_MONTHS), SHARE_MONTHS)
    recent = [months_from(first, i - TREND_MONTHS) for i in range(TREND_MONTHS)]
    counts = past.groupBy("destination_id").agg(
        F.sum("stops").alias("year"),
        *[F.sum(F.when(F.col("month") == F.lit(m), F.col("stops"))).alias(f"m{i}") for i, m in enumerate(recent)])
    known = destinations.select(F.col("id").alias("destination_id"))
    counts = stored_copy(known.join(counts, "destination_id", "left").na.fill(0), "monthly-stops")

    # A straight line through the logarithms of the monthly totals, by least squares.
    at = [i - (TREND_MONTHS - 1) / 2 for i in range(TREND_MONTHS)]
    logs = [F.log1p(F.sum(f"m{i}")) for i in range(TREND_MONTHS)]
    slope = sum(x * y for x, y in zip(at, logs)) / sum(x * x for x in at)
    totals = counts.agg((F.sum("year") + F.count(F.lit(1))).alias("__all"), (sum(logs) / TREND_MONTHS).alias("__level"),
                        slope.alias("__slope"))
    ahead = F.explode(F.array(*[F.struct(F.lit(months_from(first, k)).alias("month"), F.lit(at[-1] + 1 + k).alias("x"))
                                for k in range(months)]))
    # The totals are one row.
    return (counts.crossJoin(F.broadcast(totals)).withColumn("__ahead", ahead)
            .select("destination_id", F.col("__ahead.month").alias("month"),
                    ((F.col("year") + 1) / F.col("__all")
                     * F.greatest(F.expm1(F.col("__level") + F.col("__slope") * F.col("__ahead.x")), F.lit(0.0)))
                    .alias("forecast")))


def forecast_beside_stops(route_details: DataFrame, destinations: DataFrame, first: dt.date,
                          months: int = 3) -> DataFrame:
    """The forecast as it would have been made at ``first``, with what came:
    ``(destination_id, month, stops, forecast)``."""
    came = monthly_stops(route_details, first, months)
    return (forecast_destination_stops(route_details, destinations, first, months)
            .join(came, ["destination_id", "month"], "left")
            .select("destination_id", "month", F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"), "forecast"))
