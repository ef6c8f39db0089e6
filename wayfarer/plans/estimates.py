"""Approximate statistics cheap enough for every refresh."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.plans.route_star import nan_to_null

# Relative standard deviation of the distinct-user sketch; the answers stay
# well inside 10% of the exact count.
PLANNER_SKETCH_RSD = 0.02
PRICE_PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
PRICE_ACCURACY = 10_000


def planner_sketches(route_details: DataFrame, routes: DataFrame, rsd: float = PLANNER_SKETCH_RSD) -> DataFrame:
    """``(destination_id, planners)``: a HyperLogLog sketch of each destination's users.

    Sketches merge map-side, so a destination in a large share of all stops
    costs one sketch per partition, not a hot shuffle key.  A sketch of few
    users takes a few bytes, and a task holds few sketches at a time, so memory
    does not grow with the number of destinations.
    """
    owners = routes.select(F.col("id").alias("route_id"), "user_id")
    stops = route_details.select("route_id", "destination_id").where(F.col("destination_id").isNotNull())
    return (stops.join(owners, "route_id")
                 .groupBy("destination_id")
                 .agg(F.hll_sketch_agg("user_id", math.ceil(2 * math.log2(1.04 / rsd))).alias("planners")))


def approx_distinct_planners_per_destination(route_details: DataFrame, routes: DataFrame,
                                             rsd: float = PLANNER_SKETCH_RSD) -> DataFrame:
    """Approximate distinct users who planned each destination (HyperLogLog).

    Replayed stops add nothing to a distinct count.
    """
    return planner_sketches(route_details, routes, rsd).select(
        "destination_id", F.hll_sketch_estimate("planners").alias("approx_users"))


def route_price_quantiles(routes: DataFrame, percentiles=PRICE_PERCENTILES,
                          accuracy: int = PRICE_ACCURACY) -> DataFrame:
    """Approximate price deciles and quartiles of routes (Greenwald-Khanna).

    Rank error is at most ``1 / accuracy`` of the priced routes; null and
    NaN prices are left out.
    """
    prices = routes.select(nan_to_null("price").alias("price")).where(F.col("price").isNotNull())
    q = prices.agg(F.percentile_approx("price", list(percentiles), accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "price_at")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in percentiles]), F.col("i") + 1).alias("p"),
        "price_at")
