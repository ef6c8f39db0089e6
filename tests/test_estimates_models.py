"""Approximate and learned queries: checked against exact answers or
held-out behaviour on the small tables and on built rows."""

import random

from pyspark.sql import functions as F
from wayfarer.plans import estimates
from wayfarer.sources.tables import read_table


def test_planner_estimate_within_bound(spark, sf_small):
    rd, routes = read_table(spark, sf_small, "route_details"), read_table(spark, sf_small, "routes")
    approx = {r[0]: r[1] for r in estimates.approx_distinct_planners_per_destination(rd, routes).collect()}
    exact = {r[0]: r[1] for r in rd.where(F.col("destination_id").isNotNull())
             .join(routes.select(F.col("id").alias("route_id"), "user_id"), "route_id")
             .groupBy("destination_id").agg(F.count_distinct("user_id")).collect()}
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(0.1 * v, 2)


def test_sketch_of_few_planners_is_small(spark):
    stops = spark.range(3000).selectExpr("id", "id AS route_id", "IF(id < 3, 1, 2) AS destination_id")
    sizes = {r[0]: r[1] for r in estimates.planner_sketches(stops, spark.range(3000).selectExpr("id", "id AS user_id"))
             .select("destination_id", F.length("planners")).collect()}
    assert sizes[1] < 100 < sizes[2]


def test_price_quantiles_rank_bound(spark, sf_small):
    routes = read_table(spark, sf_small, "routes")
    prices = sorted(r[0] for r in routes.select("price").collect()
                    if r[0] is not None and r[0] == r[0])
    n = len(prices)
    for row in estimates.route_price_quantiles(routes).collect():
        ranks = [i + 1 for i, v in enumerate(prices) if v == row["price_at"]]
        assert ranks, "the quantile must be one of the prices"
        assert min(abs(r - row["p"] * n) for r in ranks) <= 0.01 * n + 1
