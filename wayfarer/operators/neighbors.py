"""Exact k nearest neighbours on the sphere without comparing all pairs.

Points become unit vectors; the great-circle distance grows with the chord
between them.  Space is cut into cubes of edge ``c``: any point outside the
27 cubes around a query is more than ``c`` away (in chord), so a query whose
k-th candidate inside those cubes lies within ``c`` is answered exactly.
Queries start on a fine grid and move to a coarser grid only while
unanswered; the coarsest grid holds the whole sphere, so every query ends
exact.

Points sharing one exact location are reduced to the ``k + 1`` smallest
ids there before they are offered as candidates: at equal distance ties go
to the smaller id, so no other point of that location can ever be chosen,
and a crowded location costs a bounded number of candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.geo import haversine_km
from wayfarer.operators.ranking import top_k_with_ties
from wayfarer.session import checkpoint_root

# How much finer than the overall point spacing the first grid is, and the
# finest cube edge (as a chord of the unit sphere, about 0.4 m on Earth).
START_FINER = 64
MIN_CELL = 2.0 ** -24
# Cube edge growth between levels: fewer levels against a few more
# candidates for the queries answered at each level.
GROWTH = 4.0

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _unit_vector(df: DataFrame) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"),
                     F.sin(lat).alias("z"))


def _cells(c: float):
    return [F.floor(F.col(a) / F.lit(c)).cast("bigint").alias(f"c{a}") for a in ("x", "y", "z")]


def nearest_neighbors(points: DataFrame, k: int = 5) -> DataFrame:
    """``(id, rank, neighbor_id, distance_km)`` for every point of ``points``
    (columns ``id``, ``lat``, ``lon`` in degrees): its ``k`` nearest other
    points by haversine distance, ties by the smaller neighbour id."""
    spark = points.sparkSession
    checkpoint_root(spark)
    pts = _unit_vector(points.select("id", "lat", "lon")).checkpoint(eager=True)
    stats = pts.agg(F.count(F.lit(1)).alias("n"),
                    F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"),
                               F.max("z") - F.min("z")).alias("extent")).first()
    n, extent = stats["n"], stats["extent"] or 0.0
    if n == 0:
        return spark.createDataFrame([], "id bigint, rank int, neighbor_id bigint, distance_km double")
    # The spread of all points over-estimates the spacing in dense places, so
    # the search starts well below it; each point is answered at about its
    # own local spacing, where its 27 cubes hold a few dozen candidates.
    guess = max(extent * math.sqrt(k / n) / START_FINER, MIN_CELL)
    c = 2.0 ** math.floor(math.log2(guess))

    # Candidates: per exact location, the k + 1 smallest ids.
    cand = top_k_with_ties(pts.withColumn("__neg", -F.col("id")), ["lat", "lon"], "__neg", k + 1,
                           tie_salt="id").select(
        F.col("id").alias("nid"), F.col("lat").alias("nlat"), F.col("lon").alias("nlon"),
        "x", "y", "z").checkpoint(eager=True)

    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(d).alias("dz"))
                        for a, b, d in _OFFSETS])
    pending = pts
    answers = []
    while True:
        final = c >= 2.0
        index = cand.select("nid", "nlat", "nlon", *_cells(c),
                            F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("z").alias("nz"))
        probes = (pending.select("id", "lat", "lon", "x", "y", "z", *_cells(c))
                  .withColumn("__o", F.explode(offsets))
                  .select("id", "lat", "lon", "x", "y", "z",
                          (F.col("cx") + F.col("__o.dx")).alias("cx"),
                          (F.col("cy") + F.col("__o.dy")).alias("cy"),
                          (F.col("cz") + F.col("__o.dz")).alias("cz")))
        pairs = (probes.join(index, ["cx", "cy", "cz"])
                 .where(F.col("nid") != F.col("id"))
                 .select("id", "nid",
                         haversine_km("lat", "lon", "nlat", "nlon").alias("distance_km"),
                         F.sqrt(F.pow(F.col("x") - F.col("nx"), 2) + F.pow(F.col("y") - F.col("ny"), 2)
                                + F.pow(F.col("z") - F.col("nz"), 2)).alias("__chord")))
        w = Window.partitionBy("id").orderBy("distance_km", "nid")
        top = (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                    .checkpoint(eager=True))
        if final:
            answers.append(top)
            break
        verdict = top.groupBy("id").agg(F.count(F.lit(1)).alias("__found"),
                                        F.max("__chord").alias("__reach"))
        done = verdict.where((F.col("__found") == k) & (F.col("__reach") <= F.lit(c * (1 - 1e-9))))
        answers.append(top.join(done.select("id"), "id", "left_semi"))
        pending = pending.join(done.select("id"), "id", "left_anti").checkpoint(eager=True)
        if pending.limit(1).count() == 0:
            break
        c *= GROWTH
    out = answers[0]
    for a in answers[1:]:
        out = out.unionByName(a)
    return out.select("id", F.col("rank").cast("int").alias("rank"), F.col("nid").alias("neighbor_id"),
                      "distance_km")
