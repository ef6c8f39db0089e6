"""Iterative graph algorithms as DataFrame loops.

Each round is a few joins and aggregates on edge and node tables keyed by
node id; a node of very high degree is combined map-side in the aggregates
and split by adaptive skew handling in the joins.  Lineage is cut with
reliable checkpoints in the cluster's checkpoint folder, so a long loop
neither grows its plan without bound nor recomputes from the start after an
executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import checkpoint_root


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _orient(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, each once; self loops dropped."""
    return (edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
                 .where(F.col("hi") != F.col("lo")).distinct())


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = both.where(F.col("v") > F.col("u")).join(m, "u").select(
        F.col("v").alias("src"), F.col("m").alias("dst"))
    return _orient(out)


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = e.join(m, "hi")
    out = joined.select(F.col("lo").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select(F.col("hi").alias("src"), F.col("m").alias("dst")))
    return _orient(out)


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)``: the smallest node id of each node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``.
    Alternating large-star and small-star rounds turn every component into
    a star around its smallest node in a logarithmic number of rounds
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    e = _checkpointed(_orient(edges))
    for _ in range(max_rounds):
        nxt = _checkpointed(_small_star(_large_star(e)))
        changed = (nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count())
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    label = e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component"))
    return (nodes.select("node").distinct().join(label, "node", "left")
                 .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             jump_at: int = 20, max_iter: int = 2000) -> DataFrame:
    """``(node, pagerank)`` of a weighted directed graph, summing to 1.

    Each node passes ``damping`` of its rank along its out-edges in
    proportion to weight; nodes without out-edges spread theirs evenly over
    all nodes; ``1 - damping`` is spread evenly.  Whatever does not travel along
    edges is thus spread evenly, so each step is one join and one aggregate of
    the edges, and what is missing from a sum of 1 goes to all nodes alike.
    As the ranks always sum to 1, the error shrinks by ``damping`` in each step
    at least, and much faster in a graph whose parts are well connected.  Stops
    when the summed absolute change in one step is below ``tol``.
    """
    spark = nodes.sparkSession
    node_ids = _checkpointed(nodes.select("node").distinct())
    n = node_ids.count()
    if n == 0:
        return spark.createDataFrame([], "node bigint, pagerank double")
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("__w"))
    trans = _checkpointed(edges.join(out_w, "src")
                          .select("src", "dst", (F.lit(damping) * F.col("weight") / F.col("__w"))
                                  .alias("p")))
    ranks, last = node_ids.select("node", F.lit(1.0 / n).alias("r")), None
    for step in range(1, max_iter + 1):
        passed = (trans.join(ranks.select(F.col("node").alias("src"), "r"), "src")
                  .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("r") * F.col("p")).alias("__in")))
        both = _checkpointed(ranks.join(passed, "node", "left").select(
            "node", F.col("r").alias("__before"), F.coalesce("__in", F.lit(0.0)).alias("__in")))
        even = (1.0 - both.agg(F.sum("__in")).first()[0]) / n
        after = F.col("__in") + F.lit(even)
        change = both.agg(F.sum(F.abs(after - F.col("__before")))).first()[0]
        if change < tol:
            return both.select("node", after.alias("pagerank"))
        # Where the change shrinks slowly, the ranks once jump ahead along their last
        # step by the geometric remainder rate / (1 - rate) (Aitken extrapolation); the
        # iteration converges from any start, so this only saves steps.
        ahead = 0.0
        if step == jump_at and last and 0 < change < last:
            ahead = change / (last - change)
        ranks, last = both.select("node", (after + F.lit(ahead) * (after - F.col("__before"))).alias("r")), change
    raise RuntimeError("pagerank did not converge")
