"""Exact duplicates: frequent texts by map-side lookup, the rest by shuffle.

A text copied into a large share of all rows would send that share to one
task if every row were shuffled by its digest.  A Misra-Gries style sketch
(Spark's ``approx_top_k``) names the few digests that can be that frequent,
exact counts confirm them, and their winners are broadcast, so no row of a
frequent text is shuffled.  The number of broadcast rows has a fixed bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored

# A digest in more than roughly one row in TRACKED is sure to be found by the
# sketch; the winners of at most FREQUENT digests are broadcast.
TRACKED = 2048
FREQUENT = 256
MERGE_GROUPS = 200


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text as lowercase hex; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which copy of its text stays.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``.  Of equal
    texts the row with the largest id stays.  Null and empty texts are equal
    to each other.  Ids should be unique; rows that repeat an id all count
    towards ``group_size`` and share its decision.  Other columns are not
    read, and an empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256")),
                  "digests")
    # Sketches of single tasks are merged in groups first, so that no task
    # gathers one sketch from every other task.
    sketches = (rows.withColumn("__part", F.spark_partition_id() % MERGE_GROUPS).groupBy("__part")
                .agg(F.expr(f"approx_top_k_accumulate(text_sha256, {TRACKED})").alias("sketch")))
    # Grouping, if only by one key, keeps empty partitions out: they cannot be combined.
    frequent = (sketches.groupBy(F.col("__part") * 0).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
                .select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})")["item"]).alias("text_sha256")))
    winners = (rows.join(F.broadcast(frequent), "text_sha256", "left_semi")
               .groupBy("text_sha256")
               .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    # Both branches must see the same winners, so they are fixed once.
    winners = stored(winners, "frequent-digests")
    same = Window.partitionBy("text_sha256")
    columns = ["doc_id", "keep_id", "group_size", "text_sha256"]
    by_lookup = rows.join(F.broadcast(winners), "text_sha256").select(columns)
    by_shuffle = (rows.join(F.broadcast(winners), "text_sha256", "left_anti")
                  .withColumn("keep_id", F.max("doc_id").over(same))
                  .withColumn("group_size", F.count(F.lit(1)).over(same))
                  .select(columns))
    return by_lookup.unionByName(by_shuffle).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text; all columns stay.

    Rows are dropped by id and text, so an id that comes with several texts
    loses only those that another row keeps, and of rows that repeat both one
    stays.  Only ids and digests of dropped rows meet the documents; hashing
    that side keeps the wide rows unsorted.
    """
    surplus = stored(exact_duplicates(docs, id_col, text_col).groupBy("doc_id", "text_sha256", "kept")
                     .agg(F.count(F.lit(1)).alias("n")).where(~F.col("kept") | (F.col("n") > 1))
                     .select(F.col("doc_id").alias(id_col), F.col("text_sha256").alias("__digest"), "kept"),
                     "surplus-copies")
    pair = [id_col, "__digest"]
    digested = docs.withColumn("__digest", text_digest(F.col(text_col)))
    result = digested.join(surplus.select(pair).hint("shuffle_hash"), pair, "left_anti").select(docs.columns)
    repeated = surplus.where("kept").select(pair)
    if repeated.isEmpty():
        return result
    once = digested.join(repeated.hint("shuffle_hash"), pair, "left_semi").dropDuplicates(pair)
    return result.unionByName(once.select(docs.columns))
