"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row is a leaf.  Within a group, such as a source, runs of three
neighbours become their common digest until one is left, and the groups' digests
are joined likewise into the root.  With the siblings along its way to the root,
any single row can be checked without the others.

Proofs come from pointer jumping.  Every node first holds its siblings and its
parent; joining the table of nodes with itself doubles the distance to the
ancestor that a node points at and appends the siblings between, so a tree of
depth d takes about log2(d) joins instead of one for each level.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.tables import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3

# Nodes share so few ancestors at this distance that these can be broadcast: at
# most about one for every RUN ** (WIDE - 1) leaves, which is over 14 million.
WIDE = 16

# Siblings before and after a node, level by level; ``top`` is the node's own
# digest where it is the top of its group.
PATH = "array<struct<before: binary, after: binary, top: binary>>"

_ALL = "*"  # the tree over all groups; those of groups start with "=" or are empty


def row_digest(fields: Iterable[str] = FIELDS) -> Column:
    """SHA-256 of the fields in order, each as its length in bytes, a colon and
    its text, or a dash if it is null; so no two rows read the same."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(part, fields)), 256))


def hex_text(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _end_to_end(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda joined, digest: F.concat(joined, digest))


def in_order(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with their position ``idx`` within the tree and its size ``n``.

    Rows are sorted in ranges, and only the ranges' sizes are added up, so a
    tree that holds most rows is spread over many tasks.
    """
    placed = stored(rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
                    .withColumn("part", F.spark_partition_id())
                    .withColumn("seq", F.monotonically_increasing_id()), "ordered-nodes")
    whole = Window.partitionBy(tree)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(tree, "part").agg(F.min("seq").alias("first"), F.count(F.lit(1)).alias("size"))
    shifts = parts.select(tree, "part", F.sum("size").over(whole).alias("n"),
                          (F.col("first") - F.coalesce(F.sum("size").over(before), F.lit(0))).alias("shift"))
    return placed.join(shifts, [tree, "part"]).withColumn("idx", F.col("seq") - F.col("shift")).drop(
        "part", "seq", "shift")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame, int]:
    """Build all trees of ``nodes``, one level after another.

    Returns each level's steps from a node to its parent, the top node of each
    tree, and the number of levels.
    """
    steps, tops, level = [], [], 0
    nodes = nodes.select("tree", "idx", "n", "node", "digest", "top", "id")
    largest = nodes.agg(F.max("n")).first()[0] or 0
    while True:
        tops.append(nodes.where("n = 1"))
        if largest <= 1:
            return steps, reduce(DataFrame.unionByName, tops), level
        level, largest = level + 1, -(-largest // RUN)
        runs = stored(nodes.where("n > 1").groupBy("tree", F.expr(f"idx div {RUN}").alias("idx"))
                      .agg(F.expr(f"(first(n) + {RUN - 1}) div {RUN}").alias("n"),
                           F.array_sort(F.collect_list(F.struct("idx", "node", "digest", "top", "id"))).alias("run")),
                      "tree-level")
        digests = F.col("run.digest")
        parents = runs.withColumn("up", F.struct("tree", F.lit(level).alias("level"), "idx"))
        steps.append(parents.select("up", digests.alias("digests"), F.posexplode("run").alias("at", "child")).select(
            "child.node", "up", "child.id", "child.digest", F.array(F.struct(
                _end_to_end(F.slice("digests", F.lit(1), F.col("at"))).alias("before"),
                _end_to_end(F.slice("digests", F.col("at") + 2, F.lit(RUN))).alias("after"),
                F.when(F.col("child.top"), F.col("child.digest")).alias("top"))).alias("path")))
        nodes = parents.select("tree", "idx", "n", F.col("up").alias("node"),
                               F.unhex(F.sha2(hex_text(_end_to_end(digests)), 256)).alias("digest"),
                               F.lit(False).alias("top"), F.expr("if(false, run[0].id, null)").alias("id"))


def _jump(nodes: DataFrame, depth: int) -> DataFrame:
    """The leaves among ``nodes`` with their whole path to the root."""
    distance = 1
    while distance < depth:
        last = 2 * distance >= depth
        wanted = nodes.where("node.level = 0") if last else nodes
        ahead = wanted.where("up is not null")
        ancestors = nodes.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("path").alias("rest"))
        if distance >= WIDE:
            reached = ahead.select("up").distinct()
            ancestors = F.broadcast(ancestors.join(F.broadcast(reached), "up", "left_semi"))
        jumped = ahead.join(ancestors, "up").select(
            "node", F.col("further").alias("up"), "id", "digest", F.concat("path", "rest").alias("path"))
        nodes = wanted.where("up is null").unionByName(jumped)
        if not last:
            nodes = stored(nodes, "tree-paths")
        distance *= 2
    return nodes.where("node.level = 0")


def build_manifest(docs: DataFrame, fields: Iterable[str] = FIELDS, id_col: str = "doc_id",
                   group_col: str = "source") -> DataFrame:
    """``(doc_id, leaf, subroot, root, path)`` for every row of ``docs``.

    Leaves of a group ascend by id, groups by name in the order of their UTF-8
    bytes; nulls come first in both.  Rows that repeat an id follow the order of
    their digests, and each has its own leaf.  ``path`` holds the siblings
    before and after each node from the leaf to the root.  Digests are bytes,
    and are written out in lowercase hex where they are joined.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = stored(docs.select(named.alias("tree"), F.col(id_col).alias("id"), row_digest(fields).alias("digest")),
                    "leaves")
    leaves = in_order(leaves, "tree", "id", "digest").withColumn("top", F.lit(False)).withColumn(
        "node", F.struct("tree", F.lit(0).alias("level"), "idx"))
    steps, tops, levels = _grow(leaves)
    groups = in_order(tops.select(F.lit(_ALL).alias("tree"), F.col("tree").alias("name"), "node", "digest", "id",
                                  F.lit(True).alias("top")), "tree", "name")
    upper, root, upper_levels = _grow(groups)
    end = root.select("node", F.expr("if(false, node, null)").alias("up"), "id", "digest",
                      F.expr(f"cast(array() as {PATH})").alias("path"))
    nodes = stored(reduce(DataFrame.unionByName, [*steps, *upper, end]), "tree-steps")
    digest = (root.select("digest").first() or [None])[0]
    tops_passed = F.filter("path", lambda s: s["top"].isNotNull())
    return _jump(nodes, levels + upper_levels).select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"),
        F.coalesce(F.try_element_at(tops_passed, F.lit(1))["top"], F.lit(digest)).alias("subroot"),
        F.lit(digest).cast("binary").alias("root"), "path")


def siblings_text(path: Column) -> Column:
    """All siblings from leaf to root in hex, left to right within each level."""
    return F.array_join(F.transform(path, lambda s: hex_text(F.concat(s["before"], s["after"]))), "")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda digest, s: F.unhex(F.sha2(
        hex_text(F.concat(s["before"], digest, s["after"])), 256)))


def verify(manifest: DataFrame, docs: DataFrame, fields: Iterable[str] = FIELDS, id_col: str = "doc_id") -> DataFrame:
    """``manifest`` with the root that each row of ``docs`` now leads to.

    Adds ``folded_root`` and ``verified``.  A row that is gone has no folded
    root and is not verified.  Rows that repeat an id are compared in the order
    of their digests.  ``docs`` has the manifest's fields.
    """
    now = docs.select(F.col(id_col).alias("doc_id"), row_digest(fields).alias("found"))

    def numbered(rows: DataFrame, digest: str) -> DataFrame:
        return rows.withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy(digest)))

    now = numbered(now, "found").select(F.col("doc_id").alias("now_id"), F.col("copy").alias("now_copy"), "found")
    both = numbered(manifest, "leaf").join(
        now, F.col("doc_id").eqNullSafe(F.col("now_id")) & (F.col("copy") == F.col("now_copy")), "left")
    root = F.when(F.col("found").isNotNull(), folded(F.col("found"), F.col("path")))
    return (both.withColumn("folded_root", root)
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
            .drop("copy", "now_id", "now_copy", "found"))
