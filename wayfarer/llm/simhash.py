"""Near-duplicate documents by SimHash: one 64-bit fingerprint stands for a text.

Each bit of a fingerprint is the majority vote of the hashes of all word
shingles, so texts that share most shingles differ in few bits (Charikar, 2002).
All fingerprints within the radius are linked, without exception: tiles of
fingerprints are compared with numpy's exclusive-or and bit counts, and a pair
of tiles is skipped when its population counts differ beyond the radius.

Comparing every tile with every other would take time that grows with the
square of the corpus.  Fingerprints that differ in r bits agree in all but r of
any blocks the word is cut into, so only those that agree in that many blocks
share tiles.  The number of blocks follows from the number of fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import in_slices, stored
from wayfarer.operators.graph import connected_components

WORDS = 5
RADIUS = 4
SEED = 42

TILE = 4096        # fingerprints that should share a tile
CELLS = 1 << 20    # comparisons made at once within a task
FREQUENT = 1000    # a fingerprint of over one row in FREQUENT is looked up, not shuffled


def fingerprint(text: bytes | None, words: int = WORDS) -> int:
    """The majority of each bit over the hashes of all runs of ``words`` words.

    A-Z are lower-cased and words are cut at ASCII white space.  Repeated runs
    count each time; a text of fewer words is a single run, and one without
    words gives 0, as does null.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(lengths + 1) - 1
    n = min(words, len(found))
    runs = zip((ends - lengths)[:len(found) - n + 1].tolist(), ends[n - 1:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in runs), np.uint64, len(found) - n + 1)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 32768):
        part = hashes[i:i + 32768].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(words: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            values = np.array([fingerprint(text.as_py(), words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return compute


def block_masks(count: int, radius: int = RADIUS) -> list[int]:
    """Masks of which any two of ``count`` fingerprints within the radius share one.

    The 64 bits are cut into blocks and each mask leaves out ``radius`` of them.
    More blocks make masks longer, until about a tile of evenly spread
    fingerprints agrees under each.
    """
    blocks = radius + 1
    while blocks < 12 and count >> (64 * (blocks - radius) // blocks) > TILE:
        blocks += 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [sum(kept) for kept in combinations(parts, blocks - radius)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def merge_groups(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after joining the groups of each ``a[i]`` and ``b[i]``.

    A label is the smallest position in its group.
    """
    while True:
        of_a, of_b = labels[a], labels[b]
        apart = of_a != of_b
        if not apart.any():
            return labels
        a, b, of_a, of_b = a[apart], b[apart], of_a[apart], of_b[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(of_a, of_b), np.minimum(of_a, of_b))
        while not np.array_equal(shorter := labels[labels], labels):
            labels = shorter


def tile_groups(values: np.ndarray, tiles: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint, the position of the first one that links lead to.

    ``tiles`` names the one or two tiles that the values lie in.  Two tiles are
    compared with each other only, a single one with itself.
    """
    counts = np.bitwise_count(values).astype(np.int64)
    order = np.argsort(counts, kind="stable")
    first = tiles[order] == tiles.min()
    rows = order[first]
    columns = order if first.all() else order[~first]
    labels, column_counts = np.arange(len(values)), counts[columns]
    step = max(1, CELLS // len(columns))
    for i in range(0, len(rows), step):
        part = rows[i:i + step]
        low, high = np.searchsorted(column_counts, [counts[part[0]] - radius, counts[part[-1]] + radius + 1])
        if low == high:
            continue
        others = columns[low:high]
        near = np.bitwise_count(values[part][:, None] ^ values[others]) <= radius
        a, b = np.nonzero(near)
        labels = merge_groups(labels, part[a], others[b])
    return labels


def _links(radius: int):
    """Within each run of rows of one pair of tiles, links from members to the
    first of their group: never more than members, however alike they are."""

    def of_run(columns: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        lower, upper, tiles, members = columns[2:]
        if lower[0] != upper[0] and (tiles == tiles[0]).all():  # the other tile is empty
            return members[:0], members[:0]
        labels = tile_groups(members.view(np.uint64), tiles, radius)
        moved = labels != np.arange(len(labels))
        return members[moved], members[labels[moved]]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held is not None:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            if not len(columns[0]):
                continue
            changed = np.zeros(len(columns[0]) - 1, bool)
            for key in columns[:4]:
                changed |= key[1:] != key[:-1]
            cuts = [0, *(np.flatnonzero(changed) + 1).tolist()]
            yield _as_batch([of_run([c[a:b] for c in columns]) for a, b in zip(cuts, cuts[1:]) if b - a > 1])
            held = [c[cuts[-1]:] for c in columns]
        if held is not None:
            yield _as_batch([of_run(held)])

    return compute


def _as_batch(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    sides = [np.concatenate([pair[i] for pair in found]) if found else np.empty(0, np.int64) for i in (0, 1)]
    return pa.RecordBatch.from_arrays([pa.array(side) for side in sides], ["src", "dst"])


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``(src, dst)``: links that join all fingerprints within the radius.

    ``distinct`` has one row for each ``fingerprint``.  Not every pair is
    returned, but every two within the radius are connected.
    """
    masks = block_masks(distinct.count(), radius)
    agree = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                      for i, m in enumerate(masks)])
    keys = stored(distinct.select("fingerprint", F.inline(agree)), "fingerprint-blocks")
    # Many that agree are spread over tiles of one population count each, of
    # which only those within the radius meet.
    crowded = (keys.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 2 * TILE)
               .select("mask", "bits", F.ceil(F.col("n") / (8 * TILE)).alias("parts")))
    ones = F.bit_count("fingerprint").cast("long")
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    tiled = keys.join(crowded, ["mask", "bits"], "left").withColumn(
        "tile", F.when(F.col("parts").isNull(), F.lit(0)).otherwise(ones * F.col("parts") + part))
    partners = F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(
        (ones - radius) * F.col("parts"), (ones + radius + 1) * F.col("parts") - 1))
    pair = ["mask", "bits", "lower", "upper"]
    met = (tiled.withColumn("partner", F.explode(partners))
           .select("mask", "bits", F.least("tile", "partner").alias("lower"), F.greatest("tile", "partner").alias("upper"),
                   "tile", "fingerprint"))
    return met.repartition(*pair).sortWithinPartitions(*pair).mapInArrow(_links(radius), "src long, dst long")


def _hex(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def fingerprint_groups(docs: DataFrame, words: int = WORDS, radius: int = RADIUS,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Texts are linked when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Null texts and texts without words all have fingerprint 0 and
    are linked like any other.  Rows that repeat an id each get their own text's
    result; null ids are never the smallest, unless a group has no other.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
                  .mapInArrow(_fingerprints(words), f"doc_id {docs.schema[id_col].dataType.simpleString()}, "
                                                    "fingerprint long"), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")),
                      "distinct-fingerprints")
    links = stored(fingerprint_links(distinct.select("fingerprint"), radius), "fingerprint-links")
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = (connected_components(linked, links).withColumnRenamed("node", "fingerprint")
              .join(distinct, "fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("smallest"))
    known = groups.join(smallest, "component").select("fingerprint", "smallest")
    classes = stored(distinct.join(known, "fingerprint", "left").select(
        "fingerprint", "n", F.coalesce("smallest", "first_id").alias("component_id")), "fingerprint-classes")

    # Fewer than FREQUENT fingerprints can each have more than that share of all rows.
    total = distinct.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(classes.where(F.col("n") * FREQUENT > total).drop("n"))
    by_lookup = rows.join(frequent, "fingerprint")
    by_shuffle = (rows.join(frequent.select("fingerprint"), "fingerprint", "left_anti")
                  .join(classes.where(F.col("n") * FREQUENT <= total).drop("n"), "fingerprint"))
    return by_lookup.unionByName(by_shuffle).select("doc_id", _hex(F.col("fingerprint")).alias("fingerprint"),
                                                    "component_id")
