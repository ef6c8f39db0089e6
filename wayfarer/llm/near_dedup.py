"""Near-duplicate documents: groups of texts that share most of their wording.

A text is the set of its word shingles, and two texts are linked when their
sets overlap by at least the threshold.  MinHash samples grouped in bands
propose pairs, odd sketches (Mitzenmacher, Pagh and Pham, 2014) discard most
false ones without the sets, and the sets themselves decide.  A second bitmap,
folded from the whole set, never differs in more bits than the sets differ in
shingles, so it rules out most near misses among short texts for certain.

Texts with equal sets are one candidate.  Within a band's bucket every text is
compared with the most central one, which links a large group of copies in
linear time.  Only texts that this leaves in another group than the bucket's
centre are then compared with the rest, so no link between groups is lost and
no group is ever expanded into all of its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import in_slices, stored
from wayfarer.operators.graph import connected_components

WORDS = 5
PERCENT = 80

# Two texts that agree in 80 % of their shingles share no band with a
# probability of (1 - 0.8 ** 4) ** 32, less than 1 in 10 million.
BANDS, ROWS = 32, 4
SAMPLES = 256  # the bands take the first half, the sketches all
SKETCH_BITS = 1024


def most_bits(similarity: float, missed: float = 1e-7) -> int:
    """The number of bits in which two sketches may differ at this similarity.

    More differ with a probability below ``missed``.  Each sample that differs
    flips two random bits, so the number of odd positions is a random walk.
    """
    differ = np.array([math.comb(SAMPLES, d) * (1 - similarity) ** d * similarity ** (SAMPLES - d)
                       for d in range(SAMPLES + 1)])
    odd, total, k = np.zeros(SKETCH_BITS + 1), np.zeros(SKETCH_BITS + 1), np.arange(SKETCH_BITS + 1)
    odd[0] = 1
    for share in differ:
        total += share * odd
        for _ in range(2):
            up, down = odd * (1 - k / SKETCH_BITS), odd * k / SKETCH_BITS
            odd = np.concatenate([[0], up[:-1]]) + np.concatenate([down[1:], [0]])
    return int(np.flatnonzero(total[::-1].cumsum()[::-1] >= missed)[-1])


_random = np.random.default_rng(20240101)
_FACTORS = (_random.integers(0, 1 << 31, SAMPLES, dtype=np.uint32) * 2 + 1)[:, None]
_SHIFTS = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)[:, None]
_PLACES = _random.integers(0, 1 << 32, SAMPLES, dtype=np.uint32)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``words`` words.

    A-Z are lower-cased and words are cut at ASCII white space.  A text of
    fewer words is a single shingle, and one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    n = min(words, len(found))
    runs = np.full(len(found) - n + 1, n, np.uint64)
    for i in range(n):
        runs = (runs * _STEP + hashes[i:len(found) - n + 1 + i])
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def min_hashes(runs: np.ndarray) -> np.ndarray:
    """The smallest of each permutation's values over the set."""
    short = (runs ^ runs >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(SAMPLES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(lowest, (short[i:i + 4096] * _FACTORS + _SHIFTS).min(1), out=lowest)
    return lowest


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of samples."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in samples[:BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = keys * _STEP + column
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """A bitmap of which positions an odd number of samples fall on."""
    place = (samples ^ _PLACES) * np.uint32(0x85EBCA6B)
    place = (place ^ place >> np.uint32(16)) % np.uint32(SKETCH_BITS)
    odd = np.bincount(place, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def parity(runs: np.ndarray) -> np.ndarray:
    """A bitmap of which positions an odd number of the set's shingles fall on."""
    place = (runs * _STEP >> np.uint64(32)).astype(np.int64) % SKETCH_BITS
    odd = np.bincount(place, minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


SIGNATURES = ("doc_id long, n_shingles long, same string, bands array<long>, sketch array<long>, "
              "parity array<long>")
SETS = "doc_id long, shingles array<long>"


def _signatures(words: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            n, same, bands, sketches, parities = [], [], [], [], []
            for text in batch.column(1):
                runs = shingles(text.as_py(), words)
                n.append(len(runs))
                same.append(xxhash.xxh3_128_hexdigest(runs.tobytes()) if len(runs) else None)
                samples = min_hashes(runs) if len(runs) else None
                bands.append(None if samples is None else band_keys(samples))
                sketches.append(None if samples is None else odd_sketch(samples))
                parities.append(None if samples is None else parity(runs))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(same, pa.string()), pa.array(bands, longs),
                 pa.array(sketches, longs), pa.array(parities, longs)],
                ["doc_id", "n_shingles", "same", "bands", "sketch", "parity"])

    return compute


def _sets(words: int):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([shingles(text.as_py(), words).view(np.int64) for text in batch.column(1)],
                                           pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return compute


def _bits_apart(a: Column, b: Column) -> Column:
    bits = [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(SKETCH_BITS // 64)]
    return sum(bits[1:], bits[0])


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether the bitmaps of two texts allow that they are linked."""
    differ = _bits_apart(F.col(f"{a}.parity"), F.col(f"{b}.parity"))
    return (((100 + percent) * differ <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n")))
            & (_bits_apart(F.col(f"{a}.sketch"), F.col(f"{b}.sketch")) <= F.lit(most_bits(PERCENT / 100))))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole sets overlap enough."""
    with_a = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
    both = with_a.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (both.withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * (F.size("set_a") + F.size("set_b") - F.col("shared")))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _could_overlap(a: str, b: str, percent: int) -> Column:
    """Whether two sets can reach the threshold, from their sizes and the
    number of shingles each has that the other cannot have."""
    most = F.least(F.col(f"{a}.n") - F.col(f"{a}.alone"), F.col(f"{b}.n") - F.col(f"{b}.alone"))
    return (100 + percent) * most >= percent * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document.

    Documents are linked when ``100 * shared >= percent * union`` of their
    sets of distinct ``words``-word shingles; ``component_id`` is the smallest
    id that links lead to, and the document with that id is kept.  A document
    without words is linked with nothing.  ``percent`` must be 80 or more,
    which the bands are made for.  Ids must be unique.
    """
    if percent < PERCENT:
        raise ValueError(f"bands are made for {PERCENT} percent or more")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signatures = stored(texts.mapInArrow(_signatures(words), SIGNATURES), "signatures")

    # Equal sets are one candidate, the smallest id among them.
    first = signatures.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("doc_id"))
    distinct = signatures.join(first.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi")
    keys = distinct.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    buckets = stored(keys.join(shared, "key"), "buckets")
    # A text most others were made from lies in the largest buckets.
    central = buckets.groupBy("doc_id").agg(F.sum("size").alias("weight"))
    centres = (buckets.join(central, "doc_id").groupBy("key")
               .agg(F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("top"))
               .select("key", (-F.col("top.id")).alias("centre")))
    placed = stored(buckets.join(centres, "key"), "centres")

    sketches = distinct.select("doc_id", "sketch", "parity", "bands", F.col("n_shingles").alias("n"))
    involved = placed.select("doc_id").distinct()
    sets = stored(texts.join(involved.hint("shuffle_hash"), "doc_id", "left_semi").select("doc_id", "text")
                  .mapInArrow(_sets(words), SETS), "shingle-sets")

    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.struct("sketch", "parity", "n").alias(f"of_{name}"))

    to_centre = (placed.where("doc_id != centre").select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))
                 .distinct().join(side("a"), "a").join(side("b"), "b")
                 .where(_alike("of_a", "of_b", percent)).select("a", "b"))
    links = stored(_linked(to_centre, sets, percent), "links")
    nodes = first.select(F.col("doc_id").alias("node"))
    groups = stored(connected_components(involved.withColumnRenamed("doc_id", "node"), links), "groups").select(
        F.col("node").alias("doc_id"), "component")

    # Texts outside the group of their bucket's centre meet the others.
    members = (placed.join(groups, "doc_id")
               .join(groups.select(F.col("doc_id").alias("centre"), F.col("component").alias("main")), "centre")
               .withColumn("outside", F.col("component") != F.col("main")))
    open_keys = members.where("outside").groupBy("key").agg(F.count(F.lit(1)).alias("n_outside"))
    members = members.join(open_keys, "key").select("key", "band", "doc_id", "centre", "component", "outside")
    members = stored(members.join(sketches, "doc_id"), "members")
    # Shingles that no other text here has cannot be shared in any of its pairs.
    open_sets = sets.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    alone = (open_sets.select("doc_id", F.explode("shingles").alias("shingle"))
             .groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"))
             .where("n = 1").groupBy("doc_id").agg(F.count(F.lit(1)).alias("alone")))
    members = stored(members.join(alone, "doc_id", "left").withColumn("alone", F.coalesce("alone", F.lit(0))),
                     "open-members")
    # In a bucket, a text that cannot even reach the smallest set is settled.
    smallest = members.groupBy("key").agg(F.min("n").alias("least"))
    members = members.join(smallest, "key").withColumn("seeks", F.col("outside") & (
        (100 + percent) * (F.col("n") - F.col("alone")) >= percent * (F.col("n") + F.col("least"))))
    seekers = members.where("seeks")
    # A pair counts in the first bucket that holds both; keys differ between bands.
    a, b = seekers.alias("a"), members.alias("b")
    earlier = [F.slice(f"{x}.bands", F.lit(1), F.col("a.band")) for x in "ab"]
    across = (a.join(b, F.col("a.key") == F.col("b.key"))
              .where((F.col("a.component") != F.col("b.component")) & (F.col("b.doc_id") != F.col("a.centre"))
                     & (~F.col("b.seeks") | (F.col("a.doc_id") < F.col("b.doc_id")))
                     & _could_overlap("a", "b", percent)
                     & _alike("a", "b", percent)
                     & ~F.arrays_overlap(*earlier))
              .select(F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct())
    more = stored(_linked(across, sets, percent), "links-across")
    joined = connected_components(nodes, links.unionByName(more)).select(
        F.col("node").alias("first_id"), "component")

    of_same = first.select("same", F.col("doc_id").alias("first_id")).join(joined, "first_id").select("same", "component")
    return (signatures.select("doc_id", "n_shingles", "same").join(of_same, "same", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                            id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates; all columns stay.

    Rows are told apart by id and text, so ids may repeat or be null.  Rows that
    repeat both stay or go together.
    """
    rows = docs.withColumn("__row", F.xxhash64(id_col, text_col))
    dropped = near_duplicates(rows, words, percent, "__row", text_col).where(~F.col("kept")).select(
        F.col("doc_id").alias("__row"))
    return rows.join(dropped.hint("shuffle_hash"), "__row", "left_anti").select(docs.columns)
