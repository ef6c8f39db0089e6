"""Packing pieces of text into as few fixed-length sequences as possible.

Minimum bin slack: each sequence takes the longest piece left and the
combination of further lengths that fills the rest best, found by a
subset-sum over a bitset.  Pieces of one length are interchangeable, so the
plan needs only the number of pieces of each length, at most ``capacity``
numbers however large the corpus is.  One plan entry stands for all sequences
with the same combination, and Spark hands the pieces their places.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wayfarer.llm.tables import stored

# Pieces of one length are numbered in groups of about this many, at least
# SPREAD of them, so that a very common length is no single task.
GROUP_ROWS = 200_000
SPREAD = 64


def _fullest(counts: dict[int, int], lengths: list[int], room: int) -> dict[int, int]:
    """The lengths, with multiplicity, whose sum comes closest to ``room``."""
    # reach[i]: bit s is set if the first i choices can sum to s.
    reach, choices, full = [1], [], (1 << room + 1) - 1
    for length in lengths:
        left, batch = min(counts[length], room // length), 1
        while left and not reach[-1] >> room & 1:  # batches of 1, 2, 4, ... give every multiple
            batch = min(batch, left)
            more = reach[-1] | reach[-1] << length * batch & full
            if more != reach[-1]:
                choices.append((length, batch))
                reach.append(more)
            left -= batch
            batch *= 2
        if reach[-1] >> room & 1:
            break
    total, used = reach[-1].bit_length() - 1, defaultdict(int)
    for i in range(len(choices) - 1, -1, -1):
        if not reach[i] >> total & 1:
            length, batch = choices[i]
            used[length] += batch
            total -= length * batch
    return used


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """``(how many sequences, {length: pieces in each})`` that place every piece."""
    counts = {length: n for length, n in counts.items() if n}
    plan = []
    lengths = sorted(counts, reverse=True)
    while lengths:
        longest = lengths[0]
        counts[longest] -= 1
        use = _fullest(counts, [x for x in lengths if counts[x] and x <= capacity - longest], capacity - longest)
        counts[longest] += 1
        use[longest] += 1
        times = min(counts[length] // n for length, n in use.items())
        plan.append((times, dict(use)))
        for length, n in use.items():
            counts[length] -= times * n
        lengths = [x for x in lengths if counts[x]]
    return plan


def _slots(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """By length, the ranges of piece ranks: first rank, pieces in each
    sequence, first sequence, offset of the first of them."""
    slots, taken, sequence = defaultdict(list), defaultdict(int), 0
    for times, use in plan:
        offset = 0
        for length, n in sorted(use.items(), reverse=True):
            slots[length].append((taken[length], n, sequence, offset))
            taken[length] += times * n
            offset += n * length
        sequence += times
    return {length: np.array(rows, np.int64) for length, rows in slots.items()}


def pack(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    Sequences hold at most ``capacity`` and are filled from 0 without gaps.
    Lengths must be whole numbers from 1 to ``capacity``; a null or other
    length fails.  All other columns stay; earlier ``sequence_id`` and
    ``offset`` columns are replaced.  Repeated rows are packed each, and an
    empty table stays empty.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    length = F.col(length_col)
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    if any(x is None or not 1 <= x <= capacity for x in counts):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(plan_sequences(counts, capacity)))

    # The rank of a piece among those of its length: ranks within a group,
    # and the sizes of the groups before it.
    groups = max(SPREAD, max(counts.values(), default=0) // GROUP_ROWS)
    others = [c for c in pieces.columns if pieces.schema[c].dataType.typeName() not in ("binary", "map", "variant")]
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64(*others), F.lit(groups)))
    before = Window.partitionBy(length_col).orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (dealt.groupBy(length_col, "__group").count()
             .select(length_col, "__group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__before")))
    within = Window.partitionBy(length_col, "__group").orderBy(*others)
    ranked = (dealt.withColumn("__nth", F.row_number().over(within)).join(sizes, [length_col, "__group"])
              .withColumn("__rank", F.col("__before") + F.col("__nth") - 1)
              .select(*pieces.columns, "__rank"))

    places = F.pandas_udf(_placer(slots), StructType([StructField("sequence_id", LongType()),
                                                      StructField("offset", LongType())]))
    return (ranked.withColumn("__place", places(length.cast("long"), F.col("__rank").cast("long")))
            .select(*pieces.columns, "__place.sequence_id", "__place.offset"))


def _placer(slots):
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for lengths, ranks in batches:
            sequence, offset = np.zeros(len(ranks), np.int64), np.zeros(len(ranks), np.int64)
            for length, rows in lengths.groupby(lengths).indices.items():
                ranges, rank = slots.value[length], ranks.to_numpy()[rows]
                first, n, base, at = ranges[np.searchsorted(ranges[:, 0], rank, "right") - 1].T
                sequence[rows] = base + (rank - first) // n
                offset[rows] = at + (rank - first) % n * length
            yield pd.DataFrame({"sequence_id": sequence, "offset": offset})

    place.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    return place
