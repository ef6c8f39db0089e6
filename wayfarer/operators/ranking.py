"""Top-k with ties, split so that a large group never sorts in one task."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols, score: str, k: int, tie_salt: str,
                    salt_buckets: int = 64, rank_name: str = "rank") -> DataFrame:
    """Rows whose rank within their group is at most ``k``, ties kept.

    ``rank`` is 1 plus the number of rows of the group with a strictly larger
    ``score``.  Each group is cut into ``salt_buckets`` slices by a hash of
    ``tie_salt``; the best ``k`` rows of every slice hold the group's best
    ``k``, so the group's k-th largest score (its threshold) comes from at
    most ``k * salt_buckets`` rows.  Exactly the rows scoring at least the
    threshold have rank at most ``k``, so only the answer itself is ranked
    at the end, however large the group or however many rows tie at the
    edge.  With no ``group_cols`` the whole table is one group.
    """
    group_cols = list(group_cols)
    sliced = df.withColumn("__slice", F.xxhash64(F.col(tie_salt)) % salt_buckets)
    w_slice = Window.partitionBy(*group_cols, "__slice").orderBy(F.col(score).desc())
    best = (sliced.withColumn("__rn", F.row_number().over(w_slice))
                  .where(F.col("__rn") <= k).drop("__rn", "__slice"))
    w_group = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()).orderBy(
        F.col(score).desc())
    top = best.withColumn("__grn", F.row_number().over(w_group)).where(F.col("__grn") <= k)
    if group_cols:
        limits = top.groupBy(*[F.col(c).alias(f"__g_{c}") for c in group_cols]).agg(
            F.min(score).alias("__t"))
        cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(limits[f"__g_{c}"]) for c in group_cols])
        kept = (df.join(limits, cond).where(F.col(score) >= F.col("__t"))
                  .drop("__t", *[f"__g_{c}" for c in group_cols]))
    else:
        kept = df.where(F.col(score) >= top.agg(F.min(score)).scalar())
    return kept.withColumn(rank_name, F.rank().over(w_group)).where(F.col(rank_name) <= k)
