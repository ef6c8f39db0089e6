"""Ordered sequences within a key (stops of a route, routes of a user),
without putting a whole key into one task.

Each key's rows are cut into buckets of a monotone bucket expression (a
stop's position, an hour of time).  Work inside a bucket is an ordinary
window; what crosses bucket boundaries is carried by a one-row-per-bucket
summary, which is small even for a key that holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.dates import wall_time_instant


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def previous_row(df: DataFrame, key: str, order_cols, bucket, cols, name: str = "prev",
                 copies_of: str | None = None) -> DataFrame:
    """Add ``name``: a struct of ``cols`` taken from the previous row of the
    same ``key`` in ``order_cols`` order, or null for a key's first row.

    ``bucket`` must not decrease along ``order_cols`` within a key.  With
    ``copies_of`` (a column that is part of ``order_cols`` and equal only on
    identical rows), repeated copies of a row are dropped on the way: copies
    sort next to each other, so this needs no shuffle of its own, and a
    copy carries the same values as the row it repeats.
    """
    order_cols = list(order_cols)
    cols = list(cols)
    rows = df.withColumn("__b", _c(bucket))
    payload = F.struct(*[F.col(c) for c in cols])
    ordering = F.struct(*[F.col(c) for c in order_cols])
    w_in = Window.partitionBy(key, "__b").orderBy(*order_cols)
    rows = rows.withColumn("__local", F.lag(payload).over(w_in))
    if copies_of is not None:
        rows = (rows.withColumn("__copy", F.lag(F.col(copies_of)).over(w_in) == F.col(copies_of))
                    .where(~F.coalesce(F.col("__copy"), F.lit(False))).drop("__copy"))
    last = (rows.groupBy(key, "__b")
                .agg(F.max_by(payload, ordering).alias("__last")))
    w_b = Window.partitionBy(key).orderBy("__b")
    carried = last.select(key, "__b", F.lag("__last").over(w_b).alias("__carry"))
    joined = rows.join(carried, [key, "__b"], "left")
    return (joined.withColumn(name, F.coalesce(F.col("__local"), F.col("__carry")))
                  .drop("__local", "__carry", "__b"))


def running_max(df: DataFrame, key: str, order_cols, bucket, value, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` over the rows of the same ``key`` up
    to and including this one, in ``order_cols`` order (nulls ignored)."""
    order_cols = list(order_cols)
    rows = df.withColumn("__b", _c(bucket)).withColumn("__v", _c(value))
    w_in = (Window.partitionBy(key, "__b").orderBy(*order_cols)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("__local", F.max("__v").over(w_in))
    per_bucket = rows.groupBy(key, "__b").agg(F.max("__v").alias("__bmax"))
    w_b = (Window.partitionBy(key).orderBy("__b")
                 .rowsBetween(Window.unboundedPreceding, -1))
    carried = per_bucket.select(key, "__b", F.max("__bmax").over(w_b).alias("__carry"))
    joined = rows.join(carried, [key, "__b"], "left")
    return (joined.withColumn(name, F.greatest(F.col("__local"), F.col("__carry")))
                  .drop("__local", "__carry", "__b", "__v"))


def sessionize(df: DataFrame, key: str, ts: str, gap_seconds: int, bucket, tie: str | None = None,
               name: str = "session_start") -> DataFrame:
    """Add ``name``: the start time of the session each row belongs to.

    Rows of one ``key`` in time order form a session while each ``ts`` is at
    most ``gap_seconds`` after the previous row's; a longer gap starts a new
    session, equal times continue it.  ``bucket`` (for example the hour of
    ``ts``) splits a busy key's rows across tasks.
    """
    order_cols = [ts] + ([tie] if tie else [])
    with_prev = previous_row(df, key, order_cols, bucket, [ts], "__p")
    gap = F.unix_micros(wall_time_instant(F.col(ts))) - F.unix_micros(wall_time_instant(F.col("__p")[ts]))
    starts = with_prev.withColumn(
        "__start", F.when(F.col("__p").isNull() | (gap > F.lit(gap_seconds * 1_000_000)), F.col(ts)))
    return running_max(starts.drop("__p"), key, order_cols, bucket, "__start", name).drop("__start")
