"""Every version of a dimension's rows, with the time in which it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.functions.dates import wall_time_literal
from wayfarer.sources.run_log import finish_run, finished_runs, read_runs


def _schema(snapshot: DataFrame) -> str:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in snapshot.schema)
    return f"{columns}, valid_from timestamp_ntz, valid_to timestamp_ntz"


def merge_snapshot(spark: SparkSession, state: str, snapshot: DataFrame, taken_at: dt.datetime,
                   key: str = "id") -> DataFrame:
    """Add a whole snapshot of a dimension to its stored history; return that.

    A version starts with the snapshot that first shows it and ends with the one
    in which the row has another value or is gone; ``valid_to`` is null while it
    lasts.  A row that comes back starts a new version, whatever its values.
    Nulls equal each other, and so do NaNs.  Snapshots come in the order of
    their times; one that was merged already changes nothing, and an older one
    is refused.  ``key`` is unique and never null within a snapshot.

    Ended versions are written once.  Each run also writes the lasting ones, and
    only those of the last run are read.
    """
    runs = finished_runs(spark, state)
    versions = _schema(snapshot)
    last = read_runs(spark, runs[-1:], "taken", "taken_at timestamp_ntz").first()
    if last is not None and taken_at < last[0]:
        raise ValueError(f"a snapshot of {last[0]} is merged already; {taken_at} is older")
    if last is None or taken_at > last[0]:
        now = wall_time_literal(taken_at)
        columns = [c for c in snapshot.columns]
        old = read_runs(spark, runs[-1:], "lasting", versions).select(
            F.col(key).alias("__key"), F.struct(*columns).alias("__old"), F.col("valid_from").alias("__since"))
        both = (snapshot.select(F.col(key).alias("__key"), F.struct(*columns).alias("__new"))
                .join(old, "__key", "full_outer"))
        same = F.col("__old").eqNullSafe(F.col("__new"))
        started = F.when(same, F.col("__since")).otherwise(now).alias("valid_from")
        never = F.lit(None).cast("timestamp_ntz").alias("valid_to")
        finish_run(spark, state, runs[-1][0] + 1 if runs else 1, {
            "lasting": both.where("__new is not null").select("__new.*", started, never),
            "ended": both.where(F.col("__old").isNotNull() & ~same).select(
                "__old.*", F.col("__since").alias("valid_from"), now.alias("valid_to")),
            "taken": spark.range(1).select(now.alias("taken_at"))})
        runs = finished_runs(spark, state)
    return read_runs(spark, runs, "ended", versions).unionByName(read_runs(spark, runs[-1:], "lasting", versions))
