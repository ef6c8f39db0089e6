"""Stored tables that grow by one folder for each finished run.

A run writes its rows into a folder of its own and then adds one line to the
list of finished runs.  Readers only see listed folders, so a run that stopped
half-way leaves nothing behind that counts and can simply be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wayfarer.sources.warehouse import path_exists


def finished_runs(spark: SparkSession, state: str) -> list[tuple[int, str]]:
    """Number and folder of each finished run that counts, the oldest first.

    Runs before the last one that replaced everything no longer count.
    """
    log = f"{state.rstrip('/')}/finished"
    if not path_exists(spark, log):
        return []
    runs = sorted(tuple(r) for r in spark.read.parquet(log).select("run", "folder", "whole").collect())
    first = max([run for run, _, whole in runs if whole], default=0)
    return [(run, folder) for run, folder, _ in runs if run >= first]


def read_runs(spark: SparkSession, runs: list[tuple[int, str]], table: str, schema: str) -> DataFrame:
    """The rows that ``runs`` wrote to ``table``; none if there are no runs."""
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{folder}/{table}" for _, folder in runs])


def finish_run(spark: SparkSession, state: str, run: int, tables: dict[str, DataFrame], whole: bool = False) -> None:
    """Write the rows of run number ``run`` and list it as finished.

    ``whole`` says that they stand for those of all earlier runs, too.
    """
    folder = f"{state.rstrip('/')}/runs/{run:08d}-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}")
    line = spark.createDataFrame([(run, folder, whole)], "run bigint, folder string, whole boolean")
    line.coalesce(1).write.mode("append").parquet(f"{state.rstrip('/')}/finished")
