"""Writing warehouse tables: whole-table replacement and run manifests."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_location(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def _file_system(spark: SparkSession, path: str):
    """The file system that ``path`` lies in, and the path as it knows it."""
    known = spark._jvm.org.apache.hadoop.fs.Path(path)
    return known.getFileSystem(spark._jsc.hadoopConfiguration()), known


def path_exists(spark: SparkSession, path: str) -> bool:
    system, known = _file_system(spark, path)
    return system.exists(known)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within its file system; ``target`` must not exist yet."""
    system, known = _file_system(spark, source)
    _, new = _file_system(spark, target)
    system.mkdirs(new.getParent())
    if system.exists(new) or not system.rename(known, new):
        raise OSError(f"cannot move {source} to {target}")


def replace_table(df: DataFrame, warehouse: str, name: str, fmt: str = "parquet") -> str:
    """Replace one warehouse table whole, rows and schema; returns its location.

    An overwrite of the same rows gives the same table, so a retried or
    restarted job can simply write again.
    """
    path = table_location(warehouse, name)
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def stored_counts(spark: SparkSession, locations: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """``(table_name, row_count)`` of tables as now stored, counted by Spark
    from the written files."""
    parts = [spark.read.format(fmt).load(path)
             .agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, path in locations.items()]
    return reduce(DataFrame.unionByName, parts)


def _plain_path(path: str) -> str:
    """A path without a trailing slash, and without a scheme if it is local."""
    return ("/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path).rstrip("/")


def source_files(frames: Iterable[DataFrame]) -> tuple[str, ...]:
    """The files that ``frames`` are read from, for ``protected``."""
    return tuple({path for df in frames for path in df.inputFiles()})


def check_targets(targets: Iterable[str], protected: Iterable[str]) -> None:
    """Refuse a target that lies in, over or above a protected location."""
    guarded = {_plain_path(path) for path in protected}
    for target in map(_plain_path, targets):
        for path in guarded:
            if target == path or target.startswith(path + "/") or path.startswith(target + "/"):
                raise ValueError(f"refusing to write {target}: it overlaps source location {path}")


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str,
                   fmt: str = "parquet", protected: tuple[str, ...] = (),
                   before_replacing: Callable[[dict[str, str]], None] | None = None) -> DataFrame:
    """Write every table, then put all of them in place; return the manifest.

    Tables are computed into a folder of this run within the warehouse, so an
    error in any of them leaves every stored table as it was.  The finished
    folders are then moved, which keeps their files and the order of their rows.
    A table that gives way is kept below ``_replaced-<run>`` in the warehouse,
    from where it can be put back; how long is up to the warehouse's retention.

    ``before_replacing`` is called with the location of each new table by name
    once all are written; an error in it, too, leaves every stored table alone.

    No table may be written over, into or above the files that the tables are
    read from, or the locations in ``protected``.
    """
    targets = {name: table_location(warehouse, name) for name in tables}
    check_targets(targets.values(), (*protected, *source_files(tables.values())))
    run = uuid.uuid4().hex
    new, old = table_location(warehouse, f"_new-{run}"), table_location(warehouse, f"_replaced-{run}")
    for name, df in tables.items():
        df.write.format(fmt).save(table_location(new, name))
    if before_replacing:
        before_replacing({name: table_location(new, name) for name in tables})
    for name, target in targets.items():
        replaced = path_exists(spark, target)
        if replaced:
            move_folder(spark, target, table_location(old, name))
        try:
            move_folder(spark, table_location(new, name), target)
        except Exception:
            if replaced:
                move_folder(spark, table_location(old, name), target)
            raise
        spark.catalog.refreshByPath(target)
    return stored_counts(spark, targets, fmt)
