"""What a refresh would change in the warehouse, told before it replaces anything."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.sources.warehouse import path_exists, publish_tables, table_location

CHANGES = "table_name string, old_rows bigint, new_rows bigint, removed_rows bigint, added_rows bigint"


class RefreshRejected(RuntimeError):
    """The changes were not accepted; every published table is as it was."""


def _counted(rows: DataFrame, old: int, new: int) -> DataFrame:
    return rows.withColumns({"__old": F.lit(old), "__new": F.lit(new)})


def table_changes(name: str, old: DataFrame | None, new: DataFrame) -> DataFrame:
    """One row with the row counts of both versions of a table and the rows that
    only one of them has.

    Rows are equal if all columns are; null equals null and NaN equals NaN.
    Each row pairs with one other at most.  Without an earlier version, or if
    columns or their types changed, no row has an equal one.
    """
    def typed(df: DataFrame) -> list:
        return [(f.name, f.dataType) for f in df.schema]

    if old is None:
        both = _counted(new, 0, 1).select("__old", "__new")
    elif typed(old) != typed(new):
        both = _counted(old, 1, 0).select("__old", "__new").unionByName(_counted(new, 0, 1).select("__old", "__new"))
    else:
        # One grouping of both versions; repeated rows are summed up before the shuffle.
        both = (_counted(old, 1, 0).unionByName(_counted(new, 0, 1)).groupBy(*new.columns)
                .agg(F.sum("__old").alias("__old"), F.sum("__new").alias("__new")))

    def total(c) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    surplus = F.col("__old") - F.col("__new")
    return both.agg(total("__old").alias("old_rows"), total("__new").alias("new_rows"),
                    total(F.greatest(surplus, F.lit(0))).alias("removed_rows"),
                    total(F.greatest(-surplus, F.lit(0))).alias("added_rows")
                    ).select(F.lit(name).alias("table_name"), "*")


def publish_reviewed(spark: SparkSession, tables: dict[str, DataFrame], warehouse: str, report: str,
                     accept: Callable[[DataFrame], bool] = lambda changes: True,
                     protected: tuple[str, ...] = ()) -> DataFrame:
    """Publish ``tables`` after writing to ``report`` what that changes.

    The new tables are computed once, compared as stored with the published
    ones, and moved into place only if ``accept`` returns true for the report;
    otherwise ``RefreshRejected`` is raised.  Returns the report, one row per
    table: ``(table_name, old_rows, new_rows, removed_rows, added_rows)``.
    """
    def review(written: dict[str, str]) -> None:
        parts = []
        for name, path in written.items():
            published = table_location(warehouse, name)
            old = spark.read.parquet(published) if path_exists(spark, published) else None
            parts.append(table_changes(name, old, spark.read.parquet(path)))
        reduce(DataFrame.unionByName, parts).write.parquet(report)
        if not accept(spark.read.schema(CHANGES).parquet(report)):
            raise RefreshRejected(f"the changes listed in {report} were not accepted")

    publish_tables(spark, tables, warehouse, protected=protected, before_replacing=review)
    return spark.read.schema(CHANGES).parquet(report)
