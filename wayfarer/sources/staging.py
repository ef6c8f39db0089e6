"""Extract every source table once and stage it unchanged as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfarer.sources.schemas import require_columns
from wayfarer.sources.warehouse import publish_tables


def stage_sources(spark: SparkSession, sources: dict[str, DataFrame], staging: str,
                  protected: tuple[str, ...] = ()) -> DataFrame:
    """Validate all sources, then write each to ``staging/<name>``, replacing
    the previous staging; returns ``(table_name, row_count)`` of the staged
    copies.

    Each source is read by exactly one write job; nothing is written when
    any source lacks a required column.  Values, NaN, nulls, names and types
    pass through unchanged.
    """
    require_columns(sources)
    return publish_tables(spark, sources, staging, protected=protected)


def read_staged(spark: SparkSession, staging: str, names) -> dict[str, DataFrame]:
    """The staged copies, for the refresh jobs."""
    return {n: spark.read.parquet(f"{staging.rstrip('/')}/{n}") for n in names}


def _staged_counts_sql() -> str:
    from wayfarer.sources.tables import SOURCE_TABLES
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
        for t in SOURCE_TABLES)


STAGED_SOURCE_COUNTS_SQL = _staged_counts_sql()
