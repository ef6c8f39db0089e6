"""Reading from and writing to the app's SQL database over JDBC.

Reads are split into parallel range queries on a numeric key so that no
single connection streams a whole table; tables with text keys take explicit
predicates instead.  Stage a JDBC source once (see ``staging``) before
several jobs use it, since Spark re-queries the database on every action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int = 1,
                    predicates: list[str] | None = None) -> DataFrame:
    """Every row and column of ``table``, read in parallel.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries (rows outside the bounds still land in the edge ranges);
    with ``predicates`` one query per predicate.  Timestamps without a zone
    arrive as ``timestamp_ntz``.
    """
    props = {"preferTimestampNTZ": "true", **properties}
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=props)
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def replace_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace a database table whole with ``df``'s rows and schema."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties)
