"""Required columns of each source table, and the check against them.

Each source must hold at least these columns; extra columns pass through.
Keys (``id`` and ``*_id``) may be any integer or string type, since they are
only compared; timestamps may carry a zone or not.  Other columns must have
the listed type: text, a 64-bit integer, a 32-bit one (position), or double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

KEY, TEXT, INTEGER, POSITION, DOUBLE, TIMESTAMP = "key", "text", "integer", "position", "double", "timestamp"

_AUDIT = [("created_at", TIMESTAMP), ("updated_at", TIMESTAMP), ("deleted_at", TIMESTAMP)]

# Required columns per source table, in table order.
REQUIRED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "categories": [("id", KEY), ("name", TEXT), ("url", TEXT)] + _AUDIT,
    "facilities": [("id", KEY), ("name", TEXT), ("url", TEXT)],
    "provinces": [("id", KEY), ("name", TEXT), ("url", TEXT)],
    "cities": [("id", KEY), ("province_id", KEY), ("name", TEXT)],
    "subdistricts": [("id", KEY), ("city_id", KEY), ("name", TEXT)],
    "destinations": [("id", KEY), ("category_id", KEY), ("name", TEXT),
                     ("description", TEXT), ("open_time", TEXT), ("close_time", TEXT),
                     ("entry_price", INTEGER), ("longitude", DOUBLE),
                     ("latitude", DOUBLE), ("visit_count", INTEGER)] + _AUDIT,
    "destination_addresses": [("id", KEY), ("destination_id", KEY), ("province_id", KEY),
                              ("city_id", KEY), ("subdistrict_id", KEY),
                              ("street_name", TEXT), ("postal_code", TEXT)],
    "destination_facilities": [("id", KEY), ("destination_id", KEY), ("facility_id", KEY)],
    "destination_media": [("id", KEY), ("destination_id", KEY), ("type", TEXT),
                          ("url", TEXT)] + _AUDIT,
    "users": [("id", KEY), ("email", TEXT), ("username", TEXT), ("fullname", TEXT),
              ("phone_number", TEXT), ("gender", TEXT), ("city", TEXT),
              ("province", TEXT)] + _AUDIT,
    "routes": [("id", KEY), ("user_id", KEY), ("name", TEXT), ("start_longitude", DOUBLE),
               ("start_latitude", DOUBLE), ("price", DOUBLE)] + _AUDIT,
    "route_details": [("id", KEY), ("route_id", KEY), ("destination_id", KEY),
                      ("longitude", DOUBLE), ("latitude", DOUBLE), ("duration", INTEGER),
                      ("order", POSITION), ("visit_start", TEXT), ("visit_end", TEXT)] + _AUDIT,
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_ACCEPTS = {
    KEY: _INTEGRAL + (T.StringType,),
    TEXT: (T.StringType, T.VarcharType, T.CharType),
    INTEGER: (T.LongType,),
    POSITION: (T.IntegerType,),
    DOUBLE: (T.DoubleType,),
    TIMESTAMP: (T.TimestampType, T.TimestampNTZType),
}

PROBLEM_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("problem", T.StringType(), False),
    T.StructField("found_type", T.StringType(), True),
])


class SchemaError(ValueError):
    """Raised when a source lacks a required column or has the wrong type."""


def schema_problems(name: str, schema: T.StructType) -> list[tuple[str, str, str, str | None]]:
    """Missing or mistyped required columns of one table; names match exactly."""
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for column, kind in REQUIRED_COLUMNS[name]:
        found = fields.get(column)
        if found is None:
            problems.append((name, column, "missing", None))
        elif not isinstance(found, _ACCEPTS[kind]):
            problems.append((name, column, "type", found.simpleString()))
    return problems


def validate_sources(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """One row per required column that is missing or has an incompatible type.

    Only schemas are inspected; no data is read.  An empty result means every
    job may run.
    """
    rows = [p for name, df in sources.items() for p in schema_problems(name, df.schema)]
    return spark.createDataFrame(rows, PROBLEM_SCHEMA)


def require_columns(sources: dict[str, DataFrame]) -> None:
    """Fail before any work when a source does not hold its required columns."""
    problems = [p for name, df in sources.items() for p in schema_problems(name, df.schema)]
    if problems:
        listed = ", ".join(f"{t}.{c} ({p}{': ' + f if f else ''})" for t, c, p, f in problems)
        raise SchemaError(f"source tables do not match their required columns: {listed}")


def _schema_problems_sql() -> str:
    accepts = {
        KEY: ("TINYINT", "SMALLINT", "INTEGER", "BIGINT", "VARCHAR"),
        TEXT: ("VARCHAR",),
        INTEGER: ("BIGINT",),
        POSITION: ("INTEGER",),
        DOUBLE: ("DOUBLE",),
        TIMESTAMP: ("TIMESTAMP", "TIMESTAMP WITH TIME ZONE"),
    }
    spark_names = {"TINYINT": "tinyint", "SMALLINT": "smallint", "INTEGER": "int", "BIGINT": "bigint",
                   "VARCHAR": "string", "FLOAT": "float", "DOUBLE": "double", "BOOLEAN": "boolean",
                   "DATE": "date", "TIMESTAMP": "timestamp_ntz", "TIMESTAMP WITH TIME ZONE": "timestamp"}
    req = ",\n    ".join(f"('{t}', '{c}', '{k}')" for t, cols in REQUIRED_COLUMNS.items() for c, k in cols)
    ok = " OR ".join(f"(r.kind = '{k}' AND c.data_type IN ({', '.join(repr(x) for x in v)}))"
                     for k, v in accepts.items())
    names = " ".join(f"WHEN '{d}' THEN '{s}'" for d, s in spark_names.items())
    return f"""
WITH req(table_name, column_name, kind) AS (VALUES
    {req}
), c AS (SELECT table_name, column_name, data_type FROM information_schema.columns)
SELECT r.table_name, r.column_name,
       CASE WHEN c.column_name IS NULL THEN 'missing' ELSE 'type' END AS problem,
       CASE c.data_type {names} ELSE lower(c.data_type) END AS found_type
FROM req r LEFT JOIN c ON c.table_name = r.table_name AND c.column_name = r.column_name
WHERE c.column_name IS NULL OR NOT ({ok})
"""


SOURCE_SCHEMA_PROBLEMS_SQL = _schema_problems_sql()
