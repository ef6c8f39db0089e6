"""Relational helpers whose semantics differ from Spark's defaults.

Where Spark's own method already is the operator (``select``,
``withColumnsRenamed``, ``toDF``, ``join``, ``distinct``) call it directly;
the helpers here add what it lacks: strict column removal, pandas-style join
suffixes, lookup "in use" semi-joins, per-key counts that survive hot keys,
and a sort that keeps missing keys last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Remove the listed columns; an unknown name is an error.

    Spark's ``drop`` silently ignores unknown names and matches case
    insensitively; a warehouse table losing a column by a typo must fail
    instead.
    """
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"cannot drop unknown columns {missing}; have {df.columns}")
    return df.drop(*columns)


def constant_columns(df: DataFrame, values: dict) -> DataFrame:
    """Add constant measure columns, e.g. ``{"user_count": 1}`` as bigint."""
    return df.withColumns({name: F.lit(v).cast("bigint") if isinstance(v, int) else F.lit(v)
                           for name, v in values.items()})


def equality_flag(c, value) -> Column:
    """1 when ``c`` equals ``value`` exactly (case and blanks count), else 0.

    Null gives 0, where a plain boolean cast would give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def join_with_suffixes(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                       how: str = "inner", suffixes=("_x", "_y")) -> DataFrame:
    """Equi-join keeping both key columns; names present on both sides get a
    suffix, others keep their name (as pandas' ``merge`` does)."""
    overlap = set(left.columns) & set(right.columns)
    lmap = {c: c + suffixes[0] for c in overlap}
    rmap = {c: c + suffixes[1] for c in overlap}
    lcols = [lmap.get(c, c) for c in left.columns]
    rcols = [rmap.get(c, c) for c in right.columns]
    clash = set(lcols) & set(rcols)
    if clash or len(set(lcols + rcols)) != len(lcols) + len(rcols):
        raise ValueError(f"suffixed join would repeat column names: {sorted(clash)}")
    left2 = left.toDF(*lcols)
    right2 = right.toDF(*rcols)
    return left2.join(right2, left2[lmap.get(left_on, left_on)] == right2[rmap.get(right_on, right_on)], how)


def rows_in_use(lookup: DataFrame, lookup_key: str, bridge: DataFrame, bridge_key: str) -> DataFrame:
    """Lookup rows referenced by at least one bridge row, each once.

    A left semi join never multiplies lookup rows, so no fan-out has to be
    removed again; a null or unknown reference contributes nothing.
    """
    used = bridge.select(F.col(bridge_key).alias("__ref")).where(F.col("__ref").isNotNull())
    return lookup.join(used, lookup[lookup_key] == used["__ref"], "left_semi").distinct()


def with_group_count(df: DataFrame, key: str, name: str, counted: str | None = None) -> DataFrame:
    """Put the number of rows (or of non-null ``counted`` values) sharing ``key``
    on every row; rows with a null key count as one group.

    Counted with a partial aggregate and joined back, rather than a window,
    so a key holding a large share of the rows is combined map-side and its
    join partition can be split by adaptive skew handling instead of landing
    whole in one task.
    """
    measure = F.count(F.lit(1)) if counted is None else F.count(F.col(counted))
    counts = df.groupBy(F.col(key).alias("__k")).agg(measure.alias(name))
    # Null keys form one group, as in the grouping; the null-safe join keeps them.
    return (df.join(counts, df[key].eqNullSafe(counts["__k"]), "left").drop("__k")
              .withColumn(name, F.coalesce(F.col(name), F.lit(0))))


def sort_nulls_last(df: DataFrame, key: str) -> DataFrame:
    """Ascending sort with missing keys last; ties in no promised order."""
    return df.orderBy(F.col(key).asc_nulls_last())


def distinct_sorted(df: DataFrame, key: str, *split: str) -> DataFrame:
    """Distinct rows, globally sorted by ``key`` with one exchange.

    Range partitioning already places equal rows together, so the distinct
    aggregate needs no second shuffle and a per-partition sort finishes the
    global order.  Ranges may also cut within a key, along the ``split``
    columns, so one key's rows need not fit one task.
    """
    return (df.repartitionByRange(*[F.col(c).asc_nulls_last() for c in (key, *split)])
              .distinct()
              .sortWithinPartitions(F.col(key).asc_nulls_last()))


def union_by_name(frames) -> DataFrame:
    """Append frames aligning columns by name; absent columns become null and
    repeated rows stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
