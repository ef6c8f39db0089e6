"""Small relational operators whose semantics differ from Spark's defaults."""

import datetime as dt

import pytest

from wayfarer.functions.dates import parse_timestamp
from wayfarer.operators.relational import (constant_columns, drop_columns, equality_flag,
                                           join_with_suffixes, rows_in_use, sort_nulls_last,
                                           union_by_name, with_group_count)


def test_drop_columns_is_strict(spark):
    df = spark.createDataFrame([(1, "a")], "id bigint, Name string")
    assert drop_columns(df, ["Name"]).columns == ["id"]
    with pytest.raises(KeyError):
        drop_columns(df, ["name"])


def test_join_with_suffixes_keeps_both_keys(spark):
    left = spark.createDataFrame([(1, "x", 7), (2, "y", 8)], "id bigint, name string, city_id bigint")
    right = spark.createDataFrame([(7, "Bandung"), (7, "Copy")], "id bigint, name string")
    out = join_with_suffixes(left, right, "city_id", "id", "left", ("_dest", "_city"))
    assert out.columns == ["id_dest", "name_dest", "city_id", "id_city", "name_city"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1, "x", 7, 7, "Bandung"), (1, "x", 7, 7, "Copy"), (2, "y", 8, None, None)], key=str)
    clashing = spark.createDataFrame([(1, 2)], "id bigint, id_x bigint")
    with pytest.raises(ValueError):
        join_with_suffixes(clashing, spark.createDataFrame([(1,)], "id bigint"), "id", "id")


def test_rows_in_use_and_group_count(spark):
    lookup = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, name string")
    bridge = spark.createDataFrame([(1,), (1,), (None,), (9,), (3,)], "ref bigint")
    assert sorted(r["id"] for r in rows_in_use(lookup, "id", bridge, "ref").collect()) == [1, 3]
    counted = with_group_count(bridge, "ref", "n")
    assert sorted((r["ref"] or 0, r["n"]) for r in counted.collect()) == [
        (0, 1), (1, 2), (1, 2), (3, 1), (9, 1)]


def test_flags_constants_sort_and_union(spark):
    df = spark.createDataFrame([(3, "video"), (None, "Video"), (1, None)], "k bigint, type string")
    assert [r["f"] for r in df.select(equality_flag("type", "video").alias("f")).collect()] == [1, 0, 0]
    assert constant_columns(df, {"user_count": 1}).schema["user_count"].dataType.simpleString() == "bigint"
    assert [r["k"] for r in sort_nulls_last(df, "k").collect()] == [1, 3, None]
    a = spark.createDataFrame([("x", "1")], "name string, price string")
    b = spark.createDataFrame([("2", "y")], "price string, name string")
    c = spark.createDataFrame([("x", "Ubud")], "name string, city string")
    out = union_by_name([a, b, c])
    assert out.columns == ["name", "price", "city"]
    assert [tuple(r) for r in out.collect()] == [("x", "1", None), ("y", "2", None), ("x", None, "Ubud")]


def test_parse_timestamp(spark):
    df = spark.createDataFrame([("2024-06-01",), ("2024-06-01T10:11:12",), (None,)], "s string")
    assert [r[0] for r in df.select(parse_timestamp("s")).collect()] == [
        dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1, 10, 11, 12), None]
    bad = spark.createDataFrame([("08:00",), ("40115",), ("2024-02-30",)], "s string")
    assert [r[0] for r in bad.select(parse_timestamp("s", strict=False)).collect()] == [None, None, None]
    with pytest.raises(Exception):
        bad.select(parse_timestamp("s")).collect()
