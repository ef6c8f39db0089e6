"""Hand-worked cases for the two star schemas, cleaning and hand-off formats."""

import datetime as dt

from pyspark.sql import functions as F

from wayfarer.operators.cleaning import format_timestamps, normalize_datetime_text, normalize_missing
from wayfarer.plans import dashboard, destination_star as ds, route_star as rs

AUDIT = "created_at timestamp_ntz, updated_at timestamp_ntz, deleted_at timestamp_ntz"
T0 = dt.datetime(2024, 1, 1)


def _df(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def destination_sources(spark):
    categories = _df(spark, [(1, "Nature", "n", T0, T0, None), (2, "History", "h", T0, T0, T0)],
                     f"id bigint, name string, url string, {AUDIT}")
    destinations = _df(spark, [
        (10, 1, "A", 5000, 3), (11, 2, "B", 2000, None), (12, 1, "C", 100, 1), (13, 9, "D", 100, 1)],
        "id bigint, category_id bigint, name string, entry_price bigint, visit_count bigint")
    media = _df(spark, [(100, 10, "video"), (101, 10, "image"), (102, 11, None), (103, 13, "video"),
                        (104, 10, "Video"), (105, 10, "video ")],
                "id bigint, destination_id bigint, type string")
    facilities = _df(spark, [(1, "Parking", "p"), (2, "Toilet", "t"), (3, "Unused", "u")],
                     "id bigint, name string, url string")
    links = _df(spark, [(1, 10, 1), (2, 10, 2), (3, 10, 2), (4, 99, 1), (5, 10, None)],
                "id bigint, destination_id bigint, facility_id bigint")
    addresses = _df(spark, [(500, 10, 1, 1, 1), (501, 12, 1, 9, 1), (502, 11, None, 1, 1)],
                    "id bigint, destination_id bigint, province_id bigint, city_id bigint, subdistrict_id bigint")
    return categories, destinations, media, facilities, links, addresses


def test_destination_fact(spark):
    categories, destinations, media, facilities, links, addresses = destination_sources(spark)
    fact = ds.destination_fact(destinations, categories, media, links, addresses)
    got = [tuple(r) for r in fact.collect()]
    assert [r[0] for r in got] == sorted(r[0] for r in got)
    assert sorted(got, key=lambda r: tuple(-1 if x is None else x for x in r)) == sorted([
        (10, 1, 100, 1, 500, 1, 15000), (10, 1, 100, 2, 500, 1, 15000), (10, 1, 100, None, 500, 1, 15000),
        (10, 1, 101, 1, 500, 0, 15000), (10, 1, 101, 2, 500, 0, 15000), (10, 1, 101, None, 500, 0, 15000),
        (10, 1, 104, 1, 500, 0, 15000), (10, 1, 104, 2, 500, 0, 15000), (10, 1, 104, None, 500, 0, 15000),
        (10, 1, 105, 1, 500, 0, 15000), (10, 1, 105, 2, 500, 0, 15000), (10, 1, 105, None, 500, 0, 15000),
        (11, 2, 102, None, 502, 0, None)], key=lambda r: tuple(-1 if x is None else x for x in r))
    # Destination 12 has no media and 13 no known category.
    videos = dashboard.total_video_content(destinations, categories, media).first()[0]
    assert videos == 1
    by_cat = {r["category_id"]: r["total_destinations"]
              for r in dashboard.destinations_by_category(destinations, categories, media).collect()}
    assert by_cat == {1: 1, 2: 1}


def test_destination_dimensions(spark):
    categories, destinations, media, facilities, links, addresses = destination_sources(spark)
    assert sorted(tuple(r) for r in ds.dim_facilities(links, facilities).collect()) == [
        (1, "Parking", "p"), (2, "Toilet", "t")]
    provinces = _df(spark, [(1, "P")], "id bigint, name string")
    cities = _df(spark, [(1, "C")], "id bigint, name string")
    subs = _df(spark, [(1, "S")], "id bigint, name string")
    addr = addresses.withColumns({"street_name": F.lit(" Jl. X "), "postal_code": F.lit(" 40115")})
    got = [tuple(r) for r in ds.dim_address(addr, provinces, cities, subs).collect()]
    assert got == [(500, "P", "C", "S", " Jl. X ", " 40115")]
    assert ds.dim_categories(categories).columns == ["id", "name"]


def test_route_fact_and_users(spark):
    users = _df(spark, [(1, "a", dt.datetime(2024, 5, 31, 23, 59, 59)), (2, "b", dt.datetime(2024, 8, 1, 7)),
                        (3, "c", None)], "id bigint, username string, created_at timestamp_ntz")
    for c in ["email", "fullname", "phone_number", "gender", "city", "province"]:
        users = users.withColumn(c, F.lit(None).cast("string"))
    routes = _df(spark, [(20, 1, "R20", 10.0), (21, 2, "R21", float("nan")), (22, 9, "R22", 1.0)],
                 "id bigint, user_id bigint, name string, price double")
    details = _df(spark, [(200, 20, 10), (201, 20, 10), (202, 20, 11), (203, 20, 99), (204, 22, 10),
                          (200, 20, 10)], "id bigint, route_id bigint, destination_id bigint")
    destinations = _df(spark, [(10,), (11,)], "id bigint")
    fact = sorted(tuple(r) for r in rs.routes_fact(routes, details, users, destinations).collect())
    # The replayed stop 200 stays twice, as stored.
    assert fact == [(20, 1, 200, 10, 1, 1, 4), (20, 1, 200, 10, 1, 1, 4), (20, 1, 201, 10, 1, 1, 4),
                    (20, 1, 202, 11, 1, 1, 4)]
    dim = {r["id"]: r for r in rs.dim_users(users).collect()}
    assert (dim[1]["tahun"], dim[1]["bulan"], dim[1]["tanggal"]) == (2024, "Mei", 31)
    assert dim[1]["tanggallengkap"] == dt.datetime(2024, 5, 31)
    assert dim[2]["bulan"] == "Agu"
    assert dim[3]["tahun"] is None and dim[3]["tanggallengkap"] is None
    text = {r["id"]: r["tanggallengkap"] for r in rs.dim_users_text_dates(users).collect()}
    assert text[1] == "2024-05-31 23:59:59"
    assert dashboard.total_users(users).first()[0] == 3
    totals = dashboard.monthly_total_users(users).collect()
    assert totals[-1]["total_users"] == 2


def test_visit_time_text(spark):
    df = _df(spark, [(1, "08:30:00", "25:00:05"), (2, None, "bad")], "id bigint, visit_start string, visit_end string")
    df = df.withColumns({"longitude": F.lit(float("nan")), "latitude": F.lit(1.0),
                         "duration": F.lit(1).cast("bigint"), "order": F.lit(1)})
    got = {r["id"]: (r["visit_start"], r["visit_end"], r["longitude"]) for r in rs.dim_route_details(df).collect()}
    assert got[1] == ("0 days 08:30:00", "1 days 01:00:05", None)
    assert got[2] == (None, None, None)


def test_cleaning(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = _df(spark, [(1, dt.datetime(2024, 5, 1, 1, 2, 3, 999000)), (2, dt.datetime(2024, 3, 10, 2, 30))],
                 "id bigint, t timestamp_ntz")
        got = {r["id"]: r["t"] for r in format_timestamps(df).collect()}
        assert got == {1: "2024-05-01 01:02:03", 2: "2024-03-10 02:30:00"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    dates = _df(spark, [("2024-06-01", "08:00", "40115", "2024-06-01"),
                        ("2024-06-01T10:11:12", "09:00", "40116", "2024-02-30")],
                "a string, b string, c string, d string")
    out = normalize_datetime_text(dates).collect()
    assert [r["a"] for r in out] == ["2024-06-01 00:00:00", "2024-06-01 10:11:12"]
    assert [r["b"] for r in out] == ["08:00", "09:00"]
    assert [r["c"] for r in out] == ["40115", "40116"]
    assert [r["d"] for r in out] == ["2024-06-01", "2024-02-30"]
    with_null = dates.union(_df(spark, [(None, "x", "y", "z")], dates.schema))
    assert normalize_datetime_text(with_null).collect()[0]["a"] == "2024-06-01"
    floats = _df(spark, [(1.5,), (float("nan"),), (None,)], "x double")
    assert [r["x"] for r in normalize_missing(floats).collect()] == [1.5, None, None]
