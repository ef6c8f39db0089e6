"""Opening hours, home cities, travel flows, merging and importing of
destinations against plain rewrites on small made-up rows."""

import random

import pytest

from wayfarer.plans import collected, home_places, merging, opening_hours
from wayfarer.sources.tables import read_tables


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_times_are_read_strictly(spark):
    minutes = {"08:00": 480, "8:00": 480, " 08.00 ": 480, "0:00": 0, "24:00": 1440, "23.59": 1439, "24:01": None,
               "25:00": None, "8:0": None, "8:60": None, "008:00": None, "08:00 pm": None, "8": None, "": None, None: None,
               "٠٨:٠٠": None, "8-00": None}
    texts = list(minutes) + ["24 Hours "]
    d = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "id bigint, open_time string, close_time string")
    found = rows(opening_hours.destination_opening_hours(d))
    expected = [(i, m, m) for i, m in enumerate(minutes.values())] + [(len(minutes), 0, 1440)]
    assert found == sorted(expected, key=str)


def clock(seconds):
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def test_closed_seconds_equal_a_count_of_each_second(spark):
    r = random.Random(4)
    hours = [(8 * 60, 17 * 60), (22 * 60, 4 * 60), (0, 1440), (600, 600), (1, 0), (None, 600)]
    places = [(i, *[None if m is None else f"{m // 60}:{m % 60:02d}" for m in pair]) for i, pair in enumerate(hours)]
    stops, expected = [], []
    for i in range(120):
        place = r.randrange(len(hours))
        begin, end = r.randrange(0, 100_000), r.randrange(0, 190_000, 7)
        stops += [(i, i % 9, place, clock(begin), clock(end))] * (1 + i % 2)  # some are replayed
        opens, closes = hours[place]
        if opens is not None and end > begin:
            closes += 1440 if closes <= opens else 0
            closed = sum(not any(opens * 60 <= s + day < closes * 60 for day in (0, 86400, -86400, -172800))
                         for s in range(begin, end))
            expected += [(i, i % 9, place, closed)] if closed else []
    stops += [(900, 1, 0, None, "09:00:00"), (901, 1, 77, "01:00:00", "02:00:00"), (902, 1, None, "01:00:00", "02:00:00")]
    found = opening_hours.stops_outside_opening_hours(
        spark.createDataFrame(stops, "id bigint, route_id bigint, destination_id bigint, visit_start string, visit_end string"),
        spark.createDataFrame(places, "id bigint, open_time string, close_time string"))
    assert rows(found) == sorted(expected, key=str)


PROVINCES = [(11, "East "), (12, "West"), (13, "Twin"), (14, "twin")]
CITIES = [(1, 11, "Kota Rasa"), (2, 12, "Kabupaten Rasa"), (3, 12, "Toga  Baru"), (4, 11, "Kota"), (5, 13, "Kotamu"),
          (6, 12, "Kota Mira"), (7, 12, "Mira")]
HOMES = [  # typed city and province, then province, city and status
    ("rasa", "EAST", 11, 1, "matched"), ("Rasa", None, None, None, "ambiguous"), ("Rasa", "nowhere", None, None, "ambiguous"),
    (" kabupaten   rasa ", None, 12, 2, "matched"), ("Kota Rasa", "West", 12, None, "unknown"),
    ("toga baru", "Twin", 11 + 1, 3, "matched"), ("", "west", 12, None, "missing"), (None, None, None, None, "missing"),
    (" ", "Twin", None, None, "missing"), ("Kotamu", "Twin", 13, 5, "matched"), ("mu", None, None, None, "unknown"),
    ("kota", None, 11, 4, "matched"), ("Mira", None, None, None, "ambiguous"), ("Kota Mira", None, 12, 6, "matched"),
    ("Kota Toga Baru", None, None, None, "unknown")]


@pytest.fixture
def homes(spark):
    return {"users": spark.createDataFrame([(i, c, p) for i, (c, p, *_) in enumerate(HOMES)], "id bigint, city string, province string"),
            "cities": spark.createDataFrame(CITIES, "id bigint, province_id bigint, name string"),
            "provinces": spark.createDataFrame(PROVINCES, "id bigint, name string")}


def test_home_cities_match_only_when_clear(homes):
    assert rows(home_places.resolve_user_home_cities(**homes)) == sorted(
        [(i, province, city, status) for i, (_, _, province, city, status) in enumerate(HOMES)], key=str)


def test_travel_flows_keep_unknown_ends(spark, homes):
    r = random.Random(9)
    routes = [(i, r.choice([0, 0, 3, 7, 9, 500])) for i in range(30)]
    stops = [(i, r.randrange(34), r.choice([1, 1, 2, 3, 4, None])) for i in range(200)]
    addresses = [(1, 1, None), (2, 1, 12), (3, 1, 11), (4, 2, 99), (5, 3, 13)]
    found = home_places.travel_flows_between_provinces(
        spark.createDataFrame(stops + stops[:50], "id bigint, route_id bigint, destination_id bigint"),
        spark.createDataFrame(routes, "id bigint, user_id bigint"),
        destination_addresses=spark.createDataFrame(addresses, "id bigint, destination_id bigint, province_id bigint"), **homes)
    owner, flows = dict(routes), {}
    for _, route, place in stops:
        if route in owner:
            home = HOMES[owner[route]][2] if owner[route] < len(HOMES) else None
            flows.setdefault((home, {1: 12, 3: 13}.get(place)), []).append(owner[route])
    assert rows(found) == sorted([(*pair, len(users), len(set(users))) for pair, users in flows.items()], key=str)


def test_doubles_are_merged_once_and_for_all(spark, tmp_path):
    places = [(1, "Blue Lake"), (2, "blue  lake"), (3, "BLUE LAKE"), (4, "Blue Laké"), (5, "Hill"), (6, "Hill"), (7, "Hill"), (8, "Alone")]
    # 1 and 3 share no province, but 2 has both; 4 has none; 5 and 6 lie apart.
    addresses = [(1, 1, 11), (2, 2, 11), (3, 2, 12), (4, 3, 12), (5, 4, None), (6, 5, 11), (7, 6, 12), (8, 7, 11), (9, 77, 11)]
    stops = [(1, 3), (1, 3), (2, 1), (3, 7), (4, None), (5, 77), (6, 2)]
    media = [(1, 2), (2, 2), (3, 8), (4, 77)]
    links = [(1, 1, 5), (2, 2, 5), (3, 3, 6), (4, 3, None), (5, 8, None)]
    tables = {"destinations": spark.createDataFrame(places, "id bigint, name string"),
              "destination_addresses": spark.createDataFrame(addresses, "id bigint, destination_id bigint, province_id bigint"),
              "route_details": spark.createDataFrame(stops, "id bigint, destination_id bigint"),
              "destination_media": spark.createDataFrame(media, "id bigint, destination_id bigint"),
              "destination_facilities": spark.createDataFrame(links, "id bigint, destination_id bigint, facility_id bigint")}
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    found = merging.merge_duplicate_destinations(spark, first, **tables)
    assert rows(found) == [(1, [2, 3], 3, 2, 2), (4, [], 0, 0, 0), (5, [7], 1, 0, 0), (6, [], 0, 0, 0), (8, [], 0, 1, 0)]
    again = merging.merge_duplicate_destinations(
        spark, second, **{name: spark.read.parquet(f"{first}/{name}") for name in tables})
    assert [(r[0], r[1], *r[2:]) for r in rows(again)] == [(r[0], [], *r[2:]) for r in rows(found)]
    for name in tables:
        assert rows(spark.read.parquet(f"{first}/{name}")) == rows(spark.read.parquet(f"{second}/{name}"))


def test_collected_records_are_imported_or_set_aside(spark, tmp_path):
    def lookup(rows):
        return spark.createDataFrame(rows, "id bigint, name string")

    records = [(1, "A", " beach", "east", "KOTA RASA", ["Pool", "pool ", "Bar", "?"]), (2, "B", "Beach", "West", "Kota Rasa", None),
               (3, "C", None, None, None, []), (4, "D", "beach", "North", "Kota Rasa", ["Bar", None]), (5, "E", "BEACH", "west", "kabupaten rasa", ["Bar"])]
    taken = spark.createDataFrame(records, "record_id bigint, name string, category string, province string, city string, facilities array<string>")
    found = collected.import_collected(spark, str(tmp_path), taken, lookup([(8, "Beach"), (7, "beach ")]), lookup(PROVINCES),
                                       spark.createDataFrame(CITIES, "id bigint, province_id bigint, name string"),
                                       lookup([(3, "Pool"), (2, "Bar"), (4, "pool")]))
    assert rows(found) == [(1, 7, 11, 1, [2, 3], None), (2, 7, 12, None, [], "no_city"), (3, None, None, None, [], "no_category"),
                           (4, 7, None, None, [2], "no_province"), (5, 7, 12, 2, [2], None)]
    written = {name: rows(spark.read.parquet(str(tmp_path / name)))
               for name in ("destinations", "destination_addresses", "destination_facilities", "quarantine")}
    assert written["destinations"] == [(1, 7, "A"), (5, 7, "E")]
    assert written["destination_addresses"] == [(1, 11, 1), (5, 12, 2)]
    assert written["destination_facilities"] == [(1, 2), (1, 3), (5, 2)]
    assert [(r[0], r[-1]) for r in written["quarantine"]] == [(2, "no_city"), (3, "no_category"), (4, "no_province")]


def test_opening_hours_of_stored_destinations_match_sql(spark, sf_small):
    from tests.helpers import assert_same, duck
    found = opening_hours.destination_opening_hours(read_tables(spark, sf_small, ["destinations"])["destinations"])
    assert_same(found, duck(sf_small), opening_hours.DESTINATION_OPENING_HOURS_SQL)
