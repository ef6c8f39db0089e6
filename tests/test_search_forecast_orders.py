"""Search index, forecast, visiting orders, repaired points and reviewed refreshes on rows made up for the tests."""

import datetime as dt
import itertools
import math
import unicodedata
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_same, duck
from wayfarer import queries as q
from wayfarer.plans.coordinates import REPAIR_DESTINATION_COORDINATES_SQL, repair_destination_coordinates
from wayfarer.plans.forecast import forecast_beside_stops, forecast_destination_stops, months_from
from wayfarer.plans.refresh_review import RefreshRejected, publish_reviewed, table_changes
from wayfarer.plans.route_order import shorter_order, shorter_orders, suggest_shorter_routes
from wayfarer.plans.search_index import destination_search_index
from wayfarer.streaming import live

NAN = float("nan")


def _km(a, b):
    (la1, lo1), (la2, lo2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))


def _length(points):
    return sum(_km(a, b) for a, b in zip(points, points[1:]))


def _words(text):
    folded = "".join(c for c in unicodedata.normalize("NFKD", text) if unicodedata.category(c)[0] != "M").casefold()
    cut = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in folded)
    return cut.split()


def test_search_index_equals_scores_worked_out_by_hand(spark):
    places = [(1, "Café Ünal", "A cafe. The CAFE, near ½ mile_road 7"), (2, "Straße ﬁve", None), (3, "—", ""),
              (4, "Danau Toba", "danaú terbesar; ٣ pulau " + "jauh " * 500), (5, "Danau Toba", "danau")]
    texts = {i: _words(f"{name} {description or ''}") for i, name, description in places}
    mean = sum(map(len, texts.values())) / len(texts)
    expected = {}
    for i, name, _ in places:
        for word, f in Counter(texts[i]).items():
            n = sum(word in other for other in texts.values())
            score = (math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f
                     / (f + 1.2 * (0.25 + 0.75 * len(texts[i]) / mean)))
            expected[word, i] = (word in _words(name), pytest.approx(score))
    df = spark.createDataFrame(places, "id bigint, name string, description string")
    got = {(r["word"], r["destination_id"]): (r["in_name"], r["score"]) for r in destination_search_index(df).collect()}
    assert got == expected
    assert ("cafe", 1) in got and ("strasse", 2) in got and ("five", 2) in got
    assert destination_search_index(df.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(30))
def test_visiting_order_is_short_and_no_reversal_shortens_it(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 8))
    points = [tuple(p) for p in np.column_stack([rng.uniform(-60, 60, n), rng.uniform(-180, 180, n)])]
    if seed % 3 == 0:
        points[-1] = points[0]
    order = shorter_order(*map(np.array, zip(*points)))
    assert order[0] == 0 and sorted(order) == list(range(n))
    path = [points[i] for i in order]
    length = _length(path)
    shortest = min(_length([points[0], *rest]) for rest in itertools.permutations(points[1:]))
    assert length <= 2 * shortest + 1e-6 and length <= _length(points) + 1e-9
    for i in range(1, n):
        for j in range(i + 1, n + 1):
            assert _length(path[:i] + path[i:j][::-1] + path[j:]) > length - 0.001


def test_routes_ordered_together_get_the_order_that_each_gets_alone():
    rng = np.random.default_rng(5)
    for n in (2, 3, 9, 40):
        latitude, longitude = rng.uniform(-9, 5, (30, n)), rng.uniform(95, 140, (30, n))
        alone = [shorter_order(*route) for route in zip(latitude, longitude)]
        assert np.array_equal(shorter_orders(latitude, longitude), alone)


def test_routes_keep_their_first_stop_and_every_usable_one(spark):
    rows = [(1, 7, 1, 0.0, 0.0), (2, 7, 2, 0.0, 9.0), (3, 7, 3, 0.0, 1.0), (3, 7, 3, 0.0, 1.0), (4, 7, 4, 0.0, 5.0),
            (5, 7, 0, NAN, 1.0), (6, 7, 0, None, 1.0), (7, 8, 1, 1.0, 1.0), (7, 8, 1, 1.0, 1.0),
            (9, 9, 1, 2.0, 2.0), (8, 9, 1, 2.0, 2.0)]
    df = spark.createDataFrame(rows, "id bigint, route_id bigint, order int, latitude double, longitude double")
    got = {r["route_id"]: r for r in suggest_shorter_routes(df).collect()}
    assert set(got) == {7, 9}
    assert got[7]["stop_ids"] == [1, 3, 4, 2]
    assert got[7]["suggested_km"] == pytest.approx(_km((0, 0), (0, 9)))
    assert got[7]["planned_km"] == pytest.approx(_length([(0, 0), (0, 9), (0, 1), (0, 5)]))
    assert (got[9]["stop_ids"], got[9]["suggested_km"]) == ([8, 9], 0.0)


def test_planned_lengths_are_those_of_the_distance_report(spark, sf_odd):
    planned = {r["route_id"]: r["planned_km"] for r in q.suggest_shorter_routes(spark, sf_odd).collect()}
    assert planned == {r["route_id"]: pytest.approx(r["distance_km"]) for r in q.route_distance_km(spark, sf_odd).collect()}


def test_points_are_repaired_from_themselves_or_from_stops(spark, sf_odd):
    places = [(1, 110.0, -7.0), (2, -7.0, 110.0), (3, 0.0, 0.0), (4, None, 3.0), (5, NAN, 3.0), (6, 200.0, 100.0), (7, 0.0, 5.0)]
    stops = [(1, 3, 111.0, -7.5), (2, 3, 111.0, -7.5), (3, 3, 100.0, 1.0), (3, 3, 100.0, 1.0), (3, 3, 100.0, 1.0),
             (4, 4, 101.0, 2.0), (5, 4, 100.0, 9.0), (6, 5, -7.0, 110.0), (7, 5, 0.0, 0.0), (8, None, 1.0, 1.0), (9, 1, 5.0, 5.0)]
    destinations = spark.createDataFrame(places, "id bigint, longitude double, latitude double")
    route_details = spark.createDataFrame(stops, "id bigint, destination_id bigint, longitude double, latitude double")
    repaired = repair_destination_coordinates(destinations, route_details)
    assert sorted(map(tuple, repaired.collect())) == [
        (1, 110.0, -7.0, "own"), (2, 110.0, -7.0, "swapped"), (3, 111.0, -7.5, "stops"), (4, 100.0, 9.0, "stops"),
        (5, None, None, "none"), (6, None, None, "none"), (7, 0.0, 5.0, "own")]
    again = repair_destination_coordinates(repaired.withColumnRenamed("destination_id", "id"), route_details)
    assert sorted(map(tuple, again.drop("source").collect())) == sorted(map(tuple, repaired.drop("source").collect()))
    assert_same(q.repair_destination_coordinates(spark, sf_odd), duck(sf_odd), REPAIR_DESTINATION_COORDINATES_SQL)


def test_forecast_learns_from_the_past_alone(spark):
    first = dt.date(2024, 10, 1)
    rows, n = [], 0
    for k in range(-12, 3):  # 1 grows by a tenth each month, 2 is planned half as often, 3 never
        month = months_from(first, k)
        for place, share in ((1, 40), (2, 20)):
            for _ in range(round(share * 1.1 ** k)):
                n += 1
                rows += [(n, place, dt.datetime(month.year, month.month, 1 + n % 28))] * (1 + n % 2)
    rows += [(0, None, dt.datetime(2024, 9, 1)), (-1, 1, None)]
    stops = spark.createDataFrame(rows, "id bigint, destination_id bigint, created_at timestamp_ntz")
    places = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    got = {(r["destination_id"], r["month"].month): r for r in forecast_beside_stops(stops, places, first).collect()}
    assert set(got) == {(i, m) for i in (1, 2, 3) for m in (10, 11, 12)}
    for k in range(3):
        assert got[1, 10 + k]["stops"] == round(40 * 1.1 ** k) and got[3, 10 + k]["stops"] == 0
        assert got[1, 10 + k]["forecast"] == pytest.approx(40 * 1.1 ** k, rel=0.1)
        assert got[2, 10 + k]["forecast"] == pytest.approx(20 * 1.1 ** k, rel=0.1)
        assert 0 < got[3, 10 + k]["forecast"] < 1
    before = stops.where("created_at < '2024-10-01'")
    assert {(r["destination_id"], r["month"].month): r["forecast"]
            for r in forecast_destination_stops(before, places, first).collect()} == {
        key: pytest.approx(r["forecast"]) for key, r in got.items()}
    assert [r["forecast"] for r in forecast_destination_stops(stops.limit(0), places, first).collect()] == [0.0] * 9


def test_forecast_beats_repeating_the_last_month(spark, sf_small):
    sf = sf_small.replace("sf0.001", "sf0.01")
    rows = q.forecast_destination_stops(spark, sf).collect()
    september = dict(duck(sf).execute("""SELECT destination_id, count(DISTINCT id) FROM route_details
        WHERE created_at >= '2024-09-01' AND created_at < '2024-10-01' GROUP BY 1""").fetchall())
    repeated = sum(abs(r["stops"] - september.get(r["destination_id"], 0)) for r in rows)
    assert sum(abs(r["stops"] - r["forecast"]) for r in rows) < 0.75 * repeated


def test_changes_pair_equal_rows_once(spark):
    schema = "a bigint, b double"
    old = spark.createDataFrame([(1, 1.0)] * 3 + [(None, NAN), (2, None), (3, 3.0)], schema)
    new = spark.createDataFrame([(1, 1.0), (None, NAN), (2, None), (2, None), (4, 4.0)], schema)
    assert table_changes("t", old, new).collect() == [("t", 6, 5, 3, 2)]
    assert table_changes("t", new, old).collect() == [("t", 5, 6, 2, 3)]
    assert table_changes("t", None, new).collect() == [("t", 0, 5, 0, 5)]
    assert table_changes("t", old, new.withColumn("b", new["b"].cast("string"))).collect() == [("t", 6, 5, 6, 5)]
    assert table_changes("t", old.limit(0), new.limit(0)).collect() == [("t", 0, 0, 0, 0)]


def test_rejected_refresh_changes_nothing(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    full, bad = {"t": spark.range(5), "u": spark.range(2)}, {"t": spark.range(1), "u": spark.range(2)}

    def keeps_most(changes):
        return changes.where("removed_rows * 2 > old_rows").isEmpty()

    publish_reviewed(spark, full, warehouse, str(tmp_path / "first"), keeps_most)
    with pytest.raises(RefreshRejected):
        publish_reviewed(spark, bad, warehouse, str(tmp_path / "second"), keeps_most)
    assert spark.read.parquet(f"{warehouse}/t").count() == 5
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "second")).collect()} == {("t", 5, 1, 4, 0), ("u", 2, 2, 0, 0)}


def test_changes_in_any_order_leave_the_newest_rows(spark, tmp_path):
    src, log, ckpt = (str(tmp_path / n) for n in ("in", "log", "ckpt"))
    schema = "id bigint, price int, version int, deleted boolean"
    batches = [[(1, 20, 2, False), (2, 5, 1, False), (3, 7, 3, True)], [(1, 10, 1, False), (3, 6, 2, False), (2, 5, 1, False)],
               [(2, 0, 2, True), (4, None, 1, False), (3, 8, 4, False), (2, 5, 1, False)]]
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        changes = live.newest_rows(live.parquet_stream(spark, src, spark.read.parquet(src).schema), "id", "version")
        live.run_available(live.start_changelog(changes, log, ckpt))
    assert sorted(map(tuple, live.current_rows(spark, log, "id").collect())) == [(1, 20, 2), (3, 8, 4), (4, None, 1)]
