"""Tables kept current from changes: whatever way rows arrive in, the stored
result equals one computed from all of them."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wayfarer.plans.fact_upkeep import compact, current_routes_fact, merge_into_routes_fact
from wayfarer.plans.history import merge_snapshot
from wayfarer.sources.run_log import finish_run, finished_runs, read_runs

SCHEMAS = {
    "route_details": "id bigint, route_id bigint, destination_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz",
    "routes": "id bigint, user_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz",
    "users": "id bigint, created_at timestamp_ntz",
    "destinations": "id bigint",
}
START = dt.datetime(2024, 1, 1)


def plain_fact(versions):
    def latest(table):
        last = {}
        for row in versions[table]:
            if row[0] not in last or row[-1] >= last[row[0]][-1]:
                last[row[0]] = row
        return last

    routes, users, places = latest("routes"), {r[0] for r in versions["users"]}, {r[0] for r in versions["destinations"]}
    stops = [(r[1], routes[r[1]][1], r[0], r[2]) for r in latest("route_details").values()
             if r[1] in routes and routes[r[1]][1] in users and r[2] in places]
    n = Counter(stop[0] for stop in stops)
    return sorted((*stop, 1, 1, n[stop[0]]) for stop in stops)


def made_up_versions(seed):
    """Rows with later versions: stops move to other routes, routes change hands."""
    r = random.Random(seed)
    clock = iter(START + dt.timedelta(minutes=i) for i in range(10_000))

    def rows(n, *columns):
        made = []
        for i in range(n):
            for _ in range(r.choice([1, 1, 1, 2, 3])):
                made.append((i, *[r.randrange(c) for c in columns], START, next(clock)))
        return made

    return {"route_details": rows(60, 14, 9) + [(90, 1, None, START, START), (90, 1, None, START, START)],
            "routes": rows(12, 7), "users": [(i, None) for i in range(6)], "destinations": [(i,) for i in range(7)]}


def test_a_repeated_run_writes_no_rows_again(spark, tmp_path):
    state, versions = str(tmp_path / "state"), made_up_versions(3)
    given = {t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in versions.items()}
    for _ in range(2):
        fact = merge_into_routes_fact(spark, state, **given)
    again = finished_runs(spark, state)[-1:]
    assert [read_runs(spark, again, t, "route_id bigint").count() for t in ("stops", "routes", "touched", "fact")] == [0] * 4
    assert sorted(map(tuple, fact.collect())) == plain_fact(versions)


@pytest.mark.parametrize("seed", [1, 2])
def test_the_fact_is_the_same_however_rows_are_split_into_runs(spark, tmp_path, seed):
    versions = made_up_versions(seed)
    r = random.Random(seed)
    runs = [{table: [] for table in SCHEMAS} for _ in range(3)]
    for table, rows in versions.items():
        for row in rows:  # in any order: an old version may come after a newer one
            r.choice(runs)[table].append(row)
    state = str(tmp_path / "state")
    for i, run in enumerate([*runs, runs[0]]):  # the first run comes once more at the end
        fact = merge_into_routes_fact(spark, state, **{t: spark.createDataFrame(rows, SCHEMAS[t]) for t, rows in run.items()})
        if i == 1:
            compact(spark, state)
    assert sorted(map(tuple, fact.collect())) == plain_fact(versions)
    assert sorted(map(tuple, compact(spark, state).collect())) == plain_fact(versions)
    assert len(finished_runs(spark, state)) == 1


def test_an_unfinished_run_does_not_count(spark, tmp_path):
    state = str(tmp_path)
    finish_run(spark, state, 1, {"rows": spark.range(3)})
    failing = spark.range(5).select(F.when(F.col("id") < 9, F.raise_error(F.lit("no"))).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="no"):
        finish_run(spark, state, 2, {"rows": spark.range(9), "others": failing})
    assert read_runs(spark, finished_runs(spark, state), "rows", "id bigint").count() == 3
    assert current_routes_fact(spark, str(tmp_path / "unused")).count() == 0


def test_history_keeps_every_version_and_gap(spark, tmp_path):
    def snapshot(*rows):
        return spark.createDataFrame(rows, "id bigint, price double, name string")

    def at(hour):
        return dt.datetime(2025, 1, 1, hour)

    nan, state = float("nan"), str(tmp_path)
    merge_snapshot(spark, state, snapshot((1, 5.0, "a"), (2, nan, None), (3, 1.0, "c")), at(1))
    merge_snapshot(spark, state, snapshot((1, 6.0, "a"), (2, nan, None)), at(2))
    merge_snapshot(spark, state, snapshot((1, 6.0, "a"), (2, nan, None), (3, 1.0, "c"), (4, None, "")), at(3))
    expected = sorted([(1, "5.0", "a", at(1), at(2)), (1, "6.0", "a", at(2), None), (2, "nan", None, at(1), None),
                       (3, "1.0", "c", at(1), at(2)), (3, "1.0", "c", at(3), None), (4, "None", "", at(3), None)], key=str)
    last = snapshot((1, 6.0, "a"), (2, nan, None), (3, 1.0, "c"), (4, None, ""))
    for hour in (3, 4):  # the latest snapshot once more, at its own time and later
        found = merge_snapshot(spark, state, last, at(hour)).collect()
        assert sorted([(r[0], str(r[1]), *r[2:]) for r in found], key=str) == expected
    with pytest.raises(ValueError, match="older"):
        merge_snapshot(spark, state, last, at(2))
    gone = merge_snapshot(spark, state, last.limit(0), at(5))
    assert gone.where("valid_to is null").count() == 0 and gone.count() == len(expected)
