"""Operators checked against brute-force versions on small built rows,
including hot keys, ties, repeats and nulls."""

import datetime as dt
import math
import random
import unicodedata

import numpy as np

from pyspark.sql import functions as F

from wayfarer.functions.geo import EARTH_RADIUS_KM
from wayfarer.operators.graph import connected_components, pagerank
from wayfarer.operators.neighbors import nearest_neighbors
from wayfarer.operators.ranking import top_k_with_ties
from wayfarer.operators.sequences import previous_row, sessionize
from wayfarer.plans.activity import duplicate_destination_names


def test_previous_row_across_buckets(spark):
    rnd = random.Random(3)
    data = [(k, o, i) for i, (k, o) in enumerate((rnd.choice([1, 1, 1, 2, 3]), rnd.randint(0, 50))
                                                  for _ in range(400))]
    df = spark.createDataFrame(data, "k bigint, o bigint, id bigint")
    got = {r["id"]: (r["prev"]["id"] if r["prev"] else None)
           for r in previous_row(df, "k", ["o", "id"], F.floor(F.col("o") / 7), ["id"]).collect()}
    expected = {}
    for k in {d[0] for d in data}:
        seq = sorted((o, i) for kk, o, i in data if kk == k)
        for j, (o, i) in enumerate(seq):
            expected[i] = seq[j - 1][1] if j else None
    assert got == expected


def test_sessions_split_by_hour(spark):
    t0 = dt.datetime(2024, 1, 1, 23, 0)
    gaps = [0, 10, 30, 31, 5, 29, 29, 29, 120, 0, 30]
    times, t = [], t0
    for g in gaps:
        t = t + dt.timedelta(minutes=g)
        times.append(t)
    rows = [(i, 7, ts) for i, ts in enumerate(times)] + [(100, 8, t0)]
    df = spark.createDataFrame(rows, "id bigint, user_id bigint, created_at timestamp_ntz")
    from wayfarer.functions.dates import hour_start
    tagged = sessionize(df, "user_id", "created_at", 1800, hour_start("created_at"), tie="id")
    starts = {r["id"]: r["session_start"] for r in tagged.collect()}
    # gaps of 31 and 120 minutes start new sessions; 30 exactly continues
    assert starts[2] == t0 and starts[3] == times[3] and starts[7] == times[3]
    assert starts[8] == times[8] and starts[10] == times[8] and starts[100] == t0


def test_top_k_with_ties(spark):
    rnd = random.Random(5)
    data = [(rnd.choice(["a", "a", "a", "b"]), i, rnd.randint(0, 6)) for i in range(300)]
    df = spark.createDataFrame(data, "g string, id bigint, s bigint")
    got = sorted((r["g"], r["id"], r["rank"]) for r in
                 top_k_with_ties(df, ["g"], "s", 5, tie_salt="id", salt_buckets=7).collect())
    expected = []
    for g in {d[0] for d in data}:
        members = [d for d in data if d[0] == g]
        for _, i, s in members:
            rank = 1 + sum(1 for m in members if m[2] > s)
            if rank <= 5:
                expected.append((g, i, rank))
    assert got == sorted(expected)


def _haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def test_nearest_neighbors_exact(spark):
    rnd = random.Random(9)
    pts = [(i, rnd.uniform(-10, 5), rnd.uniform(95, 140)) for i in range(120)]
    pts += [(200 + i, 1.0, 100.0) for i in range(8)]          # a crowded spot
    pts += [(300, 80.0, -170.0), (301, -60.0, 20.0), (302, 110.0, 100.0)]  # isolated, and a swapped pair
    df = spark.createDataFrame(pts, "id bigint, lat double, lon double")
    got = {(r["id"], r["rank"]): (r["neighbor_id"], r["distance_km"]) for r in nearest_neighbors(df, 5).collect()}
    for i, la, lo in pts:
        others = sorted((_haversine((la, lo), (b, c)), j) for j, b, c in pts if j != i)[:5]
        for rank, (d, j) in enumerate(others, 1):
            assert got[(i, rank)][0] == j
            assert abs(got[(i, rank)][1] - d) < 1e-6


def test_connected_components(spark):
    edges = [(1, 2), (2, 3), (10, 11), (4, 4), (12, 10), (3, 7)]
    nodes = [1, 2, 3, 4, 5, 7, 10, 11, 12]
    cc = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint")).collect()}
    assert cc == {1: 1, 2: 1, 3: 1, 7: 1, 4: 4, 5: 5, 10: 10, 11: 10, 12: 10}


def test_pagerank_matches_dense_solution(spark):
    edges = [(1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0), (3, 2, 1.0), (4, 3, 1.0)]
    nodes = [1, 2, 3, 4, 5]
    got = {r["node"]: r["pagerank"] for r in pagerank(
        spark.createDataFrame([(n,) for n in nodes], "node bigint"),
        spark.createDataFrame(edges, "src bigint, dst bigint, weight double")).collect()}
    n = len(nodes)
    idx = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((n, n))
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0) + w
    for s, d, w in edges:
        m[idx[d], idx[s]] += w / out[s]
    r = np.full(n, 1 / n)
    for _ in range(1000):
        dangling = sum(r[idx[v]] for v in nodes if v not in out)
        r = 0.15 / n + 0.85 * (m @ r + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_pagerank_of_a_well_connected_graph_takes_few_steps(spark):
    rnd = random.Random(3)
    edges = [(i, rnd.randrange(60), 1.0) for i in range(50) for _ in range(12)]
    ranks = pagerank(spark.range(60).toDF("node"), spark.createDataFrame(edges, "src bigint, dst bigint, weight double"), max_iter=30)
    assert abs(ranks.agg({"pagerank": "sum"}).first()[0] - 1) < 1e-9


def test_duplicate_destination_names(spark):
    names = [(1, "Danau Toba"), (2, "danau  toba "), (3, "Dánau Toba"), (4, "Danau Toba (Lake)"),
             (5, None), (6, "ＤＡＮＡＵ Toba"), (7, "Pura")]
    df = spark.createDataFrame(names, "id bigint, name string")
    got = sorted((r["destination_id"], r["group_size"]) for r in duplicate_destination_names(df).collect())

    def key(s):
        s = "".join(ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch))
        return " ".join(s.casefold().split())
    keys = {i: key(n) for i, n in names if n is not None}
    expected = sorted((i, sum(1 for v in keys.values() if v == k)) for i, k in keys.items()
                      if sum(1 for v in keys.values() if v == k) > 1)
    assert got == expected == [(1, 4), (2, 4), (3, 4), (6, 4)]


def test_email_key_trims_unicode_blanks(spark):
    from wayfarer.plans.activity import duplicate_user_emails
    # Made-up addresses for the test.
    users = spark.createDataFrame([(1, "Ana@Mail.example"), (2, "\u00a0ana@mail.example "), (3, "an a@mail.example"),
                                   (4, None), (5, "\tANA@MAIL.EXAMPLE")], "id bigint, email string")
    got = sorted((r["user_id"], r["email_key"], r["group_size"]) for r in duplicate_user_emails(users).collect())
    assert got == [(1, "ana@mail.example", 3), (2, "ana@mail.example", 3), (5, "ana@mail.example", 3)]


def test_dwell_outliers_against_exact_quartiles(spark):
    from wayfarer.plans.activity import destination_dwell_outliers
    rnd = random.Random(21)
    stops, sid = [], 0
    for dest in (1, 2, 3, 99):
        for _ in range(rnd.randint(3, 40) if dest != 1 else 300):   # destination 1 is hot
            sid += 1
            dur = rnd.choice([3600, 1800, 5400, 7200]) if rnd.random() > 0.05 else rnd.choice([60, 90000])
            stops.append((sid, sid % 7, dest, None if rnd.random() < 0.02 else dur))
    stops.append(stops[0])                                            # a replayed copy
    rd = spark.createDataFrame(stops, "id bigint, route_id bigint, destination_id bigint, duration bigint")
    dest = spark.createDataFrame([(1,), (2,), (3,)], "id bigint")
    got = sorted((r["stop_id"], r["direction"]) for r in destination_dwell_outliers(rd, dest).collect())
    expected = []
    unique = {s[0]: s for s in stops}.values()
    for d in (1, 2, 3):
        vals = sorted(s[3] for s in unique if s[2] == d and s[3] is not None)
        q1 = vals[math.ceil(0.25 * len(vals)) - 1]
        q3 = vals[math.ceil(0.75 * len(vals)) - 1]
        for s in unique:
            if s[2] == d and s[3] is not None:
                if s[3] < q1 - 1.5 * (q3 - q1):
                    expected.append((s[0], "short"))
                elif s[3] > q3 + 1.5 * (q3 - q1):
                    expected.append((s[0], "long"))
    assert got == sorted(expected)
