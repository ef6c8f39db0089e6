"""Streaming jobs survive a stop and restart without losing or repeating rows."""

import datetime as dt

from wayfarer.streaming import live

SCHEMA = "id bigint, route_id bigint, destination_id bigint, created_at timestamp_ntz"


def _drop(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(folder)


def test_ingest_drops_replays_across_restarts(spark, tmp_path):
    src, target, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    t = dt.datetime(2024, 1, 1, 10)
    _drop(spark, src, [(1, 1, 5, t), (2, 1, 6, t), (1, 1, 5, t)])
    schema = spark.read.parquet(src).schema
    live.run_available(live.ingest_unique(live.parquet_stream(spark, src, schema), "id", target, ckpt))
    # restart with new files: a late replay of id 2 and two new stops
    _drop(spark, src, [(2, 1, 6, t), (3, 2, 5, t - dt.timedelta(days=3)), (4, 2, None, t)])
    live.run_available(live.ingest_unique(live.parquet_stream(spark, src, schema), "id", target, ckpt))
    # a restart with nothing new changes nothing
    live.run_available(live.ingest_unique(live.parquet_stream(spark, src, schema), "id", target, ckpt))
    assert sorted(r["id"] for r in spark.read.parquet(target).collect()) == [1, 2, 3, 4]


def test_hourly_counts_take_late_rows(spark, tmp_path):
    src, log, ckpt = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    t = dt.datetime(2024, 1, 1, 10, 15)
    _drop(spark, src, [(1, 1, 5, t), (2, 1, 5, t), (3, 1, None, t)])
    schema = spark.read.parquet(src).schema
    for rows in ([(4, 2, 5, t - dt.timedelta(days=4)), (2, 1, 5, t)], [(5, 3, 5, t)]):
        live.run_available(live.start_changelog(
            live.hourly_stop_counts(live.parquet_stream(spark, src, schema)), log, ckpt))
        _drop(spark, src, rows)
    live.run_available(live.start_changelog(
        live.hourly_stop_counts(live.parquet_stream(spark, src, schema)), log, ckpt))
    got = sorted((r["window_start"], r["destination_id"] or 0, r["stops"])
                 for r in live.latest_values(spark, log, ["window_start", "destination_id"]).collect())
    assert got == [(dt.datetime(2023, 12, 28, 10), 5, 1), (dt.datetime(2024, 1, 1, 10), 0, 1),
                   (dt.datetime(2024, 1, 1, 10), 5, 3)]


def test_monthly_sign_ups_take_late_users(spark, tmp_path):
    src, log, ckpt = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    schema = "id bigint, created_at timestamp_ntz"
    spark.createDataFrame([(1, dt.datetime(2024, 5, 2)), (2, dt.datetime(2024, 6, 1)), (3, None)], schema) \
        .write.mode("append").parquet(src)
    read_schema = spark.read.parquet(src).schema
    live.run_available(live.start_changelog(
        live.monthly_sign_ups(live.parquet_stream(spark, src, read_schema)), log, ckpt))
    # a user row arriving long after its month, after a restart
    spark.createDataFrame([(4, dt.datetime(2024, 5, 30))], schema).write.mode("append").parquet(src)
    live.run_available(live.start_changelog(
        live.monthly_sign_ups(live.parquet_stream(spark, src, read_schema)), log, ckpt))
    got = sorted(map(tuple, live.with_month_label(live.latest_values(spark, log, ["tahun", "month_no"])).collect()))
    assert got == [(2024, 5, "Mei", 2), (2024, 6, "Jun", 1)]


def test_sessions_are_written_once_they_close(spark, tmp_path):
    src, log, ckpt = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    schema = "id bigint, user_id bigint, created_at timestamp_ntz"

    def at(hour, minute):
        return dt.datetime(2024, 1, 1, hour, minute)

    def state():
        return [set(map(tuple, read(spark, log).collect())) for read in (live.closed_sessions, live.open_sessions)]

    def arrive(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
        stream = live.parquet_stream(spark, src, spark.read.parquet(src).schema)
        live.run_available(live.start_session_log(stream, log, ckpt))
        return state()

    assert arrive((0, 1, None)) == [set(), set()]
    none = (None, at(8, 59), at(8, 59), 1)
    first, second, other = (1, at(9, 50), at(9, 50), 1), (1, at(10, 40), at(10, 40), 1), (2, at(10, 10), at(10, 10), 1)
    # exactly one gap before the newest route is not yet closed
    assert arrive((1, 1, at(9, 50)), (2, 1, at(10, 40)), (3, 2, at(10, 10)), (4, None, at(8, 59)), (5, 1, None)) \
        == [{none, first}, {second, other}]
    # time passes for users without new routes, too; a late route joins a closed session
    none, evening = (None, at(8, 59), at(9, 29), 2), (1, at(20, 0), at(20, 0), 1)
    assert arrive((6, 1, at(20, 0)), (7, None, at(9, 29))) == [{none, first, second, other}, {evening}]
    # hours late: closes the gap between two closed sessions
    merged = (1, at(9, 50), at(10, 40), 3)
    assert arrive((8, 1, at(10, 15)), (9, 1, at(20, 30))) == [{none, merged, other}, {(1, at(20, 0), at(20, 30), 2)}]
    assert arrive((10, 3, None)) == [{none, merged, other}, {(1, at(20, 0), at(20, 30), 2)}]
    # each closed session was added once, and only the three that late routes changed were taken back
    changes = [r.change for r in spark.read.parquet(log).where("state = 'closed'").collect()]
    assert sorted(changes) == [-1] * 3 + [1] * 6
