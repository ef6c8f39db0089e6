"""Tables stored as several files, and results that no time zone may change."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayfarer import queries
from wayfarer.operators.sequences import sessionize
from wayfarer.plans.jobs import merge_changed_users
from wayfarer.plans.places import facility_coverage
from wayfarer.sources.schemas import schema_problems
from wayfarer.sources.tables import read_table
from wayfarer.streaming import live


@pytest.fixture(params=["America/New_York", "Asia/Jakarta"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("files", [1, 3])
def test_a_stream_reads_every_file_of_a_table(spark, sf_small, tmp_path, files):
    users = read_table(spark, sf_small, "users")
    users.repartition(files).write.parquet(str(tmp_path / "users.parquet"))
    stream = live.table_stream(spark, str(tmp_path), "users", users.schema)
    query = (stream.writeStream.trigger(availableNow=True).format("parquet")
             .option("checkpointLocation", str(tmp_path / "progress")).start(str(tmp_path / "out")))
    live.run_available(query)
    assert spark.read.parquet(str(tmp_path / "out")).count() == users.count()


def test_a_stream_reads_a_table_of_one_plain_file(spark, sf_small):
    monthly = queries.stream_monthly_new_users(spark, sf_small)
    assert monthly.count() == queries.monthly_new_users(spark, sf_small).count()


def test_sessions_use_wall_time_at_a_clock_change(spark, zone):
    times = [dt.datetime(2024, 3, 10, 1, 45), dt.datetime(2024, 3, 10, 3, 5)]
    rows = spark.createDataFrame([(1, t) for t in times], "user_id long, created_at timestamp_ntz")
    found = sessionize(rows, "user_id", "created_at", 1800, F.lit(0))
    assert found.select("session_start").distinct().count() == 2


def test_a_user_changed_just_after_the_mark_is_merged(spark, sf_small, tmp_path, zone):
    users = read_table(spark, sf_small, "users").limit(1)
    first, second = ((users.withColumn("id", F.lit(i).cast("long"))
                      .withColumn("updated_at", F.lit(f"2024-05-01 10:00:0{i}").cast("timestamp_ntz"))) for i in (1, 2))
    merge_changed_users(spark, first, str(tmp_path / "state"))
    merged = merge_changed_users(spark, first.union(second), str(tmp_path / "state"))
    assert sorted(r.id for r in merged.collect()) == [1, 2]


def test_coverage_without_destinations_is_zero(spark, sf_small):
    t = {n: read_table(spark, sf_small, n) for n in ("facilities", "destination_facilities", "destinations")}
    t["destinations"] = t["destinations"].where("false")
    assert {r.share for r in facility_coverage(**t).collect()} == {0.0}


def test_numbers_of_another_type_are_reported(spark, sf_small):
    routes = read_table(spark, sf_small, "routes")
    assert schema_problems("routes", routes.schema) == []
    narrow = routes.withColumn("price", F.col("price").cast("float"))
    assert [p[1] for p in schema_problems("routes", narrow.schema)] == ["price"]


def test_admins_are_copied_whole(spark, sf_small):
    source = read_table(spark, sf_small, "admins")
    assert queries.copy_admins(spark, sf_small).exceptAll(source).count() == 0
    assert queries.total_admins(spark, sf_small).first()[0] == source.count()


def test_a_retyped_column_is_reported(spark, sf_small):
    t = {name: read_table(spark, sf_small, name) for name in ("destinations", "route_details")}
    assert [schema_problems(name, df.schema) for name, df in t.items()] == [[], []]
    price = t["destinations"].withColumn("entry_price", F.col("entry_price").cast("int"))
    position = t["route_details"].withColumn("order", F.col("order").cast("bigint"))
    assert schema_problems("destinations", price.schema) == [("destinations", "entry_price", "type", "int")]
    assert schema_problems("route_details", position.schema) == [("route_details", "order", "type", "bigint")]
