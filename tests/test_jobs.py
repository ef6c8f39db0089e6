"""Refresh, staging and incremental jobs: reruns are harmless and bad sources
stop a job before it writes."""

import os

import pytest
from pyspark.sql import functions as F

from wayfarer.plans import jobs
from wayfarer.plans.route_star import dim_users
from wayfarer.sources import schemas, staging
from wayfarer.sources.tables import SOURCE_TABLES, read_tables
from wayfarer.sources.warehouse import publish_tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_destination_refresh_rerun_is_stable(spark, sf_small, tmp_path):
    sources = read_tables(spark, sf_small, jobs.DESTINATION_SOURCES)
    wh = str(tmp_path / "wh")
    first = _rows(jobs.refresh_destination_star(spark, sources, wh))
    fact1 = _rows(spark.read.parquet(f"{wh}/destination_fact"))
    second = _rows(jobs.refresh_destination_star(spark, sources, wh))
    assert first == second
    assert fact1 == _rows(spark.read.parquet(f"{wh}/destination_fact"))
    assert {r[0] for r in first} == {"dim_facilities", "dim_address", "dim_destinations",
                                     "dim_categories", "dim_medias", "destination_fact"}
    assert spark.read.parquet(f"{wh}/quality/destination_fact_duplicate_count").first()[0] == 0
    fact = jobs.build_destination_star(sources)["destination_fact"]
    ordered = [r["destinations_id"] for r in fact.collect()]
    assert ordered == sorted(ordered)


def test_route_refresh_names_its_destination_dimension(spark, sf_small, tmp_path):
    sources = read_tables(spark, sf_small, jobs.ROUTE_SOURCES)
    manifest = dict(_rows(jobs.refresh_route_star(spark, sources, str(tmp_path / "wh"))))
    assert set(manifest) == {"dim_destinations", "dim_routes", "dim_route_details", "dim_users", "routes_fact"}
    assert manifest["dim_route_details"] == sources["route_details"].count()


def test_refresh_refuses_to_write_into_a_source_folder(spark, sf_small, tmp_path):
    # Sources are copied into a scratch folder first, so even a failing guard
    # could only write there.
    src = tmp_path / "src"
    sources = {}
    for name, df in read_tables(spark, sf_small, jobs.ROUTE_SOURCES).items():
        df.write.parquet(str(src / f"{name}.parquet"))
        sources[name] = spark.read.parquet(str(src / f"{name}.parquet"))
    with pytest.raises(ValueError):
        jobs.refresh_route_star(spark, sources, str(src), protected=(str(src),))
    with pytest.raises(ValueError):
        jobs.refresh_route_star(spark, sources, str(src / "warehouse"), protected=(str(src),))
    assert sorted(os.listdir(src)) == sorted(f"{n}.parquet" for n in jobs.ROUTE_SOURCES)


def test_an_error_in_one_table_leaves_all_stored_ones(spark, tmp_path):
    wh = str(tmp_path / "wh")
    publish_tables(spark, {"first": spark.range(3), "last": spark.range(4)}, wh)
    failing = spark.range(5).select(F.when(F.col("id") < 9, F.raise_error(F.lit("no"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="no"):
        publish_tables(spark, {"first": spark.range(7), "last": failing}, wh)
    assert [spark.read.parquet(f"{wh}/{name}").count() for name in ("first", "last")] == [3, 4]


def test_published_files_keep_their_order_and_the_old_table(spark, sf_small, tmp_path):
    sources = read_tables(spark, sf_small, jobs.DESTINATION_SOURCES)
    wh = tmp_path / "wh"
    fact = jobs.build_destination_star(sources)["destination_fact"]
    publish_tables(spark, {"destination_fact": spark.range(3)}, str(wh))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publish_tables(spark, {"destination_fact": fact}, str(wh))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = sorted((wh / "destination_fact").glob("part-*.parquet"))
    ids = [r[0] for f in files for r in spark.read.parquet(str(f)).select("destinations_id").collect()]
    assert len(files) > 1 and ids == sorted(ids) and len(ids) == fact.count()
    assert [spark.read.parquet(str(p)).count() for p in wh.glob("_replaced-*/destination_fact")] == [3]


def test_no_job_writes_over_the_files_it_reads(spark, tmp_path):
    for name in ("users", "routes"):
        spark.range(3).write.parquet(str(tmp_path / name))
    sources = {name: spark.read.parquet(str(tmp_path / name)) for name in ("users", "routes")}
    with pytest.raises(ValueError, match="refusing"):
        jobs.clean_sources(spark, sources, str(tmp_path))
    assert sorted(os.listdir(tmp_path)) == ["routes", "users"]


def test_staging_validates_before_writing(spark, sf_small, tmp_path):
    sources = read_tables(spark, sf_small, SOURCE_TABLES)
    broken = dict(sources, users=sources["users"].drop("email"),
                  routes=sources["routes"].withColumn("price", F.col("price").cast("string")))
    problems = sorted(map(tuple, schemas.validate_sources(spark, broken).collect()))
    assert problems == [("routes", "price", "type", "string"), ("users", "email", "missing", None)]
    assert schemas.validate_sources(spark, sources).count() == 0
    target = str(tmp_path / "staging")
    with pytest.raises(schemas.SchemaError):
        staging.stage_sources(spark, broken, target)
    assert not os.path.exists(target)
    manifest = dict(_rows(staging.stage_sources(spark, sources, target)))
    assert manifest["route_details"] == sources["route_details"].count()
    for name in ("route_details", "routes", "destinations"):
        staged = spark.read.parquet(f"{target}/{name}")
        assert staged.schema == sources[name].schema
        # equal as multisets of rows, replays, NaN and nulls included
        assert staged.exceptAll(sources[name]).count() == 0
        assert sources[name].exceptAll(staged).count() == 0


def test_incremental_users_equal_full_rebuild(spark, sf_small, tmp_path):
    users = read_tables(spark, sf_small, ["users"])["users"]
    ct = jobs.change_time(users)
    cuts = sorted({r[0] for r in users.select(ct).where(ct.isNotNull()).collect()})
    state = str(tmp_path / "state")
    for cut in (cuts[len(cuts) // 3], cuts[2 * len(cuts) // 3]):
        jobs.merge_changed_users(spark, users.where(ct.isNull() | (ct <= F.lit(cut))), state)
    jobs.merge_changed_users(spark, users, state)
    final = jobs.merge_changed_users(spark, users, state)  # a repeated run does no harm
    assert _rows(final) == _rows(dim_users(users))


def test_cleaning_pass_writes_clean_tables(spark, sf_small, tmp_path):
    sources = read_tables(spark, sf_small, ["routes", "destinations"])
    manifest = dict(_rows(jobs.clean_sources(spark, sources, str(tmp_path / "clean"))))
    assert manifest == {"routes": sources["routes"].count(), "destinations": sources["destinations"].count()}
    routes = spark.read.parquet(str(tmp_path / "clean" / "routes"))
    assert dict(routes.dtypes)["created_at"] == "string"
    assert routes.where(F.isnan("price")).count() == 0
    nan_before = sources["routes"].where(F.isnan("price")).count()
    null_before = sources["routes"].where(F.col("price").isNull()).count()
    assert routes.where(F.col("price").isNull()).count() == nan_before + null_before
    dest = spark.read.parquet(str(tmp_path / "clean" / "destinations"))
    assert _rows(dest.select("open_time")) == _rows(sources["destinations"].select("open_time"))
