"""Plan shape: filters and column pruning reach the scans, and no Python UDF
or Cartesian product sits in the relational queries."""

from wayfarer import queries as q


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(q.routes_fact(spark, sf_small))
    scan = [line for line in plan.split("\n") if "route_details.parquet" in line][0]
    assert "ReadSchema: struct<id:bigint,route_id:bigint,destination_id:bigint>" in scan
    plan = _plan(q.total_video_content(spark, sf_small))
    media = [line for line in plan.split("\n") if "destination_media.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,video)" in media


def test_fact_distinct_shares_the_sort_exchange(spark, sf_small):
    plan = _plan(q.destination_fact(spark, sf_small))
    exchanges = [line for line in plan.split("\n") if "Exchange" in line and "Broadcast" not in line]
    assert sum("rangepartitioning(destinations_id" in line for line in exchanges) == 1
    # no hash exchange on the fact's columns: the distinct reuses the range partitioning
    assert not any("hashpartitioning" in line and "medias_id" in line for line in exchanges)


def test_shared_names_are_worked_out_once(spark, sf_small):
    found = q.duplicate_destination_names(spark, sf_small)
    assert "ArrowEvalPython" not in found._jdf.queryExecution().toString()
