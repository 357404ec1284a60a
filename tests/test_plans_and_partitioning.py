"""Physical-plan checks and partition independence of the analyses."""

import inspect

import pytest
from pyspark.sql import DataFrame

from tarmac.plans import geometry, reports, telemetry, traffic
from tarmac.sources import tables
from tests.conftest import normalize

# Jobs that write or stream while they run are exercised elsewhere.
SIDE_EFFECTS = {"export_report", "fixed_query_run", "latest_metric_values_stream", "poll_exporter_stream",
                "smooth_taubin", "mesh_cleanup", "mesh_cleanup_stages"}


def _jobs():
    for module in (traffic, reports, telemetry, geometry):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in SIDE_EFFECTS:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if params[:2] == ["spark", "folder"] and len(params) == 2 and returns_frame:
                yield name, fn


JOBS = sorted(_jobs())


@pytest.mark.parametrize("name,job", JOBS, ids=[j[0] for j in JOBS])
def test_plan_has_no_pair_explosion_or_row_udf(spark, sf01, name, job):
    plan = job(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan
    if name != "estimate_normals":
        assert "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name", ["avg_speed_by_road_type", "incidents_by_municipality_type",
                                  "route_duration_by_road_type", "speed_volume_timeline", "poll_health"])
def test_results_do_not_depend_on_partitioning(spark, sf01, tmp_dir, name):
    job = {**dict(_jobs())}[name]
    base = normalize(map(tuple, job(spark, sf01).collect()))
    # The same tables split into many small files give the same answer.
    for t in ("roads", "historical_speeds", "incidents", "weather", "truck_profiles", "deliveries",
              "assignments", "polls"):
        tables.write_table(tables.read_table(spark, sf01, t).repartition(13), tmp_dir, t)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        again = normalize(map(tuple, job(spark, tmp_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert base == again


def test_register_tables_for_sql(spark, sf01):
    tables.register_tables(spark, sf01, ["roads"])
    n = spark.sql("SELECT count(*) AS n FROM roads").first().n
    assert n == tables.read_table(spark, sf01, "roads").count()
