"""All panels of one refresh against the query of each panel."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import telemetry as ops
from tarmac.plans import dashboards, telemetry

SINGLE = {"season_labels": "wx_season_info", "request_duration": "wx_request_duration_seconds", "api_up": "wx_api_up"}


def in_order(rows):
    """Keys and values apart: series may agree in all labels that a panel keeps."""
    rows = sorted((sorted(r.labels.items()), r.step_ts, r.value is not None, r.value) for r in rows)
    return [r[:3] for r in rows], [r[3] for r in rows]


def own_query(spark, folder, name):
    samples = spark.read.parquet(f"{folder}/metric_samples.parquet")
    aligned = lambda metric: ops.align_to_steps(ops.select_series(samples, metric), ops.table_grid(samples))
    if name in SINGLE:
        return aligned(SINGLE[name]).select("labels", "step_ts", "value")
    if name == "pressure_by_stat":
        return ops.sum_by(aligned("wx_pressure_pa"), ["stat"]).select(F.col("group_labels").alias("labels"), "step_ts", "value")
    rows = getattr(telemetry, name)(spark, folder)
    texts = [c for c, kind in rows.dtypes if kind == "string"]
    value, = (c for c, kind in rows.dtypes if kind == "double")
    labels = F.create_map(*[x for c in texts for x in (F.lit(c), F.col(c))]).cast("map<string,string>")
    return rows.select(labels.alias("labels"), "step_ts", F.col(value).alias("value"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_panel_equals_its_own_query(spark, data_dir, folder):
    folder = f"{data_dir}/{folder}"
    found = {}
    for r in dashboards.refresh_dashboards(spark, folder).collect():
        found.setdefault(r.panel, []).append(r)
    assert len(dashboards.PANELS) == 18
    for panel in dashboards.PANELS:
        keys, values = in_order(own_query(spark, folder, panel.name).collect())
        found_keys, found_values = in_order(found.get(panel.name, []))
        assert found_keys == keys and found_values == pytest.approx(values, nan_ok=True), panel.name
    assert len(found) > 12


def test_samples_are_read_once_for_each_kind(spark, sf01, monkeypatch):
    plans = []
    monkeypatch.setattr(dashboards, "materialize", lambda df, path: plans.append(df) or df)
    dashboards.evaluate_panels(spark.read.parquet(f"{sf01}/metric_samples.parquet"))
    plan = plans[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2


def test_a_new_refresh_replaces_the_last(spark, data_dir, tmp_dir):
    samples = spark.read.parquet(f"{data_dir}/sf0.001/metric_samples.parquet")
    first = dashboards.refresh(spark, samples, tmp_dir).count()
    assert first and dashboards.refresh(spark, samples.where("metric = 'wx_api_up'"), tmp_dir).count() < first
    assert {r.panel for r in dashboards.current_panels(spark, tmp_dir).select("panel").distinct().collect()} == {"api_up"}
    assert dashboards.refresh(spark, samples.limit(0), tmp_dir).count() == 0
