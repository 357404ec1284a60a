"""Histogram, share, pivot and profile on built rows."""

from tarmac.operators import reports as ops


def test_histogram_edges_and_last_bin(spark):
    values = [0.0, 0.5, 1.0, 2.5, 10.0, None, 9.999, 5.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = ops.histogram(df, "v", bins=20).collect()
    assert len(rows) == 20 and sum(r["count"] for r in rows) == 7
    assert rows[0]["lower"] == 0.0 and rows[-1]["upper"] == 10.0
    assert rows[-1]["count"] == 2          # 9.999 and the maximum
    assert rows[10]["count"] == 1           # 5.0 sits on an edge and goes up


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = ops.histogram(df, "v", bins=20).collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5 and sum(r["count"] for r in rows) == 2
    empty = spark.createDataFrame([(None,)], "v double")
    assert ops.histogram(empty, "v").count() == 0


def test_share_of_total_drops_null_keys(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), (None, 5)], "k string, n long")
    got = {r.k: (r.total, r.pct) for r in ops.share_of_total(df, "k", "n").collect()}
    assert got == {"a": (3, 75.0), "b": (1, 25.0)}


def test_pivot_matrix_fixed_columns(spark):
    df = spark.createDataFrame([("m", "accident", 1.0), ("m", "flood", 2.0), ("p", "hazard", 3.0),
                                (None, "accident", 4.0)], "road_type string, incident_type string, avg_speed double")
    rows = {r.road_type: r for r in ops.pivot_matrix(df, "road_type", "incident_type", "avg_speed",
                                                      ["accident", "roadwork", "closure", "hazard"]).collect()}
    assert set(rows) == {"m", "p"}
    assert rows["m"].accident == 1.0 and rows["m"].hazard is None and rows["p"].hazard == 3.0


def test_profile_columns(spark):
    df = spark.createDataFrame([("Oakmère", 0, 1.5), (None, 10, 2.5), ("ab", 5, None)],
                               "name string, n int, x double")
    rows = {r.column_name: r for r in ops.profile_columns(df, "d").collect()}
    assert rows["name"].width == len("Oakmère") + 3 and rows["name"].is_numeric is False
    assert rows["n"].is_numeric and rows["n"].median_value == 5.0 and rows["n"].min_value == 0.0
    assert rows["x"].median_value == 2.0 and rows["x"].max_value == 2.5


def test_export_report_reruns_into_new_run_folders(spark, data_dir, tmp_dir):
    import os
    from tarmac.plans.reports import TEXT_OPTIONS, current_report, delivery_cost_rows, export_report
    sf = os.path.join(data_dir, "sf0.001")
    first = {r.dataset: (r.rows, r.columns) for r in export_report(spark, sf, tmp_dir).collect()}
    second = {r.dataset: (r.rows, r.columns) for r in export_report(spark, sf, tmp_dir).collect()}
    assert first == second and set(first) == {"Incidents_by_Municipality", "Speed_by_RoadType", "Delivery_Costs"}
    runs = sorted(os.listdir(tmp_dir))
    assert len(runs) == 2 and all(os.path.isdir(os.path.join(tmp_dir, r, "Column_Profile")) for r in runs)
    assert current_report(spark, tmp_dir).endswith(runs[-1])
    stored = spark.read.options(**TEXT_OPTIONS, multiLine=True).csv(f"{current_report(spark, tmp_dir)}/Delivery_Costs")
    want = delivery_cost_rows(spark, sf)
    texts = [c for c, kind in want.dtypes if kind == "string"]
    clean = lambda df: sorted(tuple(x or "" for x in r) for r in df.select(*texts).collect())
    assert clean(stored) == clean(want)


def test_utc_text_in_a_zone_with_daylight_saving(spark):
    import datetime
    from tarmac.functions.columns import utc_text
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = [datetime.datetime(2026, 3, 8, 2, 30, 9, tzinfo=datetime.timezone.utc),
              datetime.datetime(2026, 11, 1, 1, 59, 59, tzinfo=datetime.timezone.utc)]
        df = spark.createDataFrame([(t,) for t in at], "t timestamp")
        got = [tuple(r) for r in df.select(utc_text("t", "yyyy-MM-dd HH:mm"), utc_text("t", "yyyyMMddHHmmss")).collect()]
        assert got == [("2026-03-08 02:30", "20260308023009"), ("2026-11-01 01:59", "20261101015959")]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_obj_faces_must_be_triangles(spark, tmp_dir):
    """The mesh file is made up for the test."""
    import os
    import pytest
    from tarmac.sources.obj import FaceError, read_obj_meshes
    with open(os.path.join(tmp_dir, "quad.obj"), "w") as f:
        f.write("v 0 0 0\nv 1 0 0\nv 1 1 0\nv 0 1 0\nf 1 2 3 4\n")
    with pytest.raises(FaceError):
        read_obj_meshes(spark, tmp_dir)
