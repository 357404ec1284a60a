"""The live incident report: batches, replays, stops and restarts all give the same counts."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators.incidents import EmptyRoadsError
from tarmac.plans import incidents as plans
from tarmac.sources import versions
from tarmac.streaming import incident_report
from tarmac.streaming.incidents import event_stream

from .conftest import normalize

@pytest.fixture(params=["sf0.01", "odd"])
def case(request, data_dir, duck):
    folder = f"{data_dir}/{request.param}"
    return folder, normalize(duck.execute(incident_report.LIVE_INCIDENT_REPORT_SQL.format(folder=folder)).fetchall())


def test_equals_one_query_over_all_events(spark, case):
    folder, expected = case
    assert normalize(map(tuple, plans.live_incident_report(spark, folder).collect())) == expected


def test_batches_replays_and_stops_change_nothing(spark, sf01, duck, tmp_dir, monkeypatch):
    monkeypatch.setattr(incident_report, "TOGETHER", 3)
    events = spark.read.parquet(f"{sf01}/incident_events.parquet").select("*", "_metadata.row_index")
    segments = incident_report.prepare_segments(spark, f"{sf01}/roads.parquet", f"{tmp_dir}/segments")
    source, target = f"{tmp_dir}/events", f"{tmp_dir}/report"
    os.makedirs(source)
    n, publish = events.count(), versions.publish
    for turn, part in enumerate([0, 1, 0, 2, 3, 4]):  # the third file repeats the first
        rows = events.where((F.col("row_index") >= part * n // 5) & (F.col("row_index") < (part + 1) * n // 5))
        rows.drop("row_index").coalesce(1).write.parquet(f"{tmp_dir}/{turn}")
        file, = (f for f in os.listdir(f"{tmp_dir}/{turn}") if f.endswith(".parquet"))
        os.link(f"{tmp_dir}/{turn}/{file}", f"{source}/{turn}.parquet")
        run = lambda checkpoint="checkpoint": incident_report.start_incident_report(
            spark, event_stream(spark, source), segments, target, f"{tmp_dir}/{checkpoint}", available_now=True).awaitTermination()
        if turn == 3:  # stopped when all files are written and none is published yet
            def stop(*args):
                raise RuntimeError("stopped")
            monkeypatch.setattr(versions, "publish", stop)
            with pytest.raises(Exception, match="stopped"):
                run()
            monkeypatch.setattr(versions, "publish", publish)
        run()
    run("another-checkpoint")  # everything again
    got = incident_report.current_report(spark, target)
    assert normalize(map(tuple, got.collect())) == normalize(duck.execute(incident_report.LIVE_INCIDENT_REPORT_SQL.format(folder=sf01)).fetchall())
    stored = incident_report.stored_incidents(spark, target)
    known = stored.join(segments, F.col("affected_segment_id") == F.col("segment_id")).count()
    assert stored.count() == stored.select("incident_id").distinct().count() and got.agg(F.sum("incidents")).first()[0] == known


def test_no_roads_stop_the_report_at_its_start(spark, tmp_dir, sf01):
    spark.read.parquet(f"{sf01}/roads.parquet").limit(0).write.parquet(f"{tmp_dir}/roads.parquet")
    with pytest.raises(EmptyRoadsError):
        plans.live_incident_report(spark, tmp_dir)
