"""Loading and reporting as one job: all tables change together, and the report reads the stored tables."""

import os
import shutil

import pytest

from tarmac.operators import ingest
from tarmac.plans import reports
from tarmac.sources import versions

from .conftest import normalize


def state(spark, warehouse):
    stored = ingest.StoredDataset(spark, warehouse)
    return stored.version, {t: getattr(stored, t).count() for t in ingest.LOAD_ORDER}


@pytest.mark.parametrize("stop", [1, 4, 7])
def test_a_stop_between_two_tables_leaves_the_old_dataset(spark, data_dir, tmp_dir, monkeypatch, stop):
    warehouse = os.path.join(tmp_dir, "wh")
    ingest.load_dataset(spark, f"{data_dir}/sf0.001", warehouse)
    before = state(spark, warehouse)
    added, write, publish = [], ingest.add_unseen, versions.publish

    def stopping(*args):
        added.append(write(*args))
        if len(added) == stop:
            raise KeyboardInterrupt
        return added[-1]
    monkeypatch.setattr(ingest, "add_unseen", stopping)
    with pytest.raises(KeyboardInterrupt):
        ingest.load_dataset(spark, f"{data_dir}/sf0.01", warehouse)
    assert state(spark, warehouse) == before
    if stop == 7:
        monkeypatch.setattr(ingest, "add_unseen", write)
        ingest.load_dataset(spark, f"{data_dir}/sf0.01", warehouse)
        version, counts = state(spark, warehouse)
        assert version == before[0] + 1 and counts["historical_speeds"] > before[1]["historical_speeds"]


def test_two_writers_cannot_publish_the_same_version(spark, tmp_dir):
    assert versions.current(spark, tmp_dir) == (0, {})
    assert versions.publish(spark, tmp_dir, 0, {"t": ["a"]}) == 1
    with pytest.raises(RuntimeError):
        versions.publish(spark, tmp_dir, 0, {"t": ["b"]})
    assert versions.current(spark, tmp_dir) == (1, {"t": ["a"]})


def test_report_comes_from_first_rows_and_a_rerun_repeats_it(spark, sf01, tmp_dir):
    run = lambda: normalize(map(tuple, reports.feeds_to_report(spark, sf01, f"{tmp_dir}/wh", f"{tmp_dir}/out").collect()))
    rows = run()
    assert rows == run()
    assert {r[0] for r in rows} == {"incident_type_share", "speed_by_road_and_incident_type", "route_duration_by_road_type",
                                    "daily_speed_vs_rain", "delivery_cost_histogram", "distance_vs_duration"}
    # The same charts from the feeds with repeated keys taken out by hand.
    for table, spec in ingest.SPECS.items():
        feed = spark.read.parquet(f"{sf01}/{table}.parquet").select("*", "_metadata.row_index")
        ingest.first_per_key(feed, spec.keys, "row_index").write.parquet(f"{tmp_dir}/first/{table}.parquet")
    assert rows == normalize(map(tuple, reports.chart_data(reports.Tables(spark, f"{tmp_dir}/first")).collect()))
    assert len(os.listdir(f"{tmp_dir}/out/sheets")) == 2 and reports.current_report(spark, f"{tmp_dir}/out/sheets")


def test_a_bad_feed_reports_nothing(spark, data_dir, tmp_dir):
    feeds = os.path.join(tmp_dir, "feeds")
    shutil.copytree(f"{data_dir}/sf0.001", feeds)
    os.chmod(feeds, 0o755)
    os.rename(f"{feeds}/incidents.parquet", f"{feeds}/kept")
    with open(f"{feeds}/incidents.csv", "w") as fh:  # a made-up feed whose only row has no valid time
        fh.write("incident_id,timestamp,type,severity,lat,lon,affected_segment_id,description,source\nI1,never,accident,3,,,S1,,x\n")
    with pytest.raises(ValueError):
        reports.feeds_to_report(spark, feeds, f"{tmp_dir}/wh", f"{tmp_dir}/out")
    assert not os.path.exists(f"{tmp_dir}/wh") and not os.path.exists(f"{tmp_dir}/out")
