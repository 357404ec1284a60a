"""Route rule, CSV feeds, first-row-wins, idempotent and all-or-nothing loads."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions.routes import route_parts
from tarmac.operators import ingest

ROUTE_CASES = [
    (None, [], False),
    ("", [], False),
    (" \t\n", [], False),
    ("S1, S2,,S3", ["S1", "S2", "S3"], False),
    ('["S1","S1","S2"]', ["S1", "S1", "S2"], False),
    ("S1;S2", ["S1;S2"], False),
    ("[1,2]", ["1", "2"], False),
    ("[1.50, -2e3]", ["1.50", "-2e3"], False),
    ('  ["a\\"b", "c,d"]  ', ['a"b', "c,d"], False),
    ("['S1']", None, True),
    ("[S1]", None, True),
    ('{"a":1}', None, True),
    ("[null]", None, True),
    ('[{"a":1}]', None, True),
    ('["a\\qb"]', None, True),
    ('["a\tb"]', None, True),
    ("[" + ", ".join(f'"S{k}"' for k in range(10_000)) + "]", [f"S{k}" for k in range(10_000)], False),
    ('["' + "x\\n" * 20_000 + '"]', ["x\n" * 20_000], False),
]


def _routes(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, raw string")
    route, rejected = route_parts("raw")
    return [(r.route, r.rejected) for r in df.select("i", route.alias("route"), rejected.alias("rejected"))
            .orderBy("i").collect()]


def test_route_rule_cases(spark):
    got = _routes(spark, [c[0] for c in ROUTE_CASES])
    assert got == [(c[1], c[2]) for c in ROUTE_CASES]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="S0123456789;_- ", min_size=1, max_size=6).map(str.strip)
                .filter(lambda s: s != ""), max_size=6))
def test_route_join_law(spark, items):
    # A route joined with commas and normalized again gives itself.
    text = ",".join(items)
    [(route, rejected)] = _routes(spark, [text])
    assert rejected is False
    assert route == items


def _write_csv(path, header, rows):
    """Write a made-up feed file for a test."""
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(header + "\n")
        for r in rows:
            fh.write(r + "\n")


def test_roads_csv_binds_headers_by_alias_and_first_row_wins(spark, tmp_dir):
    feed = os.path.join(tmp_dir, "roads.csv")
    _write_csv(feed, "seg_id,city,speed_limit,extra,road_type,from_latitude",
               ["S1,Oakmere ,60,x,primary,1.5", "S2,VRYSTAD,,y,,", "S1,Later,80,z,trunk,2.5"])
    target = os.path.join(tmp_dir, "store", "roads")
    assert ingest.load_table(spark, "roads", feed, target) == 2
    rows = {r.segment_id: r for r in ingest.read_stored(spark, target, ingest.SPECS["roads"]).collect()}
    assert rows["S1"].municipality == "Oakmere " and rows["S1"].speed_limit_kph == 60
    assert float(rows["S1"].from_lat) == 1.5 and rows["S1"].road_id is None
    assert rows["S2"].speed_limit_kph is None and rows["S2"].road_type is None
    # A rerun adds nothing and changes nothing.
    assert ingest.load_table(spark, "roads", feed, target) == 0
    assert ingest.read_stored(spark, target, ingest.SPECS["roads"]).count() == 2


def test_bad_value_fails_load_and_writes_nothing(spark, tmp_dir):
    feed = os.path.join(tmp_dir, "truck_profiles.csv")
    _write_csv(feed, "truck_id,max_weight_tons,height_m,width_m,hazmat", ["T1,10.5,4,2.5,1", "T2,heavy,4,2.5,0"])
    target = os.path.join(tmp_dir, "store", "truck_profiles")
    with pytest.raises(ingest.LoadError):
        ingest.load_table(spark, "truck_profiles", feed, target)
    assert not os.path.exists(target)


def test_incident_type_labels_are_checked(spark, tmp_dir):
    feed = os.path.join(tmp_dir, "incidents.csv")
    _write_csv(feed, "incident_id,timestamp,type,severity,lat,lon,affected_segment_id,description,source",
               ["I1,2026-03-02 10:00:00,accident,3,,,S1,,x", "I2,2026-03-02 11:00:00,Accident,3,,,S1,,x"])
    with pytest.raises(ingest.LoadError):
        ingest.load_table(spark, "incidents", feed, os.path.join(tmp_dir, "s", "incidents"))


def test_bracketed_route_that_is_not_json_fails_assignments(spark, tmp_dir):
    feed = os.path.join(tmp_dir, "assignments.csv")
    header = ("assignment_id,delivery_id,planned_departure_utc,planned_arrival_utc,planned_distance_km,"
              "planned_duration_min,route_segments,status,reason")
    _write_csv(feed, header, ['A1,D1,,,1.5,10,"S1, S2",,', "A2,D1,,,1.5,10,[S1],,"])
    with pytest.raises(ingest.LoadError):
        ingest.load_table(spark, "assignments", feed, os.path.join(tmp_dir, "s", "assignments"))


def test_speeds_first_row_wins_and_partition_by_day(spark, sf01, tmp_dir):
    target = os.path.join(tmp_dir, "store", "historical_speeds")
    feed = f"{sf01}/historical_speeds.parquet"
    added = ingest.load_table(spark, "historical_speeds", feed, target)
    raw = spark.read.parquet(feed).select("*", "_metadata.row_index")
    first = (raw.groupBy("segment_id", "timestamp").agg(F.min("row_index").alias("row_index"))
             .join(raw, ["segment_id", "timestamp", "row_index"]).drop("row_index"))
    stored = ingest.read_stored(spark, target, ingest.SPECS["historical_speeds"])
    assert added == first.count() == stored.count()
    assert stored.exceptAll(first.select(*stored.columns)).count() == 0
    assert any(name.startswith("day=") for name in os.listdir(target))
    assert ingest.load_table(spark, "historical_speeds", feed, target) == 0


def test_load_dataset_all_or_nothing(spark, sf01, tmp_dir):
    folder = os.path.join(tmp_dir, "feeds")
    os.makedirs(folder)
    _write_csv(os.path.join(folder, "truck_profiles.csv"), "truck_id,max_weight_tons,height_m,width_m,hazmat",
               ["T1,10.5,4,2.5,1"])
    _write_csv(os.path.join(folder, "incidents.csv"),
               "incident_id,timestamp,type,severity,lat,lon,affected_segment_id,description,source",
               ["I1,not-a-time,accident,3,,,S1,,x"])
    warehouse = os.path.join(tmp_dir, "wh")
    out = {r.table_name: r for r in ingest.load_dataset(spark, folder, warehouse).collect()}
    assert out["incidents"].status == "failed"
    assert out["truck_profiles"].status == "not written" and out["truck_profiles"].rows_added == 0
    assert out["roads"].status == "missing" and out["roads"].rows_read == 0
    assert not os.path.exists(warehouse)


def test_a_short_row_stops_the_whole_dataset(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "feeds")
    os.makedirs(folder)
    _write_csv(os.path.join(folder, "roads.csv"), "segment_id,road_id", ["S1,R1"])
    _write_csv(os.path.join(folder, "truck_profiles.csv"), "truck_id,max_weight_tons,height_m,width_m,hazmat",
               ["T1,10.5,4,2.5,1", "T2,10.5"])
    warehouse = os.path.join(tmp_dir, "wh")
    out = {r.table_name: r.status for r in ingest.load_dataset(spark, folder, warehouse).collect()}
    assert out["truck_profiles"] == "failed" and out["roads"] == "not written" and not os.path.exists(warehouse)


@pytest.mark.parametrize("table", ["incidents", "historical_speeds"])
def test_reload_after_a_stopped_first_load_adds_nothing(spark, data_dir, tmp_dir, table):
    """Without _SUCCESS a folder looks as if its first load was stopped while files were put in place."""
    target, feed = os.path.join(tmp_dir, "store"), os.path.join(data_dir, "sf0.001", f"{table}.parquet")
    added = ingest.load_table(spark, table, feed, target)
    os.remove(os.path.join(target, "_SUCCESS"))
    assert ingest.load_table(spark, table, feed, target) == 0
    assert added == ingest.read_stored(spark, target, ingest.SPECS[table]).count() > 0


def test_load_dataset_twice_adds_nothing(spark, sf01, tmp_dir):
    warehouse = os.path.join(tmp_dir, "wh")
    first = {r.table_name: r for r in ingest.load_dataset(spark, sf01, warehouse).collect()}
    assert all(r.status == "loaded" for r in first.values())
    assert first["roads"].rows_added == spark.read.parquet(f"{sf01}/roads.parquet").select("segment_id").distinct().count()
    second = {r.table_name: r for r in ingest.load_dataset(spark, sf01, warehouse).collect()}
    assert all(r.rows_added == 0 for r in second.values())


def test_append_rows_twice_doubles(spark, sf01, tmp_dir):
    spec = ingest.SPECS["incidents"]
    target = os.path.join(tmp_dir, "s", "incidents")
    feed = ingest.prepare_feed(spark, "incidents", f"{sf01}/incidents.parquet")
    n = feed.rows_read
    ingest.append_rows(spark, feed.typed.drop(ingest.ORDER), target, spec)
    ingest.append_rows(spark, feed.typed.drop(ingest.ORDER), target, spec)
    assert ingest.read_stored(spark, target, spec).count() == 2 * n


def test_multiline_csv_feed(spark, tmp_dir):
    feed = os.path.join(tmp_dir, "incidents.csv")
    with open(feed, "w", encoding="utf-8") as fh:
        # A made-up incident whose quoted description spans two lines.
        fh.write("incident_id,timestamp,type,severity,lat,lon,affected_segment_id,description,source\n")
        fh.write('I1,2026-03-02 10:00:00,hazard,2,,,S1,"two\nlines",x\n')
    from tarmac.sources.feeds import read_staged_csv
    from tarmac.schemas import INCIDENTS
    rows = read_staged_csv(spark, feed, INCIDENTS, multi_line=True).collect()
    assert len(rows) == 1 and rows[0].description == "two\nlines"


def _only_speeds(spark, tmp_dir):
    spark.read.parquet(f"{tmp_dir}/speeds.parquet").write.parquet(f"{tmp_dir}/feeds/historical_speeds.parquet")
    return f"{tmp_dir}/feeds"


def test_loads_of_many_rows_are_dealt_into_more_parts(spark, tmp_dir, monkeypatch):
    from tarmac import schemas
    from tarmac.operators import ingest
    (spark.range(40).selectExpr("concat('S', id) segment_id", "timestamp_seconds(3600 * id) timestamp", "50BD avg_speed_kph",
                                "1BD pct_freeflow", "3 vehicle_count", "5 interval_minutes", "'test' source")
     .to(schemas.struct(schemas.HISTORICAL_SPEEDS)).write.parquet(f"{tmp_dir}/speeds.parquet"))
    parts, append = [], ingest._append
    setting = lambda: int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 4, raising=False)
    monkeypatch.setattr(ingest, "_append", lambda *args: parts.append(setting()) or append(*args))
    before = setting()
    assert ingest.load_table(spark, "historical_speeds", f"{tmp_dir}/speeds.parquet", f"{tmp_dir}/stored") == 40
    assert parts == [10] and setting() == before
    ingest.load_dataset(spark, _only_speeds(spark, tmp_dir), f"{tmp_dir}/warehouse")
    assert parts == [10, 10] and setting() == before
