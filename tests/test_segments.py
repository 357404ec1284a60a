"""Hourly segment conditions and route travel times against plain Python."""

import json
from collections import defaultdict

import duckdb
import pytest

from tarmac.plans import segments

FIRST = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY file_row_number) AS nth " \
        "FROM read_parquet('{path}', file_row_number = true)) WHERE nth = 1"


def first_rows(folder, table, keys):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    found = con.execute(FIRST.format(keys=keys, path=f"{folder}/{table}.parquet"))
    names = [c[0] for c in found.description]
    return [dict(zip(names, row)) for row in found.fetchall()]


def mean(values):
    known = [float(v) for v in values if v is not None]
    return sum(known) / len(known) if known else None


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_hourly_conditions(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    hour = lambda row: row["timestamp"].strftime("%Y-%m-%d %H")
    readings, incidents, rain = defaultdict(list), defaultdict(int), defaultdict(list)
    for r in first_rows(folder, "historical_speeds", "segment_id, timestamp"):
        readings[r["segment_id"], hour(r)].append(r)
    for r in first_rows(folder, "incidents", "incident_id"):
        incidents[r["affected_segment_id"], hour(r)] += 1
    for r in first_rows(folder, "weather", "station_id, timestamp"):
        rain[r["nearest_segment_id"], hour(r)].append(r["precip_mm_h"])
    roads = {r["segment_id"]: (r["municipality"], r["road_type"]) for r in first_rows(folder, "roads", "segment_id")}
    got = (segments.hourly_segment_conditions(spark, folder)
           .selectExpr("*", "date_format(hour, 'yyyy-MM-dd HH') AS text").collect())
    assert len(got) == len(readings)
    for row in got:
        key = row.segment_id, row.text
        vehicles = [r["vehicle_count"] for r in readings[key] if r["vehicle_count"] is not None]
        assert (row.municipality, row.road_type) == roads.get(row.segment_id, (None, None))
        assert row.avg_speed == pytest.approx(mean(r["avg_speed_kph"] for r in readings[key]))
        assert row.avg_freeflow == pytest.approx(mean(r["pct_freeflow"] for r in readings[key]))
        assert row.vehicles == (sum(vehicles) if vehicles else None)
        assert row.incidents == incidents.get(key, 0) and row.rain == pytest.approx(mean(rain.get(key, [])))


def route_of(text):
    text = (text or "").strip(" \t\r\n")
    if text.startswith("[") and text.endswith("]"):
        try:
            return [str(x) for x in json.loads(text)]
        except ValueError:
            return []
    return [] if text.startswith("{") else [x.strip() for x in text.split(",") if x.strip()]


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_route_travel_times(spark, data_dir, size):
    folder = f"{data_dir}/{size}"
    speeds = defaultdict(list)
    for r in first_rows(folder, "historical_speeds", "segment_id, timestamp"):
        speeds[r["segment_id"]].append(r["avg_speed_kph"])
    length = {r["segment_id"]: r["length_m"] for r in first_rows(folder, "roads", "segment_id")}
    planned = {r["assignment_id"]: r for r in first_rows(folder, "assignments", "assignment_id")}
    got = segments.route_travel_times(spark, folder).collect()
    assert sorted(r.assignment_id for r in got) == sorted(planned)
    for row in got:
        route = route_of(planned[row.assignment_id]["route_segments"])
        timed = [(float(length[s]) / 1000, mean(speeds[s])) for s in route
                 if length.get(s) is not None and (mean(speeds[s]) or 0) > 0]
        assert (row.segments, row.timed) == (len(route), len(timed))
        assert row.route_km == (pytest.approx(sum(km for km, _ in timed)) if timed else None)
        assert row.expected_min == (pytest.approx(sum(60 * km / kph for km, kph in timed)) if timed else None)
        assert row.planned_duration_min == planned[row.assignment_id]["planned_duration_min"]
