"""Declared schemas of the stored tables and the label sets checked at load.

Ids are strings, measures exact decimals, times UTC timestamps.  Columns are in
feed order, which matters because text feeds bind columns by position.  Schemas
are DDL strings, accepted wherever Spark takes a schema; :func:`struct` parses one.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

ROADS = (
    "segment_id string, road_id string, from_lat decimal(9,6), from_lon decimal(9,6), "
    "to_lat decimal(9,6), to_lon decimal(9,6), length_m decimal(10,1), road_type string, "
    "lanes int, speed_limit_kph int, oneway int, municipality string, province string")
HISTORICAL_SPEEDS = (
    "segment_id string, timestamp timestamp, avg_speed_kph decimal(6,1), pct_freeflow decimal(5,3), "
    "vehicle_count int, interval_minutes int, source string")
INCIDENTS = (
    "incident_id string, timestamp timestamp, type string, severity int, lat decimal(9,6), "
    "lon decimal(9,6), affected_segment_id string, description string, source string")
WEATHER = (
    "station_id string, timestamp timestamp, lat decimal(9,6), lon decimal(9,6), "
    "temperature_c decimal(5,2), precip_mm_h decimal(6,2), wind_kph decimal(6,2), "
    "visibility_km decimal(6,2), wx_condition string, nearest_segment_id string")
TRUCK_PROFILES = (
    "truck_id string, max_weight_tons decimal(6,2), height_m decimal(5,2), width_m decimal(5,2), "
    "hazmat int")
DELIVERIES = (
    "delivery_id string, truck_id string, scheduled_departure_utc timestamp, "
    "scheduled_arrival_utc timestamp, origin_name string, origin_lat decimal(9,6), "
    "origin_lon decimal(9,6), destination_name string, destination_lat decimal(9,6), "
    "destination_lon decimal(9,6), priority string, commodity string, "
    "per_km_cost_rand decimal(10,2), per_hour_cost_rand decimal(10,2)")
ASSIGNMENTS_RAW = (
    "assignment_id string, delivery_id string, planned_departure_utc timestamp, "
    "planned_arrival_utc timestamp, planned_distance_km decimal(8,1), planned_duration_min int, "
    "route_segments string, status string, reason string")
ASSIGNMENTS = (
    "assignment_id string, delivery_id string, planned_departure_utc timestamp, "
    "planned_arrival_utc timestamp, planned_distance_km decimal(8,1), planned_duration_min int, "
    "route_segments array<string>, status string, reason string")
INCIDENT_EVENTS = (
    "event_id bigint, ts timestamp, segment_id string, type string, severity int")
POLLS = (
    "target string, ts timestamp, http_status int, duration_s double, body string")
METRIC_SAMPLES = (
    "metric string, labels map<string,string>, ts timestamp, value double")
VERTICES = (
    "model_id string, vertex_id bigint, x double, y double, z double, nx double, ny double, "
    "nz double, r double, g double, b double, score double")
TRIANGLES = (
    "model_id string, triangle_id bigint, v0 bigint, v1 bigint, v2 bigint")

# The four incident types the feed produces.
INCIDENT_TYPES = ("accident", "roadwork", "closure", "hazard")

TABLES = {
    "roads": ROADS,
    "historical_speeds": HISTORICAL_SPEEDS,
    "incidents": INCIDENTS,
    "weather": WEATHER,
    "truck_profiles": TRUCK_PROFILES,
    "deliveries": DELIVERIES,
    "assignments": ASSIGNMENTS_RAW,
    "incident_events": INCIDENT_EVENTS,
    "polls": POLLS,
    "metric_samples": METRIC_SAMPLES,
    "vertices": VERTICES,
    "triangles": TRIANGLES,
}


def struct(ddl: str) -> StructType:
    """Parse a DDL schema string (needs an active session)."""
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    """Column names of a flat DDL schema, in order, without a session."""
    names, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return names
