"""Fixed traffic and freight analyses.

Joins between a fact table and a dimension are written as "aggregate the fact
per join key, then join": the big side shrinks to one row per key before the
shuffle, partial aggregation absorbs hot keys (a freeway segment with a tenth of
all readings), and the join multiplicities the analyses depend on are kept by
multiplying the per-key sums and counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import exact_mean, ratio, utc_date, utc_hour


def roads_preview(roads: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` road rows, unchanged: a quick presence check."""
    return roads.limit(n)


def severe_incidents(incidents: DataFrame, min_severity: int = 3) -> DataFrame:
    """Incidents with severity >= ``min_severity``, newest first."""
    return (incidents.where(F.col("severity") >= min_severity)
            .select("incident_id", "type", "severity", "timestamp", "affected_segment_id")
            .orderBy(F.col("timestamp").desc()))


def segments_per_municipality(roads: DataFrame) -> DataFrame:
    """Road rows per exact municipality text, largest first."""
    return (roads.groupBy("municipality").agg(F.count(F.lit(1)).alias("num_segments"))
            .orderBy(F.col("num_segments").desc()))


def _speed_stats_per_segment(speeds: DataFrame) -> DataFrame:
    return speeds.groupBy("segment_id").agg(
        F.sum("avg_speed_kph").alias("sum_speed"), F.count("avg_speed_kph").alias("n_speed"),
        F.sum("vehicle_count").alias("sum_vc"), F.count("vehicle_count").alias("n_vc"),
        F.min("vehicle_count").alias("min_vc"), F.max("vehicle_count").alias("max_vc"),
        F.count(F.lit(1)).alias("n_rows"))


def volume_by_road_type(speeds: DataFrame, roads: DataFrame) -> DataFrame:
    """Mean, minimum and maximum vehicle count of readings per road type."""
    per_seg = _speed_stats_per_segment(speeds.select("segment_id", "avg_speed_kph", "vehicle_count"))
    joined = per_seg.join(roads.select("segment_id", "road_type"), "segment_id")
    return joined.groupBy("road_type").agg(
        ratio(F.sum("sum_vc"), F.sum("n_vc")).alias("avg_volume"),
        F.min("min_vc").alias("min_volume"), F.max("max_vc").alias("max_volume"))


def deliveries_with_trucks(deliveries: DataFrame, trucks: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` delivery-truck pairs with capacity and hazmat flag."""
    return (deliveries.select("delivery_id", "truck_id", "origin_name", "destination_name")
            .join(trucks.select("truck_id", "max_weight_tons", "hazmat"), "truck_id")
            .select("delivery_id", "origin_name", "destination_name", "max_weight_tons", "hazmat")
            .limit(n))


def avg_speed_by_road_type(speeds: DataFrame, roads: DataFrame) -> DataFrame:
    """Unweighted mean reading speed per road type, fastest first."""
    per_seg = speeds.groupBy("segment_id").agg(
        F.sum("avg_speed_kph").alias("sum_speed"), F.count("avg_speed_kph").alias("n_speed"))
    joined = per_seg.join(roads.select("segment_id", "road_type"), "segment_id")
    return (joined.groupBy("road_type")
            .agg(ratio(F.sum("sum_speed"), F.sum("n_speed")).alias("avg_speed"))
            .orderBy(F.col("avg_speed").desc_nulls_first()))


def top_incident_municipalities(incidents: DataFrame, roads: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` municipalities with the most incidents on their segments."""
    per_seg = (incidents.where(F.col("affected_segment_id").isNotNull())
               .groupBy(F.col("affected_segment_id").alias("segment_id"))
               .agg(F.count(F.lit(1)).alias("n")))
    joined = per_seg.join(roads.select("segment_id", "municipality"), "segment_id")
    return (joined.groupBy("municipality").agg(F.sum("n").alias("total_incidents"))
            .orderBy(F.col("total_incidents").desc(), F.col("municipality").asc_nulls_last())
            .limit(k))


def plan_by_priority(assignments: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Mean planned distance and duration of assignments per delivery priority."""
    per_delivery = assignments.groupBy("delivery_id").agg(
        F.sum("planned_distance_km").alias("sum_dist"), F.count("planned_distance_km").alias("n_dist"),
        F.sum("planned_duration_min").alias("sum_dur"), F.count("planned_duration_min").alias("n_dur"))
    joined = per_delivery.join(deliveries.select("delivery_id", "priority"), "delivery_id")
    return joined.groupBy("priority").agg(
        ratio(F.sum("sum_dist"), F.sum("n_dist")).alias("avg_distance"),
        ratio(F.sum("sum_dur"), F.sum("n_dur")).alias("avg_duration"))


def daily_avg_speed(speeds: DataFrame) -> DataFrame:
    """Mean reading speed per UTC calendar day, ascending."""
    return (speeds.groupBy(utc_date("timestamp").alias("day"))
            .agg(exact_mean("avg_speed_kph").alias("avg_daily_speed"))
            .orderBy("day"))


def rain_impact_on_speed(speeds: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean reading speed in rainy versus dry hours on the same segment.

    A reading pairs with every observation on its segment in the same UTC clock
    hour; NULL precipitation counts as dry.  Both sides are reduced to one row
    per (segment, hour) before the join.
    """
    s = speeds.groupBy("segment_id", utc_hour("timestamp").alias("hour")).agg(
        F.sum("avg_speed_kph").alias("sum_speed"), F.count("avg_speed_kph").alias("n_speed"),
        F.count(F.lit(1)).alias("n_rows"))
    rainy = F.coalesce(F.col("precip_mm_h") > 0, F.lit(False))
    w = (weather.where(F.col("nearest_segment_id").isNotNull())
         .groupBy(F.col("nearest_segment_id").alias("segment_id"), utc_hour("timestamp").alias("hour"))
         .agg(F.count(F.when(rainy, 1)).alias("n_rainy"), F.count(F.when(~rainy, 1)).alias("n_dry")))
    j = s.join(w, ["segment_id", "hour"])
    stacked = j.select(F.explode(F.array(
        F.struct(F.lit("Rainy").alias("condition"), F.col("n_rainy").alias("w"),
                 "sum_speed", "n_speed", "n_rows"),
        F.struct(F.lit("Dry").alias("condition"), F.col("n_dry").alias("w"),
                 "sum_speed", "n_speed", "n_rows"))).alias("c")).select("c.*")
    return (stacked.where(F.col("w") > 0).groupBy("condition")
            .agg(ratio(F.sum(F.col("sum_speed") * F.col("w")), F.sum(F.col("n_speed") * F.col("w")))
                 .alias("avg_speed")))


def hazmat_deliveries(deliveries: DataFrame, trucks: DataFrame) -> DataFrame:
    """Distinct deliveries whose truck has any profile row flagged hazmat."""
    hazmat = trucks.where(F.col("hazmat") == 1).select("truck_id")
    carried = deliveries.select("delivery_id", "truck_id").join(hazmat, "truck_id", "left_semi")
    return carried.agg(F.count_distinct("delivery_id").alias("hazmat_deliveries"))


def busiest_segments(speeds: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` segments with the largest vehicle total; NULL totals rank first."""
    return (speeds.groupBy("segment_id").agg(F.sum("vehicle_count").alias("total_vehicles"))
            .orderBy(F.col("total_vehicles").desc_nulls_first(), "segment_id")
            .limit(k))


def avg_delivery_costs(deliveries: DataFrame) -> DataFrame:
    """Mean per-km and per-hour cost over all delivery rows."""
    return deliveries.agg(exact_mean("per_km_cost_rand").alias("avg_cost_per_km"),
                          exact_mean("per_hour_cost_rand").alias("avg_cost_per_hour"))


def delivery_punctuality(assignments: DataFrame, deliveries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` assignment-delivery pairs planned to arrive latest against schedule."""
    pairs = (assignments.select("delivery_id", "planned_arrival_utc")
             .join(deliveries.select("delivery_id", "scheduled_arrival_utc"), "delivery_id"))
    return (pairs.select("delivery_id",
                         (F.col("planned_arrival_utc") - F.col("scheduled_arrival_utc"))
                         .alias("arrival_diff"))
            .orderBy(F.col("arrival_diff").desc_nulls_last(), "delivery_id")
            .limit(k))


def severity_distribution(incidents: DataFrame) -> DataFrame:
    """Incident rows per severity, ascending, NULL last."""
    return (incidents.groupBy("severity").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("severity").asc_nulls_last()))


# The analyses above as plain SQL joins (DuckDB dialect), used to check them.
SEGMENTS_PER_MUNICIPALITY_SQL = """
SELECT municipality, count(*)::BIGINT AS num_segments FROM roads GROUP BY municipality
"""
VOLUME_BY_ROAD_TYPE_SQL = """
SELECT r.road_type, avg(h.vehicle_count)::DOUBLE AS avg_volume,
       min(h.vehicle_count) AS min_volume, max(h.vehicle_count) AS max_volume
FROM historical_speeds h JOIN roads r ON h.segment_id = r.segment_id GROUP BY r.road_type
"""
AVG_SPEED_BY_ROAD_TYPE_SQL = """
SELECT r.road_type, avg(h.avg_speed_kph)::DOUBLE AS avg_speed
FROM historical_speeds h JOIN roads r ON h.segment_id = r.segment_id GROUP BY r.road_type
"""
PLAN_BY_PRIORITY_SQL = """
SELECT d.priority, avg(a.planned_distance_km)::DOUBLE AS avg_distance,
       avg(a.planned_duration_min)::DOUBLE AS avg_duration
FROM assignments a JOIN deliveries d ON a.delivery_id = d.delivery_id GROUP BY d.priority
"""
DAILY_AVG_SPEED_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, avg(avg_speed_kph)::DOUBLE AS avg_daily_speed
FROM historical_speeds GROUP BY 1
"""
RAIN_IMPACT_ON_SPEED_SQL = """
SELECT CASE WHEN w.precip_mm_h > 0 THEN 'Rainy' ELSE 'Dry' END AS condition,
       avg(h.avg_speed_kph)::DOUBLE AS avg_speed
FROM historical_speeds h JOIN weather w
  ON h.segment_id = w.nearest_segment_id
 AND date_trunc('hour', timezone('UTC', h."timestamp")) = date_trunc('hour', timezone('UTC', w."timestamp"))
GROUP BY 1
"""
HAZMAT_DELIVERIES_SQL = """
SELECT count(DISTINCT d.delivery_id)::BIGINT AS hazmat_deliveries
FROM deliveries d JOIN truck_profiles t ON d.truck_id = t.truck_id WHERE t.hazmat = 1
"""
AVG_DELIVERY_COSTS_SQL = """
SELECT avg(per_km_cost_rand)::DOUBLE AS avg_cost_per_km, avg(per_hour_cost_rand)::DOUBLE AS avg_cost_per_hour
FROM deliveries
"""
SEVERITY_DISTRIBUTION_SQL = """
SELECT severity, count(*)::BIGINT AS count FROM incidents GROUP BY severity
"""
SEVERE_INCIDENTS_SQL = """
SELECT incident_id, type, severity, "timestamp", affected_segment_id FROM incidents WHERE severity >= 3
"""
