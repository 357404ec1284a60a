"""Road segments over time: conditions per hour, and travel times along planned routes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import MICROS_PER_HOUR, exact_mean, utc_hour


def hourly_segment_conditions(speeds: DataFrame, roads: DataFrame, incidents: DataFrame,
                              weather: DataFrame) -> DataFrame:
    """Speed, flow, rain and incidents of each segment in every UTC hour with a reading.

    Each table is reduced to one row per segment and hour before the joins, so several incidents or
    observations never repeat a reading.  ``roads`` has one row per segment; unknown segments stay.
    """
    def hourly(df: DataFrame, segment: str, *measures) -> DataFrame:
        return (df.where(F.col(segment).isNotNull())
                .groupBy(F.col(segment).alias("segment_id"), utc_hour("timestamp").alias("hour")).agg(*measures))

    traffic = hourly(speeds, "segment_id", exact_mean("avg_speed_kph").alias("avg_speed"),
                     exact_mean("pct_freeflow").alias("avg_freeflow"), F.sum("vehicle_count").alias("vehicles"))
    reported = hourly(incidents, "affected_segment_id", F.count(F.lit(1)).alias("incidents"))
    rain = hourly(weather, "nearest_segment_id", exact_mean("precip_mm_h").alias("rain"))
    return (traffic.join(reported, ["segment_id", "hour"], "left").join(rain, ["segment_id", "hour"], "left")
            .join(roads.select("segment_id", "municipality", "road_type"), "segment_id", "left")
            .select("segment_id", F.timestamp_micros((F.col("hour") * MICROS_PER_HOUR).cast("long")).alias("hour"),
                    "municipality", "road_type", "avg_speed", "avg_freeflow", "vehicles",
                    F.coalesce("incidents", F.lit(0)).cast("long").alias("incidents"), "rain"))


def route_travel_times(assignments: DataFrame, roads: DataFrame, speeds: DataFrame) -> DataFrame:
    """Length and driving time of each assignment's ``route`` at its segments' mean speeds, beside the plan.

    An entry is timed if its segment has a length and a mean speed above 0; a segment listed twice
    counts twice.  ``roads`` has one row per segment and ``assignments`` one per assignment.
    """
    mean = speeds.groupBy("segment_id").agg(exact_mean("avg_speed_kph").alias("kph")).where("kph > 0")
    timed = (roads.where("length_m IS NOT NULL").join(mean, "segment_id")
             .select("segment_id", (F.col("length_m").cast("double") / 1000).alias("km"), "kph"))
    driven = (assignments.select("assignment_id", F.explode("route").alias("segment_id"))
              .groupBy("assignment_id", "segment_id").agg(F.count(F.lit(1)).alias("times"))
              .join(timed, "segment_id").groupBy("assignment_id")
              .agg(F.sum("times").alias("timed"), F.sum(F.col("times") * F.col("km")).alias("route_km"),
                   F.sum(F.col("times") * 60 * F.col("km") / F.col("kph")).alias("expected_min")))
    return (assignments.join(driven, "assignment_id", "left")
            .select("assignment_id", F.size("route").cast("long").alias("segments"),
                    F.coalesce("timed", F.lit(0)).cast("long").alias("timed"), "route_km", "expected_min",
                    "planned_distance_km", "planned_duration_min"))
