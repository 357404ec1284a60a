"""Jobs on road segments over the feeds' first row per key, which is what the load jobs store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.routes import route_or_empty
from tarmac.operators import deliveries, ingest
from tarmac.operators import segments as ops
from tarmac.session import materialize, new_work_dir
from tarmac.sources.feeds import ORDER, read_parquet_feed
from tarmac.sources.tables import table_path
from tarmac.streaming import congestion


def first_rows(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a feed's first row per key, with the key."""
    keys = ingest.SPECS[table].keys
    feed = read_parquet_feed(spark, table_path(folder, table))
    return ingest.first_per_key(feed.select(*dict.fromkeys([*keys, *columns]), ORDER), keys)


def hourly_segment_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly traffic table for congestion, weather and incident analysis, stored in the scratch folder."""
    hourly = ops.hourly_segment_conditions(
        first_rows(spark, folder, "historical_speeds", "avg_speed_kph", "pct_freeflow", "vehicle_count"),
        first_rows(spark, folder, "roads", "municipality", "road_type"),
        first_rows(spark, folder, "incidents", "affected_segment_id", "timestamp"),
        first_rows(spark, folder, "weather", "nearest_segment_id", "precip_mm_h"))
    return materialize(hourly, new_work_dir(spark, "hourly-conditions") + "/table")


def route_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each assignment's estimated length and driving time beside the planned ones."""
    planned = first_rows(spark, folder, "assignments", "route_segments", "planned_distance_km", "planned_duration_min")
    return ops.route_travel_times(planned.withColumn("route", route_or_empty("route_segments")),
                                  first_rows(spark, folder, "roads", "length_m"),
                                  first_rows(spark, folder, "historical_speeds", "avg_speed_kph"))


def congestion_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's speed readings into a fresh table of congestion episodes and read it."""
    work = new_work_dir(spark, "congestion")
    readings = congestion.reading_stream(spark, folder, "historical_speeds.parquet")
    congestion.start_congestion_episodes(readings, f"{work}/episodes", f"{work}/checkpoint",
                                         available_now=True).awaitTermination()
    return congestion.current_episodes(spark, f"{work}/episodes")


def delivery_costs(spark: SparkSession, folder: str) -> DataFrame:
    """The number of priced assignments of each delivery, the cheapest of them and the range of costs."""
    return deliveries.delivery_costs(
        first_rows(spark, folder, "deliveries", "per_km_cost_rand", "per_hour_cost_rand"),
        first_rows(spark, folder, "assignments", "delivery_id", "planned_distance_km", "planned_duration_min", "status"))
