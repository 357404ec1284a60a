"""Jobs for the fixed traffic and freight analyses, reading tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import traffic as ops
from tarmac.sources.tables import Tables


def roads_preview(spark: SparkSession, folder: str) -> DataFrame:
    return ops.roads_preview(Tables(spark, folder).roads)


def severe_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return ops.severe_incidents(Tables(spark, folder).incidents)


def segments_per_municipality(spark: SparkSession, folder: str) -> DataFrame:
    return ops.segments_per_municipality(Tables(spark, folder).roads)


def volume_by_road_type(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.volume_by_road_type(t.historical_speeds, t.roads)


def deliveries_with_trucks(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.deliveries_with_trucks(t.deliveries, t.truck_profiles)


def avg_speed_by_road_type(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.avg_speed_by_road_type(t.historical_speeds, t.roads)


def top_incident_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.top_incident_municipalities(t.incidents, t.roads)


def plan_by_priority(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.plan_by_priority(t.assignments, t.deliveries)


def daily_avg_speed(spark: SparkSession, folder: str) -> DataFrame:
    return ops.daily_avg_speed(Tables(spark, folder).historical_speeds)


def rain_impact_on_speed(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.rain_impact_on_speed(t.historical_speeds, t.weather)


def hazmat_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.hazmat_deliveries(t.deliveries, t.truck_profiles)


def busiest_segments(spark: SparkSession, folder: str) -> DataFrame:
    return ops.busiest_segments(Tables(spark, folder).historical_speeds)


def avg_delivery_costs(spark: SparkSession, folder: str) -> DataFrame:
    return ops.avg_delivery_costs(Tables(spark, folder).deliveries)


def delivery_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.delivery_punctuality(t.assignments, t.deliveries)


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ops.severity_distribution(Tables(spark, folder).incidents)


# The ten analyses the fixed query run executes, in order.
FIXED_QUERIES = {
    "avg_speed_by_road_type": avg_speed_by_road_type,
    "top_incident_municipalities": top_incident_municipalities,
    "plan_by_priority": plan_by_priority,
    "daily_avg_speed": daily_avg_speed,
    "rain_impact_on_speed": rain_impact_on_speed,
    "hazmat_deliveries": hazmat_deliveries,
    "busiest_segments": busiest_segments,
    "avg_delivery_costs": avg_delivery_costs,
    "delivery_punctuality": delivery_punctuality,
    "severity_distribution": severity_distribution,
}


def fixed_query_run(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the ten fixed analyses, store each full result as Parquet, and report row counts.

    Results go to a fresh run folder under ``out_dir`` (or the scratch folder).
    The analyses are independent, so their jobs are submitted concurrently.
    """
    from concurrent.futures import ThreadPoolExecutor

    from tarmac.session import new_run_dir, new_work_dir
    out_dir = new_run_dir(out_dir) if out_dir else new_work_dir(spark, "fixed-queries")

    def run(item):
        name, job = item
        path = f"{out_dir}/{name}"
        job(spark, folder).write.mode("errorifexists").parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = list(pool.map(run, FIXED_QUERIES.items()))
    return spark.createDataFrame(counts, "query_name string, rows bigint")
