"""Jobs for the report datasets, their shaping, and the report export."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import reports as ops
from tarmac.operators.ingest import StoredDataset, load_dataset
from tarmac.schemas import INCIDENT_TYPES
from tarmac.session import materialize, new_run_dir, new_work_dir
from tarmac.sources.tables import Tables

# Sheet names of the exported report datasets; sheet-style names are cut to 31 characters.
REPORT_NAMES = {
    "incidents_by_municipality_type": "Incidents_by_Municipality",
    "speed_by_road_and_incident_type": "Speed_by_RoadType",
    "delivery_cost_rows": "Delivery_Costs",
}
MAX_NAME_LENGTH = 31


def incidents_by_municipality_type(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.incidents_by_municipality_type(t.incidents, t.roads, t.historical_speeds)


def speed_by_road_and_incident_type(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.speed_by_road_and_incident_type(t.historical_speeds, t.roads, t.incidents)


def route_duration_by_road_type(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.route_duration_by_road_type(t.assignments, t.deliveries, t.truck_profiles, t.roads)


def daily_speed_vs_rain(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.daily_speed_vs_rain(t.historical_speeds, t.weather, t.roads)


def delivery_cost_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.delivery_cost_rows(t.deliveries, t.truck_profiles, t.assignments)


def distance_vs_duration(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.distance_vs_duration(t.assignments, t.deliveries, t.truck_profiles, t.roads)


def speed_volume_timeline(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ops.speed_volume_timeline(t.historical_speeds, t.roads, t.weather)


def speed_timeline_frames(spark: SparkSession, folder: str) -> DataFrame:
    """The speed and volume timeline with a UTC minute label per row, for an animation."""
    return ops.time_frames(speed_volume_timeline(spark, folder))


def incident_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each incident type's share of the municipality-by-type report counts, in percent."""
    return ops.share_of_total(incidents_by_municipality_type(spark, folder), "type", "total_incidents")


def speed_incident_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Road type by incident type matrix of mean reading speed."""
    return ops.pivot_matrix(speed_by_road_and_incident_type(spark, folder),
                            "road_type", "incident_type", "avg_speed", INCIDENT_TYPES)


def delivery_cost_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty equal-width bins of per-km delivery cost over the cost rows, empty bins kept."""
    return ops.histogram(delivery_cost_rows(spark, folder), "cost_per_km", bins=20)


def report_datasets(t: Tables | StoredDataset) -> dict[str, DataFrame]:
    """The three datasets the report exports, by their query names."""
    return {
        "incidents_by_municipality_type": ops.incidents_by_municipality_type(t.incidents, t.roads, t.historical_speeds),
        "speed_by_road_and_incident_type": ops.speed_by_road_and_incident_type(t.historical_speeds, t.roads, t.incidents),
        "delivery_cost_rows": ops.delivery_cost_rows(t.deliveries, t.truck_profiles, t.assignments),
    }


def profile_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column profile of the three report datasets: width, numeric or not, min, median, max."""
    return ops.profile_datasets(report_datasets(Tables(spark, folder)))


#: How the report's CSV files are written; reading them back takes the same options and ``multiLine``.
TEXT_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
PROFILE = "Column_Profile"


def current_report(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the newest run that wrote all of its outputs; the profile is written last."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/run-*/{PROFILE}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return max((str(f.getPath().getParent().getParent()) for f in found or ()), default=None)


def export_datasets(spark: SparkSession, datasets: dict[str, DataFrame], out_dir: str | None = None,
                    file_format: str = "csv") -> DataFrame:
    """Write report datasets (CSV with header, or Parquet) and their column profile.

    Each run writes into a fresh run folder under ``out_dir``, one folder per
    dataset named by its sheet name; :func:`current_report` names the newest
    complete run, so a rerun replaces what readers see without deleting earlier
    files.  Text keeps its edge spaces and line breaks.  Returns the manifest:
    name, rows and columns.
    """
    out_dir = new_run_dir(out_dir) if out_dir else new_work_dir(spark, "report")
    manifest = []
    named = {}
    for query_name, df in datasets.items():
        name = REPORT_NAMES[query_name][:MAX_NAME_LENGTH]
        # Kept for the profile below; lost blocks are recomputed from the plan.
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").format(file_format).options(**TEXT_OPTIONS).save(path)
        manifest.append((name, df.count(), len(df.columns)))
        named[name] = df
    ops.profile_datasets(named).write.mode("errorifexists").format(file_format).options(**TEXT_OPTIONS).save(
        f"{out_dir}/{PROFILE}")
    for df in named.values():
        df.unpersist()
    return spark.createDataFrame(manifest, "dataset string, rows bigint, columns int")


def export_report(spark: SparkSession, folder: str, out_dir: str | None = None,
                  file_format: str = "csv") -> DataFrame:
    """Write the three report datasets of a folder's tables; see :func:`export_datasets`."""
    return export_datasets(spark, report_datasets(Tables(spark, folder)), out_dir, file_format)


def chart_data(t: Tables | StoredDataset) -> DataFrame:
    """The data of the report's six charts in one shape: label, series, x, y and weight, NULL where a chart has none."""
    shares = ops.share_of_total(ops.incidents_by_municipality_type(t.incidents, t.roads, t.historical_speeds),
                                "type", "total_incidents")
    speeds = ops.speed_by_road_and_incident_type(t.historical_speeds, t.roads, t.incidents)
    durations = ops.route_duration_by_road_type(t.assignments, t.deliveries, t.truck_profiles, t.roads)
    daily = ops.daily_speed_vs_rain(t.historical_speeds, t.weather, t.roads).select(F.col("day").cast("string").alias("day"), F.explode(
        F.create_map(F.lit("speed"), "avg_speed", F.lit("rain"), "avg_rain")).alias("series", "mean"))
    costs = ops.histogram(ops.delivery_cost_rows(t.deliveries, t.truck_profiles, t.assignments), "cost_per_km", bins=20)
    distances = ops.distance_vs_duration(t.assignments, t.deliveries, t.truck_profiles, t.roads)
    charts = {
        "incident_type_share": (shares, {"label": "type", "y": "total"}),
        "speed_by_road_and_incident_type": (speeds, {"label": "road_type", "series": "incident_type", "y": "avg_speed"}),
        "route_duration_by_road_type": (durations, {"label": "road_type", "series": "priority", "y": "avg_duration"}),
        "daily_speed_vs_rain": (daily, {"label": "day", "series": "series", "y": "mean"}),
        "delivery_cost_histogram": (costs, {"x": "lower", "y": "count"}),
        "distance_vs_duration": (distances, {"series": "priority", "x": "planned_distance_km", "y": "planned_duration_min",
                                             "weight": "max_weight_tons"}),
    }
    kinds = {"label": "string", "series": "string", "x": "double", "y": "double", "weight": "double"}
    out = None
    for name, (rows, columns) in charts.items():
        one = rows.select(F.lit(name).alias("dataset"), *[
            (F.col(columns[c]) if c in columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()])
        out = one if out is None else out.unionByName(one)
    return out


def feeds_to_report(spark: SparkSession, feeds: str, warehouse: str, out_dir: str) -> DataFrame:
    """Load all feeds of a folder into a warehouse and report from its tables.

    Stores the charts' data and the three report sheets in new run folders under ``out_dir``; the newest
    complete one counts.  A feed that can't be loaded stops the job with nothing stored or reported.
    """
    failed = [r.table_name for r in load_dataset(spark, feeds, warehouse).collect() if r.status in ("failed", "not written")]
    if failed:
        raise ValueError(f"feeds not loaded: {', '.join(failed)}")
    tables = StoredDataset(spark, warehouse)
    charts = materialize(chart_data(tables), new_run_dir(f"{out_dir}/charts"))
    export_datasets(spark, report_datasets(tables), f"{out_dir}/sheets")
    return charts


def feeds_report(spark: SparkSession, folder: str) -> DataFrame:
    """The charts' data of a folder's feeds, loaded into a fresh warehouse."""
    work = new_work_dir(spark, "feeds-report")
    return feeds_to_report(spark, folder, f"{work}/warehouse", f"{work}/report")
