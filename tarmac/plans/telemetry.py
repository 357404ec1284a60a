"""Telemetry jobs: poll processing and the dashboard panels over stored metric samples.

Every panel is a composition of the operators in :mod:`tarmac.operators.telemetry`:
select series, evaluate them on the step grid (latest value or counter rate),
combine, aggregate by labels, and shape.  The grid always spans the whole
sample table: its earliest ts floored to the minute, every 60 s, to its latest ts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import label, ratio
from tarmac.operators import telemetry as ops
from tarmac.sources.tables import Tables

# The dashboard's database variable and the database exporter's job label.
DATABASE = "traffic"
DB_JOB = "database"
GIB = 1024.0 * 1024.0 * 1024.0
# Threshold steps of the uptime panel (percentage of range) and the wind panel (absolute).
UPTIME_STEPS = [(None, "green"), (70.0, "orange"), (85.0, "red")]
WIND_STEPS = [(None, "green"), (80.0, "red")]


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).metric_samples


def _polls(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).polls


# Polls ---------------------------------------------------------------------

def explode_sols(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed sol of each successful poll, with the sol's block as JSON."""
    return ops.explode_sols(_polls(spark, folder))


def sensor_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature, wind and pressure statistics per poll and sol, one row per statistic."""
    return ops.sensor_triplets(ops.sol_blocks(_polls(spark, folder)))


def season_info(spark: SparkSession, folder: str) -> DataFrame:
    """Season labels per poll and sol; 'unknown' where the API gives none."""
    return ops.season_info(ops.sol_blocks(_polls(spark, folder)))


def wind_direction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Wind-direction histogram counts per poll and sol, one row per compass bucket."""
    return ops.wind_direction_counts(ops.sol_blocks(_polls(spark, folder)))


def poll_health(spark: SparkSession, folder: str) -> DataFrame:
    """The exporter's health gauges after each poll: up, status, duration, errors, last success."""
    return ops.poll_health(_polls(spark, folder))


def poll_exporter(spark: SparkSession, folder: str) -> DataFrame:
    """The exporter's labelled samples for every poll: health gauges and weather per sol."""
    return ops.poll_exporter(_polls(spark, folder))


# Samples -------------------------------------------------------------------

def latest_metric_values(spark: SparkSession, folder: str) -> DataFrame:
    """Newest non-empty sample of every series; series never expire."""
    return ops.latest_values(_samples(spark, folder))


def select_series(spark: SparkSession, folder: str) -> DataFrame:
    """Commit counters of the database job whose datname is exactly traffic or ops."""
    samples = _samples(spark, folder)
    bounds = samples.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    return ops.select_series(samples, "db_xact_commit_total", {"job": DB_JOB},
                             {"datname": "traffic|ops"}, bounds["lo"], bounds["hi"])


def align_to_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Every series on the 60 s grid: newest sample within a 5 minute lookback."""
    samples = _samples(spark, folder)
    return ops.align_to_steps(samples, ops.table_grid(samples))


def sum_by_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Database size summed per instance at each step."""
    samples = _samples(spark, folder)
    aligned = ops.align_to_steps(ops.select_series(samples, "db_size_bytes"), ops.table_grid(samples))
    return ops.sum_by(aligned, ["instance"])


def counter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second rate of every *_total counter over a sliding 5 minute range at each step."""
    samples = _samples(spark, folder)
    return ops.counter_rate(ops.counter_samples(samples), ops.table_grid(samples))


def label_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sol labels of the temperature gauge, for a dashboard variable."""
    return ops.label_values(_samples(spark, folder), "wx_temp_celsius", "sol")


def _db_rate(spark: SparkSession, folder: str, metric: str) -> DataFrame:
    samples = _samples(spark, folder)
    chosen = ops.select_series(samples, metric, {"job": DB_JOB, "datname": DATABASE})
    return ops.counter_rate(chosen, ops.table_grid(samples))


def _by_instance(series: DataFrame, value: str, out: str) -> DataFrame:
    return series.select(label("labels", "instance").alias("instance"), "step_ts", F.col(value).alias(out))


def db_commits_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Commits per second of the traffic database, per instance and step."""
    return _by_instance(_db_rate(spark, folder, "db_xact_commit_total"), "rate", "rate")


def db_rollbacks_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Rollbacks per second of the traffic database, per instance and step."""
    return _by_instance(_db_rate(spark, folder, "db_xact_rollback_total"), "rate", "rate")


def db_rows_returned_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Rows returned per second by the traffic database, per instance and step."""
    return _by_instance(_db_rate(spark, folder, "db_rows_returned_total"), "rate", "rate")


def db_transactions_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Commits plus rollbacks per second, matched per instance and step."""
    both = ops.combine_series(_db_rate(spark, folder, "db_xact_commit_total"),
                              _db_rate(spark, folder, "db_xact_rollback_total"),
                              lambda a, b: a + b, value="rate")
    return _by_instance(both, "rate", "rate")


def db_cache_hit_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Buffer cache hit percentage of the traffic database per instance and step."""
    ratio_pct = ops.combine_series(_db_rate(spark, folder, "db_blocks_hit_total"),
                                   _db_rate(spark, folder, "db_blocks_read_total"),
                                   lambda h, r: ratio(h, h + r) * 100.0, value="rate")
    return _by_instance(ratio_pct, "rate", "ratio")


def _aligned(spark: SparkSession, folder: str, metric, equal=None) -> DataFrame:
    samples = _samples(spark, folder)
    chosen = (ops.select_series(samples, metric, equal) if isinstance(metric, str)
              else samples.where(F.col("metric").isin(list(metric))))
    return ops.align_to_steps(chosen, ops.table_grid(samples))


def db_size_gib(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the traffic database in GiB per instance and step."""
    size = ops.scale_series(_aligned(spark, folder, "db_size_bytes", {"job": DB_JOB, "datname": DATABASE}),
                            1.0 / GIB)
    return _by_instance(size, "value", "size_gib")


def db_uptime_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since each database process started, per instance and step."""
    started = _aligned(spark, folder, "proc_start_time_seconds", {"job": DB_JOB})
    return _by_instance(ops.series_age(started, out="uptime"), "uptime", "uptime")


def sessions_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Database sessions per state, summed over instances, at each step."""
    s = ops.sum_by(_aligned(spark, folder, "db_sessions", {"job": DB_JOB, "datname": DATABASE}), ["state"])
    return s.select("step_ts", F.col("group_labels")["state"].alias("state"), F.col("value").alias("sessions"))


def sessions_total(spark: SparkSession, folder: str) -> DataFrame:
    """Total database sessions at each step."""
    s = ops.sum_by(_aligned(spark, folder, "db_sessions", {"job": DB_JOB, "datname": DATABASE}), [])
    return s.select("step_ts", F.col("value").alias("sessions"))


def _wind_by(spark: SparkSession, folder: str, key: str) -> DataFrame:
    s = ops.sum_by(_aligned(spark, folder, "wx_wind_dir_count"), [key])
    return s.select("step_ts", F.col("group_labels")[key].alias(key), F.col("value").alias("count"))


def wind_direction_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Wind-direction counts summed per compass point at each step."""
    return _wind_by(spark, folder, "dir")


def wind_degree_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Wind-direction counts summed per compass-degree label at each step."""
    return _wind_by(spark, folder, "deg")


def sol_wind_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total wind-direction count per sol at each step."""
    s = _wind_by(spark, folder, "sol")
    return s.withColumn("count", F.col("count") / 1.0)


def wind_direction_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each compass point's share of the latest wind counts."""
    return ops.last_value_share(wind_direction_totals(spark, folder), "dir", "count")


def pressure_stat_share(spark: SparkSession, folder: str) -> DataFrame:
    """Pressure summed per statistic, with each statistic's share of the latest values."""
    s = ops.sum_by(_aligned(spark, folder, "wx_pressure_pa"), ["stat"])
    per_stat = s.select("step_ts", F.col("group_labels")["stat"].alias("stat"), "value")
    return ops.last_value_share(per_stat, "stat", "value")


def sol_sensor_series(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature, wind-speed and pressure series per sol and statistic on the step grid."""
    a = _aligned(spark, folder, ("wx_temp_celsius", "wx_wind_mps", "wx_pressure_pa"))
    return a.select("metric", label("labels", "instance").alias("instance"),
                    label("labels", "sol").alias("sol"), label("labels", "stat").alias("stat"),
                    "step_ts", "value")


def exporter_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds since the weather exporter's last successful fetch, per instance and step."""
    fetched = _aligned(spark, folder, "wx_last_fetch_unix")
    return _by_instance(ops.series_age(fetched), "age", "age")


def exporter_status_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest up flag and request duration of each weather exporter."""
    s = _samples(spark, folder).where(F.col("metric").isin("wx_api_up", "wx_request_duration_seconds"))

    def latest(metric):
        chosen = (F.col("metric") == metric) & F.col("value").isNotNull()
        return F.max_by(F.when(chosen, F.col("value")), F.when(chosen, F.col("ts")))
    return s.groupBy(label("labels", "instance").alias("instance")).agg(
        latest("wx_api_up").alias("up"), latest("wx_request_duration_seconds").alias("duration_s"))


def threshold_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The uptime panel's colours: percentage-of-range thresholds 70 and 85."""
    up = db_uptime_seconds(spark, folder).withColumnRenamed("uptime", "value")
    return ops.threshold_bands(up, "value", UPTIME_STEPS, mode="percentage")


def latest_metric_values_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the folder's metric samples as a stream and return the live latest-value table."""
    from tarmac.session import new_work_dir
    from tarmac.streaming import metrics as stream
    work = new_work_dir(spark, "latest-values")
    samples = stream.sample_stream(spark, folder, "metric_samples.parquet")
    q = stream.start_latest_values(samples, f"{work}/changes", f"{work}/checkpoint", available_now=True)
    q.awaitTermination()
    return stream.current_values(spark, f"{work}/changes")


def poll_exporter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consume the folder's polls as a stream and return the exporter samples it produced."""
    from tarmac.session import new_work_dir
    from tarmac.streaming import polls as stream
    work = new_work_dir(spark, "poll-exporter")
    q = stream.start_poll_exporter(stream.poll_stream(spark, folder, "polls.parquet"), f"{work}/samples",
                                   f"{work}/checkpoint", available_now=True)
    q.awaitTermination()
    return stream.exported_samples(spark, f"{work}/samples")


def wind_direction_bands(spark: SparkSession, folder: str) -> DataFrame:
    """The wind panel's colours: each compass point's count per step against the absolute threshold 80."""
    return ops.threshold_bands(wind_direction_totals(spark, folder), "count", WIND_STEPS, mode="absolute")
