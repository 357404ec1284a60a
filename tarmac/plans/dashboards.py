"""All panels of the database and weather dashboards in one run.

Panels are rows of a small table.  The samples are evaluated on the step grid once as latest values and
once as rates; joining the panels to these series gives every panel at the same time, so another panel
costs a row, not another pass over the samples.
"""

from __future__ import annotations

from dataclasses import astuple, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.columns import epoch_seconds, label, label_key, label_map, ratio
from tarmac.operators import telemetry as ops
from tarmac.plans.telemetry import DATABASE, DB_JOB, GIB
from tarmac.session import materialize, new_work_dir
from tarmac.sources import versions
from tarmac.sources.tables import Tables

SERIES = "dashboard string, panel string, labels map<string,string>, step_ts timestamp, value double"


@dataclass(frozen=True)
class Panel:
    """What a panel shows of which metrics.

    ``labels`` are the labels its series keep, NULL for all; ``metric`` stands for the metric's name.  A
    ``summed`` panel adds up the series that agree in them.  ``second`` is what ``measure`` sets against the
    metrics: 'sum' and 'hit_percent' need both.  ``job`` and ``database`` restrict the series if given.
    """
    dashboard: str
    name: str
    metrics: tuple[str, ...]
    labels: tuple[str, ...] | None = ("instance",)
    summed: bool = False
    measure: str = "value"
    second: str | None = None
    job: str | None = None
    database: str | None = None


def _database(name: str, *metrics: str, database: str | None = DATABASE, **more) -> Panel:
    return Panel("database", name, metrics, job=DB_JOB, database=database, **more)


def _weather(name: str, *metrics: str, **more) -> Panel:
    return Panel("weather", name, metrics, **more)


PANELS = (
    _database("db_uptime_seconds", "proc_start_time_seconds", database=None, measure="age"),
    _database("db_cache_hit_ratio", "db_blocks_hit_total", second="db_blocks_read_total", measure="hit_percent"),
    _database("db_rows_returned_per_second", "db_rows_returned_total"),
    _database("db_rollbacks_per_second", "db_xact_rollback_total"),
    _database("db_commits_per_second", "db_xact_commit_total"),
    _database("db_transactions_per_second", "db_xact_commit_total", second="db_xact_rollback_total", measure="sum"),
    _database("db_size_gib", "db_size_bytes", measure="gib"),
    _database("sessions_by_state", "db_sessions", labels=("state",), summed=True),
    _database("sessions_total", "db_sessions", labels=(), summed=True),
    _weather("wind_direction_totals", "wx_wind_dir_count", labels=("dir",), summed=True),
    _weather("wind_degree_totals", "wx_wind_dir_count", labels=("deg",), summed=True),
    _weather("sol_wind_totals", "wx_wind_dir_count", labels=("sol",), summed=True),
    _weather("sol_sensor_series", "wx_temp_celsius", "wx_wind_mps", "wx_pressure_pa", labels=("metric", "instance", "sol", "stat")),
    _weather("pressure_by_stat", "wx_pressure_pa", labels=("stat",), summed=True),
    _weather("exporter_staleness", "wx_last_fetch_unix", measure="age"),
    _weather("season_labels", "wx_season_info", labels=None),
    _weather("request_duration", "wx_request_duration_seconds", labels=None),
    _weather("api_up", "wx_api_up", labels=None),
)


def _definitions(spark: SparkSession, panels: tuple[Panel, ...]) -> DataFrame:
    """One row per panel and metric."""
    rows = [(metric, metric == p.second, *astuple(p)) for p in panels for metric in (*p.metrics, *filter(None, [p.second]))]
    return spark.createDataFrame(rows, "metric string, is_second boolean, dashboard string, panel string, metrics array<string>, "
                                       "kept array<string>, summed boolean, measure string, second string, job string, database string")


def _series(samples: DataFrame, panels: tuple[Panel, ...]) -> DataFrame:
    """Every series that a panel needs, on the grid of the whole table: rates of counters, latest values of the rest."""
    def shown(p: Panel) -> F.Column:
        conditions = [F.col("metric").isin([*p.metrics, *filter(None, [p.second])])]
        conditions += [label("labels", name) == value for name, value in (("job", p.job), ("datname", p.database)) if value is not None]
        return reduce(lambda a, b: a & b, conditions)
    grid = ops.table_grid(samples)
    needed = samples.where(reduce(lambda a, b: a | b, map(shown, panels)))
    latest = ops.align_to_steps(needed.where(~F.col("metric").endswith("_total")), grid)
    return latest.unionByName(ops.counter_rate(ops.counter_samples(needed), grid).withColumnRenamed("rate", "value"))


def evaluate_panels(samples: DataFrame, panels: tuple[Panel, ...] = PANELS) -> DataFrame:
    """``dashboard``, ``panel``, ``labels``, ``step_ts`` and ``value`` of all panels."""
    spark = samples.sparkSession
    series = materialize(_series(samples, panels), new_work_dir(spark, "dashboards") + "/series")
    restricted = lambda name, column: F.col(column).isNull() | (label("labels", name) == F.col(column))
    joined = series.join(_definitions(spark, panels), "metric").where(restricted("job", "job") & restricted("datname", "database"))
    kept = F.transform("kept", lambda name: F.struct(name.alias("key"), F.when(name == "metric", F.col("metric")).otherwise(
        F.coalesce(F.try_element_at("labels", name), F.lit(""))).alias("value")))
    own = label_key("labels")
    sides = (joined.groupBy("dashboard", "panel", "measure", "second", "step_ts", F.coalesce(F.array_sort(kept), own).alias("shown"),
                            F.when(~F.col("summed"), own).alias("series"))
             .agg(F.sum(F.when(~F.col("is_second"), F.col("value"))).alias("a"), F.sum(F.when(F.col("is_second"), F.col("value"))).alias("b"),
                  F.count_if(~F.col("is_second")).alias("n_a"), F.count_if("is_second").alias("n_b")))
    a, b, measure = F.col("a"), F.col("b"), F.col("measure")
    value = (F.when(measure == "age", epoch_seconds("step_ts") - a).when(measure == "gib", a * (1.0 / GIB))
             .when(measure == "sum", a + b).when(measure == "hit_percent", ratio(a, a + b) * 100.0).otherwise(a))
    return (sides.where((F.col("n_a") > 0) & (F.col("second").isNull() | (F.col("n_b") > 0)))
            .select("dashboard", "panel", label_map("shown").alias("labels"), "step_ts", value.alias("value")))


def refresh(spark: SparkSession, samples: DataFrame, folder: str) -> DataFrame:
    """Evaluate all panels and publish them in ``folder``, by dashboard and panel, in place of the last refresh."""
    version, _ = versions.current(spark, folder)
    path = versions.new_files("series")
    evaluate_panels(samples).write.partitionBy("dashboard", "panel").parquet(f"{folder}/{path}")
    versions.publish(spark, folder, version, {"series": [path]})
    return current_panels(spark, folder)


def current_panels(spark: SparkSession, folder: str) -> DataFrame:
    """The panels as last refreshed."""
    stored = versions.read(spark, folder, versions.current(spark, folder)[1], "series", SERIES)
    return stored.select("dashboard", "panel", "labels", "step_ts", "value")


def refresh_dashboards(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel of both dashboards over the folder's samples."""
    panels = refresh(spark, Tables(spark, folder).metric_samples, new_work_dir(spark, "dashboards"))
    return panels.select("panel", "labels", "step_ts", "value")
