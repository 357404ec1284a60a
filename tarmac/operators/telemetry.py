"""Weather-API polls to labelled gauges, and dashboard evaluation of metric samples.

Polls: a poll body is parsed once into ``map<string, variant>``, which keeps
JSON objects, text and numbers apart, so "is this block an object" and "is
this stat a number" are exact checks.

Samples: a series is a metric name plus a label map.  Maps cannot be grouped,
so series are grouped on the sorted entry array of the map.  Range evaluation
on a step grid does not sort series: each sample is copied onto the few grid
steps whose lookback window covers it (at most lookback/step + 1) and the
answer per (series, step) is an aggregate, so partial aggregation does the work
and no series, however hot, has to fit in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import (MICROS_PER_DAY, MICROS_PER_SECOND, epoch_seconds, label,
                                      label_key, label_map, ratio)
from tarmac.functions.ordinals import running_values

SENSORS = ("AT", "HWS", "PRE")
STATS = ("av", "mn", "mx")
# Gauge names the weather exporter publishes, by sensor.
SENSOR_METRICS = {"AT": "wx_temp_celsius", "HWS": "wx_wind_mps", "PRE": "wx_pressure_pa"}
NUMBER_TYPES = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def _is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(NUMBER_TYPES), F.lit(False))


def parse_polls(polls: DataFrame) -> DataFrame:
    """Add ``doc`` (body as map<string,variant>, NULL unless a JSON object) and ``sol_keys``."""
    doc = F.from_json("body", "map<string,variant>")
    return (polls.withColumn("doc", doc)
            .withColumn("sol_keys", F.try_variant_get(F.col("doc")["sol_keys"], "$", "array<string>")))


def poll_outcome(parsed: DataFrame) -> DataFrame:
    """Classify each poll: raised, status, malformed, no_sols or ok."""
    bad_block = F.exists(F.coalesce("sol_keys", F.array().cast("array<string>")),
                         lambda k: F.map_contains_key("doc", k) & ~_is_object(F.col("doc")[k]))
    outcome = (F.when(F.col("http_status").isNull(), "raised")
               .when(F.col("http_status") != 200, "status")
               .when(F.col("doc").isNull() | bad_block, "malformed")
               .when(F.coalesce(F.size("sol_keys"), F.lit(0)) <= 0, "no_sols")
               .otherwise("ok"))
    return parsed.withColumn("outcome", outcome)


def sol_blocks(polls: DataFrame) -> DataFrame:
    """One row per listed sol of each successful poll: target, ts, sol, position, blk (variant)."""
    return _blocks(parse_polls(polls).where((F.col("http_status") == 200) & F.col("doc").isNotNull()
                                            & (F.size("sol_keys") > 0)))


def _blocks(parsed: DataFrame) -> DataFrame:
    rows = parsed.select("target", "ts", "doc", F.posexplode("sol_keys").alias("pos", "sol"))
    blk = F.when(F.map_contains_key("doc", F.col("sol")), F.col("doc")[F.col("sol")])
    return rows.select("target", "ts", "sol", "pos", blk.alias("blk"))


def explode_sols(polls: DataFrame) -> DataFrame:
    """One row per listed sol of each successful poll, with that sol's block as JSON ({} if absent)."""
    return (sol_blocks(polls)
            .select("target", "ts", "sol",
                    F.coalesce(F.to_json("blk"), F.lit("{}")).alias("block")))


def sensor_triplets(sols: DataFrame) -> DataFrame:
    """Unpivot AT, HWS, PRE x av, mn, mx to rows; non-object sensors and non-numbers give none."""
    cells = []
    for sensor in SENSORS:
        entry = F.try_variant_get("blk", f"$.{sensor}", "map<string,variant>")
        for stat in STATS:
            v = entry[stat]
            cells.append(F.struct(F.lit(sensor).alias("sensor"), F.lit(stat).alias("stat"),
                                  F.when(_is_number(v), F.try_variant_get(v, "$", "double"))
                                  .alias("value")))
    return (sols.select("target", "ts", "sol", F.explode(F.array(*cells)).alias("c"))
            .select("target", "ts", "sol", "c.sensor", "c.stat", "c.value")
            .where(F.col("value").isNotNull()))


def season_info(sols: DataFrame) -> DataFrame:
    """Season and northern-hemisphere season per sol; missing or empty is 'unknown'."""
    def text(key):
        return F.coalesce(F.nullif(F.try_variant_get("blk", f"$.{key}", "string"), F.lit("")),
                          F.lit("unknown"))
    return sols.select("target", "ts", "sol", text("Season").alias("season"),
                       text("Northern_season").alias("hemisphere"), F.lit(1.0).alias("value"))


def wind_direction_counts(sols: DataFrame) -> DataFrame:
    """One row per wind bucket (not most_common) with point, degrees and count all present."""
    wd = F.try_variant_get("blk", "$.WD", "map<string,variant>")
    b = sols.select("target", "ts", "sol", F.explode(wd).alias("bucket", "v"))
    b = b.where(F.col("bucket") != "most_common").select(
        "target", "ts", "sol",
        F.try_variant_get("v", "$.compass_point", "string").alias("dir"),
        F.try_variant_get("v", "$.compass_degrees", "double").alias("deg_value"),
        F.try_variant_get("v", "$.ct", "double").alias("count"))
    return (b.where(F.col("dir").isNotNull() & F.col("deg_value").isNotNull() & F.col("count").isNotNull())
            .select("target", "ts", "sol", "dir", F.col("deg_value").cast("string").alias("deg"), "count"))


def poll_outcomes(polls: DataFrame) -> DataFrame:
    """What the health gauges need of each poll: target, ts, http_status, duration_s and outcome."""
    return poll_outcome(parse_polls(polls)).select("target", "ts", "http_status", "duration_s", "outcome")


def poll_health(polls: DataFrame) -> DataFrame:
    """The exporter's health gauges after each poll, per target in ts order."""
    return health_gauges(poll_outcomes(polls))


def health_gauges(outcomes: DataFrame) -> DataFrame:
    """Health gauges from the rows of :func:`poll_outcomes`, in whatever order these arrived.

    Running error counts and carried-forward values are computed per
    (target, day) and joined with the totals of earlier days, so a target's
    whole history never has to sit in one task.
    """
    outcome = F.col("outcome")
    update = F.when(outcome != "raised", F.struct("http_status", "duration_s"))
    success = F.when(outcome == "ok", epoch_seconds("ts"))
    errors = F.when(outcome.isin("raised", "status", "malformed"), 1).otherwise(0).cast("long")
    run = running_values(outcomes, ["target"], ["ts"], F.floor(F.unix_micros("ts") / MICROS_PER_DAY),
                         sums={"errors_total": errors}, lasts={"last_update": update, "last_success": success})
    return run.select(
        "target", "ts", F.when(outcome == "ok", 1).otherwise(0).alias("up"),
        F.coalesce(F.col("last_update.http_status"), F.lit(0)).alias("http_status"),
        F.when(F.col("last_update").isNull(), F.lit(0.0))
        .otherwise(F.col("last_update.duration_s")).alias("duration_s"),
        F.col("errors_total").cast("long").alias("errors_total"),
        F.coalesce(F.col("last_success"), F.lit(0.0)).alias("last_success_unix"))


def _sample(metric: str | Column, labels: Column, ts: Column, value: Column) -> Column:
    m = F.lit(metric) if isinstance(metric, str) else metric
    return F.struct(m.alias("metric"), labels.alias("labels"), ts.alias("ts"),
                    value.cast("double").alias("value"))


def poll_exporter(polls: DataFrame) -> DataFrame:
    """The labelled samples the exporter publishes at each poll: health, then weather per sol."""
    return health_samples(poll_health(polls)).unionByName(weather_samples(polls))


def health_samples(health: DataFrame) -> DataFrame:
    """The health gauges as labelled samples."""
    tmap = F.create_map(F.lit("target"), F.col("target"))
    return health.select(F.explode(F.array(
        _sample("wx_api_up", tmap, F.col("ts"), F.col("up")),
        _sample("wx_http_status", tmap, F.col("ts"), F.col("http_status")),
        _sample("wx_request_duration_seconds", tmap, F.col("ts"), F.col("duration_s")),
        _sample("wx_errors_total", tmap, F.col("ts"), F.col("errors_total")),
        _sample("wx_last_fetch_unix", tmap, F.col("ts"), F.col("last_success_unix")))).alias("s")).select("s.*")


def weather_samples(polls: DataFrame) -> DataFrame:
    """The labelled weather samples of every successful poll; no poll depends on another."""
    sols = _blocks(poll_outcome(parse_polls(polls)).where(F.col("outcome") == "ok"))
    metric_of = F.create_map(*[F.lit(x) for kv in SENSOR_METRICS.items() for x in kv])
    sensors = sensor_triplets(sols).select(_sample(
        metric_of[F.col("sensor")],
        F.create_map(F.lit("target"), F.col("target"), F.lit("sol"), F.col("sol"),
                     F.lit("stat"), F.col("stat")), F.col("ts"), F.col("value")).alias("s"))
    seasons = season_info(sols).select(_sample(
        "wx_season_info",
        F.create_map(F.lit("target"), F.col("target"), F.lit("sol"), F.col("sol"),
                     F.lit("season"), F.col("season"), F.lit("hemisphere"), F.col("hemisphere")),
        F.col("ts"), F.col("value")).alias("s"))
    winds = wind_direction_counts(sols).select(_sample(
        "wx_wind_dir_count",
        F.create_map(F.lit("target"), F.col("target"), F.lit("sol"), F.col("sol"),
                     F.lit("dir"), F.col("dir"), F.lit("deg"), F.col("deg")),
        F.col("ts"), F.col("count")).alias("s"))
    return sensors.unionByName(seasons).unionByName(winds).select("s.*")


# ---------------------------------------------------------------------------
# Metric samples
# ---------------------------------------------------------------------------

def latest_values(samples: DataFrame) -> DataFrame:
    """Per series, the non-NULL sample with the greatest ts; series never expire."""
    return (samples.where(F.col("value").isNotNull())
            .groupBy("metric", label_key("labels").alias("lkey"))
            .agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))
            .select("metric", label_map("lkey").alias("labels"), "ts", "value"))


def select_series(samples: DataFrame, metric: str | None = None,
                  equal: Mapping[str, str] | None = None, pattern: Mapping[str, str] | None = None,
                  start=None, end=None) -> DataFrame:
    """Samples by metric name, exact label values, fully anchored label regexes and time range.

    A missing label reads as the empty text, as dashboard selectors treat it.
    """
    cond = F.lit(True)
    if metric is not None:
        cond = cond & (F.col("metric") == metric)
    for k, v in (equal or {}).items():
        cond = cond & (label("labels", k) == v)
    for k, rx in (pattern or {}).items():
        cond = cond & label("labels", k).rlike(rf"^(?:{rx})\z")
    if start is not None:
        cond = cond & (F.col("ts") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("ts") <= F.lit(end))
    return samples.where(cond)


@dataclass(frozen=True)
class StepGrid:
    """Evaluation steps: start, start + step, ... up to end (epoch microseconds)."""
    start_us: int
    end_us: int
    step_s: int = 60

    @property
    def step_us(self) -> int:
        return self.step_s * MICROS_PER_SECOND

    @property
    def last_index(self) -> int:
        return (self.end_us - self.start_us) // self.step_us

    def step_ts(self, k: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_us) + k * F.lit(self.step_us))


def table_grid(samples: DataFrame, step_s: int = 60) -> StepGrid:
    """Grid from the table's earliest ts floored to the minute, to its latest ts."""
    row = samples.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    minute = 60 * MICROS_PER_SECOND
    lo = row["lo"] if row["lo"] is not None else 0
    return StepGrid((lo // minute) * minute, row["hi"] if row["hi"] is not None else lo, step_s)


def _steps_covering(samples: DataFrame, grid: StepGrid, lookback_s: int) -> DataFrame:
    """Copy each non-NULL sample onto every step t with ts in [t - lookback, t]."""
    us = F.unix_micros("ts")
    lo = F.greatest(F.ceil((us - F.lit(grid.start_us)) / F.lit(grid.step_us)), F.lit(0))
    hi = F.least(F.floor((us + F.lit(lookback_s * MICROS_PER_SECOND) - F.lit(grid.start_us))
                         / F.lit(grid.step_us)), F.lit(grid.last_index))
    return (samples.where(F.col("value").isNotNull())
            .select("metric", label_key("labels").alias("lkey"), "ts", "value",
                    lo.cast("long").alias("k_lo"), hi.cast("long").alias("k_hi"))
            .where(F.col("k_lo") <= F.col("k_hi"))
            .select("*", F.explode(F.sequence("k_lo", "k_hi")).alias("k"))
            .drop("k_lo", "k_hi"))


def align_to_steps(samples: DataFrame, grid: StepGrid, lookback_s: int = 300) -> DataFrame:
    """Each series on the grid: value of its newest non-NULL sample within the lookback."""
    covered = _steps_covering(samples, grid, lookback_s)
    return (covered.groupBy("metric", "lkey", "k").agg(F.max_by("value", "ts").alias("value"))
            .select("metric", label_map("lkey").alias("labels"), grid.step_ts(F.col("k")).alias("step_ts"),
                    "value"))


def sum_by(series: DataFrame, by: Sequence[str], value: str = "value") -> DataFrame:
    """Sum step-aligned series per step and by-labels (missing label = empty text)."""
    keys = [label("labels", b).alias(f"__l{i}") for i, b in enumerate(by)]
    g = series.groupBy("step_ts", *keys).agg(F.sum(value).alias(value))
    group_labels = (F.map_from_arrays(F.array(*[F.lit(b) for b in by]),
                                      F.array(*[F.col(f"__l{i}") for i in range(len(by))]))
                    if by else F.create_map().cast("map<string,string>"))
    return g.select("step_ts", group_labels.alias("group_labels"), value)


def counter_rate(samples: DataFrame, grid: StepGrid, range_s: int = 300) -> DataFrame:
    """Per-second increase of each counter over [t - range, t] at every step.

    Needs two samples in range; a drop is a counter reset; the increase is
    extrapolated toward the range edges (by at most half a sample interval
    when the gap is 1.1 intervals or more, and never below zero), then divided
    by the range.  Samples repeating a ts count once.
    """
    covered = _steps_covering(samples, grid, range_s)
    grouped = covered.groupBy("metric", "lkey", "k").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_micros("ts").alias("t"), F.col("value").alias("v"))))
        .alias("pts"))
    pts = F.col("pts")
    distinct = F.filter(pts, lambda p, i: (i == 0) | (p["t"] != pts[i - 1]["t"]))
    g = grouped.select("metric", "lkey", "k", distinct.alias("d")).where(F.size("d") >= 2)
    d = F.col("d")
    n = F.size(d)
    vals = F.transform(d, lambda p: p["v"])
    resets = F.aggregate(F.sequence(F.lit(1), n - 1), F.lit(0.0),
                         lambda acc, i: acc + F.when(vals[i] < vals[i - 1], vals[i - 1]).otherwise(0.0))
    first_t, last_t = d[0]["t"], d[n - 1]["t"]
    t_step = F.lit(grid.start_us) + F.col("k") * F.lit(grid.step_us)
    g = g.select("metric", "lkey", "k",
                 (vals[n - 1] - vals[0] + resets).alias("inc"),
                 vals[0].alias("v_first"),
                 ((last_t - first_t) / F.lit(float(MICROS_PER_SECOND))).alias("dur"),
                 ((first_t - (t_step - F.lit(range_s * MICROS_PER_SECOND))) / F.lit(float(MICROS_PER_SECOND)))
                 .alias("s0"),
                 ((t_step - last_t) / F.lit(float(MICROS_PER_SECOND))).alias("e0"),
                 n.alias("n"))
    avg_gap = F.col("dur") / (F.col("n") - 1)
    to_zero = F.col("dur") * F.col("v_first") / F.col("inc")
    s1 = F.when((F.col("inc") > 0) & (F.col("v_first") >= 0), F.least(F.col("s0"), to_zero)).otherwise(F.col("s0"))
    g = g.withColumn("s1", s1).withColumn("avg_gap", avg_gap)
    s2 = F.when(F.col("s1") >= 1.1 * F.col("avg_gap"), F.col("avg_gap") / 2).otherwise(F.col("s1"))
    e2 = F.when(F.col("e0") >= 1.1 * F.col("avg_gap"), F.col("avg_gap") / 2).otherwise(F.col("e0"))
    rate = F.col("inc") * (F.col("dur") + s2 + e2) / F.col("dur") / F.lit(float(range_s))
    return g.select("metric", label_map("lkey").alias("labels"), grid.step_ts(F.col("k")).alias("step_ts"),
                    rate.alias("rate"))


def counter_samples(samples: DataFrame) -> DataFrame:
    """Samples of counter metrics (names ending in _total)."""
    return samples.where(F.col("metric").endswith("_total"))


def combine_series(left: DataFrame, right: DataFrame, op, value: str = "value",
                   right_value: str | None = None) -> DataFrame:
    """Arithmetic between series with identical labels at the same step; unmatched drop out."""
    rv = right_value or value
    lk = left.select(label_key("labels").alias("lkey"), "step_ts", F.col(value).alias("__a"))
    rk = right.select(label_key("labels").alias("lkey"), "step_ts", F.col(rv).alias("__b"))
    j = lk.join(rk, ["lkey", "step_ts"])
    return j.select(label_map("lkey").alias("labels"), "step_ts", op(F.col("__a"), F.col("__b")).alias(value))


def scale_series(series: DataFrame, factor: float, value: str = "value") -> DataFrame:
    """Series times a scalar."""
    return series.withColumn(value, F.col(value) * F.lit(factor))


def series_age(series: DataFrame, value: str = "value", out: str = "age") -> DataFrame:
    """Evaluation time minus a stored Unix time, in seconds (freshness, uptime)."""
    return series.withColumn(out, epoch_seconds("step_ts") - F.col(value))


def label_values(samples: DataFrame, metric: str, name: str) -> DataFrame:
    """Distinct values of one label among a metric's samples."""
    return (samples.where((F.col("metric") == metric) & F.map_contains_key("labels", F.lit(name)))
            .select(F.col("labels")[name].alias("value")).distinct())


def threshold_bands(df: DataFrame, value: str, steps: Sequence[tuple[float | None, str]],
                    mode: str = "absolute", out: str = "band") -> DataFrame:
    """Colour each value by the highest threshold it reaches.

    ``steps`` is [(None, base colour), (threshold, colour), ...].  In
    percentage mode the value is first placed within the [min, max] of all
    input rows (0 when they are equal).
    """
    x = F.col(value)
    if mode == "percentage":
        row = df.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
        lo, hi = row["lo"], row["hi"]
        if lo is None or hi == lo:
            x = F.lit(0.0)
        else:
            x = (F.col(value) - F.lit(lo)) * 100.0 / F.lit(hi - lo)
    base = next(c for t, c in steps if t is None)
    band = F.lit(base)
    for t, colour in sorted(((t, c) for t, c in steps if t is not None), key=lambda s: s[0]):
        band = F.when(x >= F.lit(t), F.lit(colour)).otherwise(band)
    return df.withColumn(out, band)


def last_value_share(df: DataFrame, key: str, value: str, step: str = "step_ts") -> DataFrame:
    """Per key, its value at the latest step where it has one, and its share of their sum."""
    last = df.groupBy(key).agg(F.max_by(value, step).alias("value"))
    total = F.sum("value").over(Window.partitionBy())
    return last.withColumn("pct", ratio(F.col("value") * 100.0, total))


# Selections as plain SQL (DuckDB dialect), used to check the operators above.
LABEL_VALUES_SQL = """
SELECT DISTINCT labels['sol'] AS value FROM metric_samples
WHERE metric = 'wx_temp_celsius' AND labels['sol'] IS NOT NULL
"""
SELECT_SERIES_SQL = """
SELECT * FROM metric_samples
WHERE metric = 'db_xact_commit_total' AND coalesce(labels['job'], '') = 'database'
  AND regexp_full_match(coalesce(labels['datname'], ''), 'traffic|ops')
  AND ts BETWEEN (SELECT min(ts) FROM metric_samples) AND (SELECT max(ts) FROM metric_samples)
"""
