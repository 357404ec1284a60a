"""Poll parsing and health gauges on built polls; step evaluation against brute force."""

import datetime as dt
import json

import pandas as pd
from pyspark.sql import functions as F

from tarmac.operators import telemetry as ops

UTC = dt.timezone.utc
# A made-up API body for the test, shaped like the weather service's replies.
BODY = json.dumps({
    "sol_keys": ["10", "11"],
    "10": {"AT": {"av": -60.5, "mn": -95.0, "mx": -15.0},
           "HWS": {"av": 7.0, "mn": None},
           "PRE": {"av": 750.0, "mn": 720.0, "mx": 770.0},
           "Season": "fall", "Northern_season": "",
           "WD": {"0": {"compass_point": "N", "compass_degrees": 0.0, "ct": 0},
                  "1": {"compass_point": "NNE", "compass_degrees": 22.5},
                  "most_common": {"compass_point": "N", "compass_degrees": 0.0, "ct": 0}}}})


def _polls(spark, rows):
    return spark.createDataFrame(rows, "target string, ts timestamp, http_status int, duration_s double, body string")


def _t(minutes):
    return dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC) + dt.timedelta(minutes=minutes)


def test_sol_rows_from_the_example_body(spark):
    polls = _polls(spark, [("a", _t(0), 200, 0.5, BODY)])
    sols = ops.sol_blocks(polls)
    assert sorted(r.sol for r in ops.explode_sols(polls).collect()) == ["10", "11"]
    assert {r.sol: r.block for r in ops.explode_sols(polls).collect()}["11"] == "{}"
    assert ops.sensor_triplets(sols).count() == 7
    seasons = sorted((r.sol, r.season, r.hemisphere) for r in ops.season_info(sols).collect())
    assert seasons == [("10", "fall", "unknown"), ("11", "unknown", "unknown")]
    winds = [(r.sol, r.dir, r.deg, r["count"]) for r in ops.wind_direction_counts(sols).collect()]
    assert winds == [("10", "N", "0.0", 0.0)]


def test_poll_health_outcomes(spark):
    # Made-up polls for the test, one per outcome, including a truncated body.
    rows = [
        ("a", _t(0), 200, 0.5, BODY),                       # parsed
        ("a", _t(1), None, None, None),                     # request raised
        ("a", _t(2), 503, 1.5, "<html>busy</html>"),        # status not 200
        ("a", _t(3), 200, 0.7, '{"sol_keys": ["9"], "9"'),  # truncated body
        ("a", _t(4), 200, None, '{"sol_keys": []}'),        # no sols
        ("a", _t(5), 200, 0.2, '{"sol_keys": ["9"], "9": "text"}'),  # block not an object
    ]
    got = [tuple(r) for r in ops.poll_health(_polls(spark, rows)).orderBy("ts").collect()]
    s0 = _t(0).timestamp()
    assert [(g[2], g[3], g[4], g[5], g[6]) for g in got] == [
        (1, 200, 0.5, 0, s0),
        (0, 200, 0.5, 1, s0),
        (0, 503, 1.5, 2, s0),
        (0, 200, 0.7, 3, s0),
        (0, 200, None, 3, s0),
        (0, 200, 0.2, 4, s0),
    ]


def test_poll_exporter_emits_weather_only_for_good_polls(spark):
    rows = [("a", _t(0), 200, 0.5, BODY), ("a", _t(1), 503, 1.0, "oops")]
    out = ops.poll_exporter(_polls(spark, rows))
    per_ts = {r.ts: r.n for r in out.groupBy("ts").agg(F.count(F.lit(1)).alias("n")).collect()}
    # 5 health gauges each; the good poll adds 7 sensor, 2 season and 1 wind sample.
    assert sorted(per_ts.values()) == [5, 15]


def _series_frame(spark, rows):
    return spark.createDataFrame(rows, "metric string, labels map<string,string>, ts timestamp, value double")


def _brute_rate(samples, grid, rng=300):
    out = {}
    steps = range(0, grid.last_index + 1)
    for (metric, key), g in samples.groupby(["metric", "key"]):
        g = g.dropna(subset=["value"]).drop_duplicates("us").sort_values("us")
        for k in steps:
            t = grid.start_us + k * grid.step_us
            w = g[(g.us >= t - rng * 1_000_000) & (g.us <= t)]
            if len(w) < 2:
                continue
            v = list(w.value)
            us = [int(x) for x in w.us]
            inc = v[-1] - v[0] + sum(v[i - 1] for i in range(1, len(v)) if v[i] < v[i - 1])
            d = (us[-1] - us[0]) / 1e6
            a = d / (len(v) - 1)
            s = (us[0] - (t - rng * 1_000_000)) / 1e6
            e = (t - us[-1]) / 1e6
            if inc > 0 and v[0] >= 0:
                s = min(s, d * v[0] / inc)
            if s >= 1.1 * a:
                s = a / 2
            if e >= 1.1 * a:
                e = a / 2
            out[(metric, key, k)] = inc * (d + s + e) / d / rng
    return out


def test_counter_rate_matches_brute_force(spark):
    base = dt.datetime(2026, 5, 31, 23, 0, 7, tzinfo=UTC)
    rows = []
    value = 100.0
    for i in range(60):
        if i == 30:
            value = 3.0          # counter reset
        if 40 <= i < 48:
            continue             # a long gap
        value += (i % 4) * 2.5
        rows.append(("c_total", {"job": "x", "instance": "a"}, base + dt.timedelta(seconds=15 * i), value))
    rows.append(("c_total", {"instance": "a", "job": "x"}, base + dt.timedelta(seconds=15 * 59), value))
    rows.append(("c_total", {"instance": "lone"}, base + dt.timedelta(seconds=100), 5.0))
    df = _series_frame(spark, rows)
    grid = ops.table_grid(df)
    got = {(r.metric, tuple(sorted(r.labels.items())), r.k): r.rate for r in
           ops.counter_rate(df, grid).withColumn(
               "k", ((F.unix_micros("step_ts") - grid.start_us) / grid.step_us).cast("long")).collect()}
    pdf = pd.DataFrame(rows, columns=["metric", "labels", "ts", "value"])
    pdf["key"] = pdf["labels"].map(lambda m: tuple(sorted(m.items())))
    pdf["us"] = pdf["ts"].map(lambda t: int(t.timestamp() * 1_000_000))
    expected = _brute_rate(pdf, grid)
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9 * max(1.0, abs(v))


def test_align_to_steps_takes_newest_sample_in_lookback(spark):
    base = dt.datetime(2026, 5, 31, 23, 0, 30, tzinfo=UTC)
    rows = [("g", {"i": "a"}, base, 1.0), ("g", {"i": "a"}, base + dt.timedelta(seconds=40), 2.0),
            ("g", {"i": "a"}, base + dt.timedelta(seconds=50), None),
            ("g", {"i": "a"}, base + dt.timedelta(minutes=12), 3.0)]
    df = _series_frame(spark, rows)
    grid = ops.table_grid(df)
    got = {r.step_ts.replace(tzinfo=None): r.value for r in ops.align_to_steps(df, grid).collect()}
    start = dt.datetime(2026, 5, 31, 23, 0)
    expected = {}
    for k in range(grid.last_index + 1):
        t = start + dt.timedelta(minutes=k)
        cands = [(ts.replace(tzinfo=None), v) for _, _, ts, v in rows
                 if v is not None and t - dt.timedelta(minutes=5) <= ts.replace(tzinfo=None) <= t]
        if cands:
            expected[t] = max(cands)[1]
    assert got == expected


def test_select_series_anchors_patterns(spark):
    t = dt.datetime(2026, 5, 31, 23, 0, tzinfo=UTC)
    df = _series_frame(spark, [("m", {"datname": "traffic"}, t, 1.0), ("m", {"datname": "traffic2"}, t, 2.0),
                               ("m", {"datname": "ops"}, t, None), ("m", {}, t, 4.0)])
    got = sorted(r.labels.get("datname") for r in ops.select_series(df, "m", pattern={"datname": "traffic|ops"}).collect())
    assert got == ["ops", "traffic"]
    assert ops.select_series(df, "m", pattern={"datname": ""}).count() == 1


def test_threshold_bands_percentage(spark):
    df = spark.createDataFrame([(0.0,), (69.0,), (70.0,), (85.0,), (100.0,)], "value double")
    got = [r.band for r in ops.threshold_bands(df, "value", [(None, "green"), (70.0, "orange"), (85.0, "red")],
                                              mode="percentage").orderBy("value").collect()]
    assert got == ["green", "green", "orange", "red", "red"]


def test_threshold_bands_absolute(spark):
    df = spark.createDataFrame([(10.0,), (79.9,), (80.0,), (120.0,)], "value double")
    got = [r.band for r in ops.threshold_bands(df, "value", [(None, "green"), (80.0, "red")]).orderBy("value").collect()]
    assert got == ["green", "green", "red", "red"]


def test_wind_direction_bands_follow_counts(spark, data_dir):
    import os
    from tarmac.plans import telemetry as plans
    folder = os.path.join(data_dir, "sf0.01")
    rows = plans.wind_direction_bands(spark, folder).collect()
    assert len(rows) == plans.wind_direction_totals(spark, folder).count()
    assert all(r.band == ("red" if r["count"] >= 80 else "green") for r in rows)
