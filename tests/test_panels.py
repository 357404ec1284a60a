"""Dashboard panels against a plain pandas evaluation of the samples."""

import duckdb
import pandas as pd
import pytest

from tarmac.plans import telemetry as panels


@pytest.fixture(scope="module")
def steps(sf01):
    """Every series at every minute: its newest value within five minutes, labels as columns."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    names = ("job", "instance", "datname", "state", "sol", "stat", "dir", "deg")
    labels = ", ".join(f"coalesce(labels['{n}'], '') AS {n}" for n in names)
    s = con.execute(f"SELECT metric, CAST(labels AS VARCHAR) AS series, {labels}, epoch_us(ts) AS us, value "
                    f"FROM read_parquet('{sf01}/metric_samples.parquet')").df()
    grid = pd.DataFrame({"step": range(s.us.min() // 60_000_000 * 60_000_000, s.us.max() + 1, 60_000_000)})
    out = []
    for _, one in s[s.value.notna()].sort_values("us").groupby(["metric", "series"]):
        out.append(pd.merge_asof(grid, one, left_on="step", right_on="us", tolerance=300_000_000).dropna(subset=["value"]))
    return pd.concat(out)


def rows(df, keys, value):
    """{keys: value} of a Spark result, with the step in microseconds."""
    found = df.selectExpr(*keys, "unix_micros(step_ts) AS us", f"CAST({value} AS DOUBLE) AS panel_value").collect()
    out = {tuple(r)[:-1]: r.panel_value for r in found}
    assert len(out) == len(found)
    return out


def summed(chosen, keys):
    return {k if isinstance(k, tuple) else (k,): v for k, v in chosen.groupby([*keys, "step"]).value.sum().items()}


def traffic(steps, metric):
    return steps[(steps.metric == metric) & (steps.job == "database") & (steps.datname == "traffic")]


@pytest.mark.parametrize("panel, metric, keys, value", [
    (panels.sum_by_labels, "db_size_bytes", ["group_labels['instance']"], "value"),
    (panels.wind_direction_totals, "wx_wind_dir_count", ["dir"], "count"),
    (panels.wind_degree_totals, "wx_wind_dir_count", ["deg"], "count"),
    (panels.sol_wind_totals, "wx_wind_dir_count", ["sol"], "count")])
def test_sums_by_label(spark, sf01, steps, panel, metric, keys, value):
    label = keys[0].split("'")[1] if "'" in keys[0] else keys[0]
    expected = summed(steps[steps.metric == metric], [label])
    assert expected and rows(panel(spark, sf01), keys, value) == pytest.approx(expected)


def test_sessions_and_size(spark, sf01, steps):
    sessions = traffic(steps, "db_sessions")
    assert rows(panels.sessions_by_state(spark, sf01), ["state"], "sessions") == pytest.approx(summed(sessions, ["state"]))
    assert rows(panels.sessions_total(spark, sf01), [], "sessions") == pytest.approx(summed(sessions, []))
    size = {k: v / 2 ** 30 for k, v in summed(traffic(steps, "db_size_bytes"), ["instance"]).items()}
    assert size and rows(panels.db_size_gib(spark, sf01), ["instance"], "size_gib") == pytest.approx(size)


def test_ages(spark, sf01, steps):
    for panel, metric, value in ((panels.db_uptime_seconds, "proc_start_time_seconds", "uptime"),
                                 (panels.exporter_staleness, "wx_last_fetch_unix", "age")):
        chosen = steps[steps.metric == metric]
        expected = {(i, t): t / 1e6 - v for i, t, v in zip(chosen.instance, chosen.step, chosen.value)}
        assert expected and rows(panel(spark, sf01), ["instance"], value) == pytest.approx(expected)


def test_sensor_series(spark, sf01, steps):
    chosen = steps[steps.metric.isin(["wx_temp_celsius", "wx_wind_mps", "wx_pressure_pa"])]
    keys = ["metric", "instance", "sol", "stat"]
    assert rows(panels.sol_sensor_series(spark, sf01), keys, "value") == pytest.approx(summed(chosen, keys))


@pytest.mark.parametrize("panel, metric, key", [(panels.wind_direction_share, "wx_wind_dir_count", "dir"),
                                                (panels.pressure_stat_share, "wx_pressure_pa", "stat")])
def test_shares_of_the_last_values(spark, sf01, steps, panel, metric, key):
    last = {}
    for (name, _), value in sorted(summed(steps[steps.metric == metric], [key]).items()):
        last[name] = value
    got = {r[key]: (r["value"], r["pct"]) for r in panel(spark, sf01).collect()}
    assert set(got) == set(last)
    for name, value in last.items():
        assert got[name] == pytest.approx((value, 100 * value / sum(last.values())))


def test_database_rates(spark, sf01):
    """Each rate panel shows its counter's rates; the combined ones follow from these."""
    every = panels.counter_rate(spark, sf01).where("labels['job'] = 'database' AND labels['datname'] = 'traffic'")
    rates = rows(every, ["metric", "labels['instance']"], "rate")
    of = lambda name: {k[1:]: v for k, v in rates.items() if k[0] == name}
    commits, rollbacks = of("db_xact_commit_total"), of("db_xact_rollback_total")
    hit, read = of("db_blocks_hit_total"), of("db_blocks_read_total")
    get = lambda panel, value="rate": rows(panel(spark, sf01), ["instance"], value)
    assert commits and get(panels.db_commits_per_second) == pytest.approx(commits)
    assert get(panels.db_rollbacks_per_second) == pytest.approx(rollbacks)
    assert get(panels.db_rows_returned_per_second) == pytest.approx(of("db_rows_returned_total"))
    both = {k: commits[k] + rollbacks[k] for k in commits.keys() & rollbacks.keys()}
    assert get(panels.db_transactions_per_second) == pytest.approx(both)
    ratios = get(panels.db_cache_hit_ratio, "ratio")
    assert ratios.keys() == hit.keys() & read.keys()
    for k, ratio in ratios.items():
        total = hit[k] + read[k]
        assert ratio == (pytest.approx(100 * hit[k] / total) if total else None)
