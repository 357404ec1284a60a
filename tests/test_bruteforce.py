"""Telemetry and geometry queries against straightforward Python versions on the stored tables."""

import json

import numpy as np
import pandas as pd
import pytest

from tarmac.plans import geometry as geo
from tarmac.plans import telemetry as tel
from tests.conftest import normalize

FOLDERS = ["sf0.01", "odd"]


def _folder(data_dir, name):
    import os
    return os.path.join(data_dir, name)


def _obj(body):
    try:
        d = json.loads(body)
    except (TypeError, ValueError):
        return None
    return d if isinstance(d, dict) else None


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _sol_rows(polls):
    for p in polls.itertuples():
        d = _obj(p.body) if p.http_status == 200 else None
        keys = d.get("sol_keys") if d else None
        if not isinstance(keys, list) or not keys:
            continue
        for k in keys:
            k = str(k) if not isinstance(k, str) else k
            yield p, k, (d[k] if k in d else {})


@pytest.mark.parametrize("name", FOLDERS)
def test_poll_parsing(spark, data_dir, name):
    folder = _folder(data_dir, name)
    polls = spark.read.parquet(f"{folder}/polls.parquet").toPandas()
    sols, trip, seasons, winds = [], [], [], []
    for p, k, blk in _sol_rows(polls):
        sols.append((p.target, p.ts, k))
        blk_obj = blk if isinstance(blk, dict) else {}
        for sensor in ("AT", "HWS", "PRE"):
            e = blk_obj.get(sensor)
            if isinstance(e, dict):
                for stat in ("av", "mn", "mx"):
                    if _is_num(e.get(stat)):
                        trip.append((p.target, p.ts, k, sensor, stat, float(e[stat])))

        def text(key):
            v = blk_obj.get(key)
            return "unknown" if v is None or v == "" else (v if isinstance(v, str) else json.dumps(v))
        seasons.append((p.target, p.ts, k, text("Season"), text("Northern_season"), 1.0))
        wd = blk_obj.get("WD")
        for bucket, v in (wd.items() if isinstance(wd, dict) else []):
            if bucket == "most_common" or not isinstance(v, dict):
                continue
            cp, deg, ct = v.get("compass_point"), v.get("compass_degrees"), v.get("ct")
            if cp is not None and _is_num(deg) and _is_num(ct):
                winds.append((p.target, p.ts, k, str(cp), str(float(deg)), float(ct)))
    got_sols = [(r.target, r.ts, r.sol) for r in tel.explode_sols(spark, folder).collect()]
    assert normalize(got_sols) == normalize(sols)
    assert normalize(map(tuple, tel.sensor_triplets(spark, folder).collect())) == normalize(trip)
    assert normalize(map(tuple, tel.season_info(spark, folder).collect())) == normalize(seasons)
    assert normalize(map(tuple, tel.wind_direction_counts(spark, folder).collect())) == normalize(winds)


@pytest.mark.parametrize("name", FOLDERS)
def test_poll_health_sequence(spark, data_dir, name):
    folder = _folder(data_dir, name)
    polls = spark.read.parquet(f"{folder}/polls.parquet").toPandas().sort_values(["target", "ts"])
    expected = []
    for target, g in polls.groupby("target"):
        status, duration, errors, success = 0, 0.0, 0, 0.0
        for p in g.itertuples():
            up = 0
            if pd.isna(p.http_status):
                errors += 1
            else:
                status, duration = int(p.http_status), (None if pd.isna(p.duration_s) else p.duration_s)
                d = _obj(p.body) if p.http_status == 200 else None
                if p.http_status != 200:
                    errors += 1
                elif d is None:
                    errors += 1
                else:
                    keys = d.get("sol_keys")
                    keys = keys if isinstance(keys, list) else []
                    if any(str(k) in d and not isinstance(d[str(k)], dict) for k in keys):
                        errors += 1
                    elif keys:
                        up, success = 1, p.ts.timestamp()
            expected.append((target, p.ts, up, status, duration, errors, success))
    got = [tuple(r) for r in tel.poll_health(spark, folder).collect()]
    assert normalize(got) == normalize(expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_latest_values_and_alignment(spark, data_dir, name):
    folder = _folder(data_dir, name)
    s = spark.read.parquet(f"{folder}/metric_samples.parquet").toPandas()
    s["key"] = s["labels"].map(lambda m: tuple(sorted(dict(m).items())))
    s["us"] = s["ts"].map(lambda t: int(t.timestamp() * 1_000_000))
    good = s.dropna(subset=["value"])
    latest = {}
    for (m, k), g in good.groupby(["metric", "key"]):
        top = g[g.us == g.us.max()]
        latest[(m, k)] = (int(g.us.max()), set(top.value))
    got = tel.latest_metric_values(spark, folder).collect()
    assert len(got) == len(latest)
    for r in got:
        us, values = latest[(r.metric, tuple(sorted(r.labels.items())))]
        assert int(r.ts.timestamp() * 1_000_000) == us and r.value in values

    start = (int(s.us.min()) // 60_000_000) * 60_000_000
    last_k = (int(s.us.max()) - start) // 60_000_000
    expected = {}
    for (m, k), g in good.groupby(["metric", "key"]):
        us = g.us.to_numpy()
        for step in range(last_k + 1):
            t = start + step * 60_000_000
            w = g[(us >= t - 300_000_000) & (us <= t)]
            if len(w):
                expected[(m, k, step)] = set(w[w.us == w.us.max()].value)
    got = tel.align_to_steps(spark, folder).collect()
    assert len(got) == len(expected)
    for r in got:
        step = (int(r.step_ts.timestamp() * 1_000_000) - start) // 60_000_000
        assert r.value in expected[(r.metric, tuple(sorted(r.labels.items())), step)]


def _mesh(spark, folder):
    v = spark.read.parquet(f"{folder}/vertices.parquet").toPandas()
    t = spark.read.parquet(f"{folder}/triangles.parquet").toPandas()
    return v, t


def _valid(v, t):
    ids = set(zip(v.model_id, v.vertex_id))
    ok = [all((m, c) in ids for c in (a, b, c2)) for m, a, b, c2 in zip(t.model_id, t.v0, t.v1, t.v2)]
    return t[ok]


@pytest.mark.parametrize("name", FOLDERS)
def test_vertex_normals(spark, data_dir, name):
    folder = _folder(data_dir, name)
    v, t = _mesh(spark, folder)
    pos = {(m, i): np.array([x, y, z]) for m, i, x, y, z in zip(v.model_id, v.vertex_id, v.x, v.y, v.z)}
    acc = {}
    for f in _valid(v, t).itertuples():
        p0, p1, p2 = (pos[(f.model_id, c)] for c in (f.v0, f.v1, f.v2))
        n = np.cross(p1 - p0, p2 - p0)
        for c in (f.v0, f.v1, f.v2):
            acc[(f.model_id, c)] = acc.get((f.model_id, c), 0) + n
    for r in geo.vertex_normals(spark, folder).collect():
        s = acc.get((r.model_id, r.vertex_id), np.zeros(3))
        norm = np.linalg.norm(s)
        e = s / norm if norm > 0 else np.zeros(3)
        assert np.allclose([r.nx, r.ny, r.nz], e, atol=1e-9)


@pytest.mark.parametrize("name", FOLDERS)
def test_face_cleanups(spark, data_dir, name):
    folder = _folder(data_dir, name)
    v, t = _mesh(spark, folder)
    degenerate_kept = {(m, i) for m, i, a, b, c in zip(t.model_id, t.triangle_id, t.v0, t.v1, t.v2)
                       if a != b and b != c and a != c}
    assert {(r.model_id, r.triangle_id) for r in geo.drop_degenerate_triangles(spark, folder).collect()} == degenerate_kept
    first = {}
    for m, i, a, b, c in sorted(zip(t.model_id, t.triangle_id, t.v0, t.v1, t.v2), key=lambda x: (x[0], x[1])):
        key = (m, min((a, b, c), (b, c, a), (c, a, b)))
        first.setdefault(key, i)
    assert {(r.model_id, r.triangle_id) for r in geo.drop_duplicate_triangles(spark, folder).collect()} == \
        {(k[0], i) for k, i in first.items()}


@pytest.mark.parametrize("name", FOLDERS)
def test_vertex_cleanups(spark, data_dir, name):
    folder = _folder(data_dir, name)
    v, t = _mesh(spark, folder)
    valid = _valid(v, t)
    used = {(m, c) for m, a, b, c2 in zip(valid.model_id, valid.v0, valid.v1, valid.v2) for c in (a, b, c2)}
    expected = []
    for m, g in v.sort_values(["model_id", "vertex_id"]).groupby("model_id"):
        kept = [i for i in g.vertex_id if (m, i) in used]
        expected += [(m, n, old) for n, old in enumerate(kept)]
    got = [(r.model_id, r.vertex_id, r.old_vertex_id) for r in geo.drop_unreferenced_vertices(spark, folder).collect()]
    assert sorted(got) == sorted(expected)

    expected_merge = []
    for m, g in v.sort_values(["model_id", "vertex_id"]).groupby("model_id"):
        survivor = {}
        for i, x, y, z in zip(g.vertex_id, g.x + 0.0, g.y + 0.0, g.z + 0.0):
            survivor.setdefault((x, y, z), i)
        order = {s: n for n, s in enumerate(sorted(set(survivor.values())))}
        expected_merge += [(m, i, order[survivor[(x, y, z)]]) for i, x, y, z in zip(g.vertex_id, g.x + 0.0, g.y + 0.0, g.z + 0.0)]
    got = [tuple(r) for r in geo.merge_duplicate_vertices(spark, folder).collect()]
    assert sorted(got) == sorted(expected_merge)


@pytest.mark.parametrize("name", FOLDERS)
def test_boxes_clips_and_trims(spark, data_dir, name):
    folder = _folder(data_dir, name)
    v, t = _mesh(spark, folder)
    valid = _valid(v, t)
    got_clip, got_trim, got_crop = (
        {(r.model_id, r.element, r.id) for r in f(spark, folder).collect()}
        for f in (geo.clip_mesh, geo.trim_by_quantile, geo.crop_to_box))
    exp_clip, exp_trim, exp_crop = set(), set(), set()
    for m, g in v.groupby("model_id"):
        cx = (g.x.min() + g.x.max()) / 2
        keep_clip = set(g.vertex_id[g.x - cx <= 0])
        for n, old in enumerate(sorted(keep_clip)):
            exp_clip.add((m, "vertex", n))
        scores = g.score.dropna()
        if len(scores):
            thr = float(np.quantile(scores.to_numpy(), 0.05))
            keep_trim = set(g.vertex_id[g.score > thr])
        else:
            keep_trim = set(g.vertex_id)
        inside = np.ones(len(g), dtype=bool)
        for a in "xyz":
            mean, lo, hi = g[a].mean(), g[a].min(), g[a].max()
            inside &= (g[a] >= mean + 0.9 * (lo - mean)).to_numpy() & (g[a] <= mean + 0.9 * (hi - mean)).to_numpy()
        keep_crop = set(g.vertex_id[inside])
        faces = valid[valid.model_id == m]
        for keep, out in ((keep_clip, exp_clip), (keep_trim, exp_trim), (keep_crop, exp_crop)):
            if out is not exp_clip:
                out.update((m, "vertex", i) for i in keep)
            out.update((m, "triangle", f.triangle_id) for f in faces.itertuples()
                       if f.v0 in keep and f.v1 in keep and f.v2 in keep)
    assert got_clip == exp_clip
    assert got_trim == exp_trim
    # Crop compares floating-point box edges; allow a vertex exactly on an edge to go either way.
    assert len(got_crop ^ exp_crop) <= max(2, len(exp_crop) // 1000)


@pytest.mark.parametrize("name", FOLDERS)
def test_point_cloud_clip(spark, data_dir, name):
    folder = _folder(data_dir, name)
    v, _ = _mesh(spark, folder)
    expected = {}
    for m, g in v.groupby("model_id"):
        k = g[g.x <= (g.x.min() + g.x.max()) / 2].sort_values("vertex_id")
        lo, hi = k.z.min(), k.z.max()
        low_id = k.sort_values(["z", "vertex_id"]).vertex_id.iloc[0]
        high_id = k.assign(nz=-k.z).sort_values(["nz", "vertex_id"]).vertex_id.iloc[0]
        for r in k.itertuples():
            tz = 0.5 if hi == lo else (r.z - lo) / (hi - lo)
            mark = "lowest" if r.vertex_id == low_id else ("highest" if r.vertex_id == high_id else None)
            expected[(m, r.vertex_id)] = (round(tz, 9), mark)
    got = {(r.model_id, r.vertex_id): (round(r.r, 9), r.extreme) for r in geo.point_cloud_clip(spark, folder).collect()}
    assert got == expected
