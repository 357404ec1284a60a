"""More queries against straightforward Python versions on the stored tables."""

import decimal
import os

import numpy as np
import pytest

from tarmac.operators import incidents as inc_ops
from tarmac.plans import geometry as geo
from tarmac.plans import incidents, reports
from tarmac.plans import telemetry as tel
from tests.conftest import normalize
from tests.test_telemetry import _brute_rate

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", FOLDERS)
def test_counter_rate_on_stored_samples(spark, data_dir, name):
    from tarmac.operators import telemetry as ops
    folder = os.path.join(data_dir, name)
    samples = spark.read.parquet(f"{folder}/metric_samples.parquet")
    grid = ops.table_grid(samples)
    s = samples.where("metric LIKE '%_total'").toPandas()
    s["key"] = s["labels"].map(lambda m: tuple(sorted(dict(m).items())))
    s["us"] = s["ts"].map(lambda t: int(t.timestamp() * 1_000_000))
    expected = _brute_rate(s, grid)
    got = {}
    for r in tel.counter_rate(spark, folder).collect():
        k = (int(r.step_ts.timestamp() * 1_000_000) - grid.start_us) // grid.step_us
        got[(r.metric, tuple(sorted(r.labels.items())), k)] = r.rate
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - v) <= 1e-9 * max(1.0, abs(v)) for k, v in expected.items())


def _mesh(spark, folder):
    v = spark.read.parquet(f"{folder}/vertices.parquet").toPandas()
    t = spark.read.parquet(f"{folder}/triangles.parquet").toPandas()
    ids = set(zip(v.model_id, v.vertex_id))
    ok = [all((m, c) in ids for c in (a, b, c2)) for m, a, b, c2 in zip(t.model_id, t.v0, t.v1, t.v2)]
    return v, t[ok]


@pytest.mark.parametrize("name", FOLDERS)
def test_taubin_matches_numpy(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    v, t = _mesh(spark, folder)
    pos = {(m, i): np.array([x, y, z]) for m, i, x, y, z in zip(v.model_id, v.vertex_id, v.x, v.y, v.z)}
    nbrs = {}
    for m, a, b, c in zip(t.model_id, t.v0, t.v1, t.v2):
        for p, q in ((a, b), (b, c), (c, a)):
            if p != q:
                nbrs.setdefault((m, p), set()).add((m, q))
                nbrs.setdefault((m, q), set()).add((m, p))
    for f in [0.5, -0.53] * 5:
        new = {}
        for k, p in pos.items():
            ns = nbrs.get(k)
            if not ns:
                new[k] = p
                continue
            w = np.array([1.0 / (np.linalg.norm(p - pos[n]) + 1e-12) for n in ns])
            avg = (w[:, None] * np.array([pos[n] for n in ns])).sum(axis=0) / w.sum()
            new[k] = p + f * (avg - p)
        pos = new
    got = geo.smooth_taubin(spark, folder).collect()
    assert len(got) == len(pos)
    for r in got:
        assert np.allclose([r.x, r.y, r.z], pos[(r.model_id, r.vertex_id)], rtol=1e-9, atol=1e-7)


def test_estimate_normals_at_checked_radius(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    v, _ = _mesh(spark, folder)
    got = {(r.model_id, r.vertex_id): np.array([r.nx, r.ny, r.nz]) for r in geo.estimate_normals(spark, folder).collect()}
    checked = 0
    for m, g in v.groupby("model_id"):
        arr = g[["x", "y", "z"]].to_numpy()
        ids = g.vertex_id.to_numpy()
        for i in range(len(arr)):
            d = np.sqrt(((arr - arr[i]) ** 2).sum(axis=1))
            order = np.argsort(d, kind="stable")
            inside = [j for j in order if d[j] <= 2.5]
            if len(inside) > 30 and d[inside[29]] == d[inside[30]]:
                continue                      # the 30th place is tied: membership is open
            idx = inside[:30]
            if len(idx) < 3:
                assert np.allclose(got[(m, ids[i])], [0, 0, 1])
                continue
            vals, vecs = np.linalg.eigh(np.cov(arr[idx].T, bias=True))
            if vals[1] - vals[0] < 1e-9 * max(1.0, vals[2]):
                continue                      # the normal is open when the two smallest are equal
            e = vecs[:, 0] * np.sign(vecs[np.argmax(np.abs(vecs[:, 0]) > 1e-12), 0])
            assert np.allclose(got[(m, ids[i])], e, atol=1e-6)
            checked += 1
    assert checked > 0


@pytest.mark.parametrize("name", FOLDERS)
def test_enrichment_and_midpoints(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    roads = spark.read.parquet(f"{folder}/roads.parquet").toPandas()
    q = decimal.Decimal("0.000001")

    def mid(a, b):
        if a is None or b is None:
            return None
        return ((a + b) / 2).quantize(q, rounding=decimal.ROUND_HALF_UP)
    exp_mid = [(r.segment_id, mid(r.from_lat, r.to_lat), mid(r.from_lon, r.to_lon)) for r in roads.itertuples()]
    assert normalize(map(tuple, incidents.segment_midpoints(spark, folder).collect())) == normalize(exp_mid)
    first = {}
    for r, m in zip(roads.itertuples(), exp_mid):
        first.setdefault(r.segment_id, m[1:])
    events = spark.read.parquet(f"{folder}/incident_events.parquet").toPandas()
    expected = []
    for e in events.itertuples():
        lat, lon = first.get(e.segment_id, (None, None)) if e.segment_id is not None else (None, None)
        iid = f"INC-{e.ts.strftime('%Y%m%d%H%M%S')}-{e.event_id % 10000:04d}"
        expected.append((iid, e.ts, e.type, None if np.isnan(e.severity) else int(e.severity), lat, lon,
                         e.segment_id, inc_ops.DESCRIPTIONS.get(e.type), "simulator"))
    got = normalize(map(tuple, incidents.enrich_incident_events(spark, folder).collect()))
    assert got == normalize(expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_cost_histogram_and_matrix(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    values = np.array([float(r.cost_per_km) for r in reports.delivery_cost_rows(spark, folder).collect()
                       if r.cost_per_km is not None])
    got = reports.delivery_cost_histogram(spark, folder).collect()
    if len(values) == 0:
        assert got == []
    else:
        lo, hi = values.min(), values.max()
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        edges = [lo + i * (hi - lo) / 20 for i in range(21)]
        counts = [int(((values >= edges[i]) & ((values < edges[i + 1]) | ((i == 19) & (values == hi)))).sum())
                  for i in range(20)]
        assert [r["count"] for r in got] == counts
    cells = {(r.road_type, r.incident_type): r.avg_speed
             for r in reports.speed_by_road_and_incident_type(spark, folder).collect()}
    matrix = {r.road_type: r for r in reports.speed_incident_matrix(spark, folder).collect()}
    rows = {rt for rt, it in cells if rt is not None and it is not None}
    assert set(matrix) == rows
    for rt in rows:
        for it in ("accident", "roadwork", "closure", "hazard"):
            assert matrix[rt][it] == cells.get((rt, it))


def test_sample_surface_counts_and_containment(spark, data_dir):
    from pyspark.sql import functions as F
    from tarmac.operators import geometry as ops
    folder = os.path.join(data_dir, "sf0.001")
    v = spark.read.parquet(f"{folder}/vertices.parquet")
    t = spark.read.parquet(f"{folder}/triangles.parquet")
    pts = ops.scattered_points(v, t, n=300)
    faces = ops._cross(ops.face_positions(v, ops.valid_faces(v, t)))
    with_area = {r.model_id for r in faces.where(F.col("area") > 0).select("model_id").distinct().collect()}
    per_model = {r.model_id: (r.n, r.ids) for r in pts.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("vertex_id").alias("ids")).collect()}
    assert set(per_model) == with_area and all(n == 300 and ids == 300 for n, ids in per_model.values())
    box = ops.bounding_box(v)
    outside = pts.join(box, "model_id").where(
        (F.col("x") < F.col("min_x") - 1e-9) | (F.col("x") > F.col("max_x") + 1e-9)
        | (F.col("y") < F.col("min_y") - 1e-9) | (F.col("y") > F.col("max_y") + 1e-9)
        | (F.col("z") < F.col("min_z") - 1e-9) | (F.col("z") > F.col("max_z") + 1e-9))
    assert outside.count() == 0
    norms = pts.select(F.sqrt(F.col("nx") ** 2 + F.col("ny") ** 2 + F.col("nz") ** 2).alias("len"))
    assert norms.where(F.abs(F.col("len") - 1) > 1e-9).count() == 0
