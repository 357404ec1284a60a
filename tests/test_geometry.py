"""Mesh and point-cloud operators on small built meshes with one defect each."""

import math

import pytest
from tarmac.operators import geometry as ops

VSCHEMA = ("model_id string, vertex_id bigint, x double, y double, z double, nx double, ny double, nz double, "
           "r double, g double, b double, score double")
TSCHEMA = "model_id string, triangle_id bigint, v0 bigint, v1 bigint, v2 bigint"


def _v(spark, rows):
    full = [(m, i, x, y, z, None, None, None, None, None, None, s) for m, i, x, y, z, s in rows]
    return spark.createDataFrame(full, VSCHEMA)


def _t(spark, rows):
    return spark.createDataFrame(rows, TSCHEMA)


@pytest.fixture()
def square(spark):
    """A unit square in z = 0 as two triangles, plus an unused vertex and a face naming a missing vertex."""
    v = _v(spark, [("sq", 0, 0.0, 0.0, 0.0, 0.1), ("sq", 1, 1.0, 0.0, 0.0, 0.2), ("sq", 2, 1.0, 1.0, 0.0, 0.3),
                   ("sq", 3, 0.0, 1.0, 0.0, 0.4), ("sq", 4, 5.0, 5.0, 5.0, 0.5)])
    t = _t(spark, [("sq", 0, 0, 1, 2), ("sq", 1, 0, 2, 3), ("sq", 2, 0, 2, 9)])
    return v, t


def test_summary_and_box(spark, square):
    v, t = square
    s = ops.geometry_summary(v, t).collect()[0]
    assert (s.n_vertices, s.n_triangles, s.has_normals, s.has_colors) == (5, 3, False, False)
    b = ops.bounding_box(v).collect()[0]
    assert (b.max_extent, b.center_x, b.mean_x) == (5.0, 2.5, 7.0 / 5)
    assert math.isclose(b.diagonal, math.sqrt(75))


def test_vertex_normals_of_a_plane(spark, square):
    v, t = square
    n = {r.vertex_id: (r.nx, r.ny, r.nz) for r in ops.vertex_normals(v, t).collect()}
    assert n[0] == (0.0, 0.0, 1.0) and n[1] == (0.0, 0.0, 1.0) and n[4] == (0.0, 0.0, 0.0)


def test_unreferenced_vertices_renumbered(spark, square):
    v, t = square
    m = ops.drop_unreferenced_vertices(v, t)
    assert sorted((r.vertex_id, r.old_vertex_id) for r in m.vertices.collect()) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert sorted(tuple(r)[1:] for r in m.triangles.collect()) == [(0, 0, 1, 2), (1, 0, 2, 3)]


def test_degenerate_and_duplicate_faces(spark):
    t = _t(spark, [("m", 0, 1, 2, 3), ("m", 1, 2, 3, 1), ("m", 2, 3, 2, 1), ("m", 3, 1, 1, 2),
                   ("m", 4, 3, 1, 2)])
    assert sorted(r.triangle_id for r in ops.drop_degenerate_triangles(t).collect()) == [0, 1, 2, 4]
    assert sorted(r.triangle_id for r in ops.drop_duplicate_triangles(t).collect()) == [0, 2, 3]


def test_merge_duplicate_vertices(spark):
    v = _v(spark, [("m", 0, 0.0, 0.0, 0.0, None), ("m", 1, 1.0, 0.0, 0.0, None), ("m", 2, -0.0, 0.0, 0.0, None),
                   ("m", 3, 1.0, 1.0, 0.0, None)])
    t = _t(spark, [("m", 0, 2, 1, 3)])
    mapping, merged = ops.merge_duplicate_vertices(v, t)
    assert sorted((r.vertex_id, r.new_vertex_id) for r in mapping.collect()) == [(0, 0), (1, 1), (2, 0), (3, 2)]
    assert [tuple(r)[2:] for r in merged.triangles.collect()] == [(0, 1, 2)]
    assert merged.vertices.count() == 3


def test_non_manifold_edge_drops_smallest(spark):
    v = _v(spark, [("m", 0, 0.0, 0.0, 0.0, None), ("m", 1, 1.0, 0.0, 0.0, None), ("m", 2, 0.5, 1.0, 0.0, None),
                   ("m", 3, 0.5, -2.0, 0.0, None), ("m", 4, 0.5, 0.0, 0.5, None)])
    t = _t(spark, [("m", 0, 0, 1, 2), ("m", 1, 1, 0, 3), ("m", 2, 0, 1, 4)])
    assert sorted(r.triangle_id for r in ops.drop_non_manifold_edges(v, t).collect()) == [0, 1]


def test_trim_crop_and_clip(spark, square):
    v, t = square
    trimmed = ops.elements(ops.trim_by_quantile(v, t, q=0.05)).collect()
    # The threshold is 0.12, so vertex 0 goes and with it both faces that use it.
    assert sorted((r.element, r.id) for r in trimmed) == [("vertex", 1), ("vertex", 2), ("vertex", 3),
                                                           ("vertex", 4)]
    cropped = ops.elements(ops.crop_to_box(v, t, scale=1.0)).collect()
    assert len([r for r in cropped if r.element == "vertex"]) == 5
    clipped = ops.clip_mesh(v, t)
    assert sorted((r.vertex_id, r.old_vertex_id) for r in clipped.vertices.collect()) == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert ops.plane_intersects(v).collect()[0].intersects is True


def test_extremes_and_gradient(spark, square):
    v, _ = square
    e = {r.which: r.vertex_id for r in ops.axis_extremes(v).collect()}
    assert e == {"lowest": 0, "highest": 4}
    g = {r.vertex_id: (r.r, r.g, r.b) for r in ops.axis_gradient(v, "x", 0.2, 1e-9).collect()}
    assert g[0] == (0.0, 0.2, 1.0) and math.isclose(g[4][0], 1.0, rel_tol=1e-9)


def test_sample_surface_lies_on_the_plane(spark, square):
    v, t = square
    pts = ops.scattered_points(v, t, n=500).collect()
    assert len(pts) == 500 and len({p.vertex_id for p in pts}) == 500
    assert all(p.z == 0.0 and 0 <= p.x <= 1 and 0 <= p.y <= 1 for p in pts)


def test_taubin_keeps_isolated_vertices_and_a_plane_flat(spark, square):
    v, t = square
    out = {r.vertex_id: (r.x, r.y, r.z) for r in ops.smooth_taubin(v, t, iterations=2).collect()}
    assert out[4] == (5.0, 5.0, 5.0)
    assert all(out[i][2] == 0.0 for i in range(4))


def test_voxelize_counts(spark, square):
    v, _ = square
    cells = ops.voxelize(v, size=0.99).collect()
    assert sum(c.n_points for c in cells) == 5


def test_cleanup_stage_counts_only_shrink(spark, data_dir):
    import os
    from tarmac.plans import geometry as plans
    folder = os.path.join(data_dir, "sf0.01")
    rows = plans.mesh_cleanup_stages(spark, folder).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r.model_id, []).append((r.step, r.stage, r.n_vertices, r.n_triangles))
    v = spark.read.parquet(f"{folder}/vertices.parquet")
    assert len(by_model) == v.select("model_id").distinct().count()
    for stages in by_model.values():
        stages.sort()
        assert [s[1] for s in stages] == ["input", "trimmed", "unreferenced_removed", "cropped", "merged", "manifold"]
        for a, b in zip(stages, stages[1:]):
            assert b[2] <= a[2] and b[3] <= a[3]
    final = {r.model_id: r.n_vertices for r in rows if r.stage == "manifold"}
    cleaned = plans.mesh_cleanup(spark, folder).groupBy("model_id").count().collect()
    assert all(final[r.model_id] == r["count"] for r in cleaned)


def test_non_manifold_repair_leaves_no_edge_over_shared(spark, data_dir):
    import os
    from collections import Counter
    folder = os.path.join(data_dir, "sf0.01")
    v = spark.read.parquet(f"{folder}/vertices.parquet")
    t = spark.read.parquet(f"{folder}/triangles.parquet")
    kept = ops.drop_non_manifold_edges(v, t).collect()
    per_edge = Counter()
    for f in kept:
        # A face counts once per distinct edge, even when a repeated corner lists it twice.
        for a, b in {(min(p, q), max(p, q)) for p, q in ((f.v0, f.v1), (f.v1, f.v2), (f.v2, f.v0)) if p != q}:
            per_edge[(f.model_id, a, b)] += 1
    assert max(per_edge.values()) <= 2
    # Only faces on an over-shared edge of the input are ever removed.
    valid = {(r.model_id, r.triangle_id): r for r in ops.valid_faces(v, t).collect()}
    before = Counter()
    for f in valid.values():
        for a, b in {(min(p, q), max(p, q)) for p, q in ((f.v0, f.v1), (f.v1, f.v2), (f.v2, f.v0)) if p != q}:
            before[(f.model_id, a, b)] += 1
    removed = set(valid) - {(f.model_id, f.triangle_id) for f in kept}
    for key in removed:
        f = valid[key]
        edges = {(f.model_id, min(p, q), max(p, q)) for p, q in ((f.v0, f.v1), (f.v1, f.v2), (f.v2, f.v0)) if p != q}
        assert any(before[e] > 2 for e in edges)


def test_stored_meshes_name_only_their_own_vertices(spark, data_dir):
    import glob
    import os
    from tarmac.plans import geometry
    from tarmac.session import scratch_root
    jobs = {"referenced-mesh": geometry.drop_unreferenced_vertices, "merged-mesh": geometry.merge_duplicate_vertices,
            "clipped-mesh": geometry.clip_mesh, "clean-mesh": geometry.mesh_cleanup}
    for purpose, job in jobs.items():
        before = set(glob.glob(f"{scratch_root(spark)}/{purpose}-*"))
        job(spark, os.path.join(data_dir, "sf0.001"))
        [folder] = set(glob.glob(f"{scratch_root(spark)}/{purpose}-*")) - before
        ids = {(r.model_id, r.vertex_id) for r in spark.read.parquet(f"{folder}/vertices").collect()}
        faces = spark.read.parquet(f"{folder}/triangles").collect()
        lost = [t for t in faces if not {(t.model_id, v) for v in (t.v0, t.v1, t.v2)} <= ids]
        assert faces and (not lost or purpose == "merged-mesh"), purpose  # merging keeps faces that were broken before


def test_crop_to_the_box_of_another_mesh(spark):
    """Points on a line: the original spans 0 to 10 with mean 5, and is flat in y and z."""
    make = lambda xs: spark.createDataFrame([("m", i, float(x), 1.0, 2.0) for i, x in enumerate(xs)],
                                            "model_id string, vertex_id long, x double, y double, z double")
    faces = spark.createDataFrame([("m", 0, 1, 2, 3), ("m", 1, 0, 1, 2)],
                                  "model_id string, triangle_id long, v0 long, v1 long, v2 long")
    rebuilt = make([-0.5, -0.2, 5, 10.2]).unionByName(make([99]).selectExpr("'alone' AS model_id", "vertex_id", "x", "y", "z"))
    cropped = ops.crop_to_box(rebuilt, faces, scale=1.05, original=make([0, 5, 10]))
    assert sorted((r.model_id, r.vertex_id) for r in cropped.vertices.collect()) == [
        ("alone", 0), ("m", 1), ("m", 2), ("m", 3)]
    assert [r.triangle_id for r in cropped.triangles.collect()] == [0]
