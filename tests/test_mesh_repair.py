import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tarmac.operators import geometry as ops
from tarmac.plans import geometry as plans

VERTICES = "model_id string, vertex_id long, x double, y double, z double, score double"
FACES = "model_id string, triangle_id long, v0 long, v1 long, v2 long"


def tangle(model, seed, points=9, faces=60):
    """Faces between few points, so that many edges have more than two."""
    r = random.Random(seed)
    vertices = [(model, k, r.uniform(0, 9), r.uniform(0, 9), r.uniform(0, 9), r.random()) for k in range(points)]
    return vertices, [(model, k, *f) for k, f in enumerate(r.sample([*combinations(range(points), 3)], faces))]


def edges(face):
    return {frozenset(e) for e in ((face[0], face[1]), (face[1], face[2]), (face[2], face[0])) if e[0] != e[1]}


def area(points, face):
    a, b, c = (points[k] for k in face)
    u, v = [q - p for p, q in zip(a, b)], [q - p for p, q in zip(a, c)]
    return sum((u[i] * v[j] - u[j] * v[i]) ** 2 for i, j in ((1, 2), (2, 0), (0, 1))) ** 0.5


def test_repair_equals_the_sequential_one(spark):
    meshes = [tangle(str(k), k) for k in range(12)]
    v = spark.createDataFrame([x for m in meshes for x in m[0]], VERTICES)
    t = spark.createDataFrame([x for m in meshes for x in m[1]], FACES)
    got = defaultdict(set)
    for r in ops.drop_non_manifold_edges(v, t).collect():
        got[r.model_id].add(r.triangle_id)
    for vertices, faces in meshes:
        points = {x[1]: x[2:5] for x in vertices}
        room, kept = Counter(), set()
        for face in sorted(faces, key=lambda f: (-area(points, f[2:]), f[1])):
            if all(room[e] < 2 for e in edges(face[2:])):
                kept.add(face[1])
                room.update(edges(face[2:]))
        assert got[faces[0][0]] == kept


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cleaned_mesh_is_sound(spark, data_dir, folder):
    v = spark.read.parquet(f"{data_dir}/{folder}/vertices.parquet")
    t = spark.read.parquet(f"{data_dir}/{folder}/triangles.parquet")
    rows = plans.clean_rebuilt_mesh(spark, ops.Mesh(v, t), v).collect()
    points = {(r.model_id, r.id): (r.x, r.y, r.z) for r in rows if r.element == "vertex"}
    faces = [r for r in rows if r.element == "triangle"]
    stored = {(r.model_id, r.vertex_id): (r.x, r.y, r.z) for r in v.collect()}
    assert faces and len(points) + len(faces) == len(rows) and set(points) <= set(stored)
    corners = {(r.model_id, c) for r in faces for c in (r.v0, r.v1, r.v2)}
    assert corners == set(points) and len({(k[0], stored[k]) for k in points}) == len(points)
    assert max(Counter((r.model_id, e) for r in faces for e in edges((r.v0, r.v1, r.v2))).values()) <= 2
    origin = {(r.model_id, r.triangle_id): (r.v0, r.v1, r.v2) for r in t.collect()}
    for r in faces:  # every corner lies where the original face had it
        at = [stored.get((r.model_id, c)) for c in origin[r.model_id, r.id]]
        assert sorted(at) == sorted(stored[r.model_id, c] for c in (r.v0, r.v1, r.v2))
    assert all(r.nx is not None and r.v0 is None for r in rows if r.element == "vertex")


def test_merging_keeps_ids(spark):
    v = spark.createDataFrame([("m", k, x, 0.0, 0.0, None) for k, x in enumerate([0.0, 1.0, 2.0, -0.0, 1.0, 0.0])], VERTICES)
    t = spark.createDataFrame([("m", 7, 5, 1, 2), ("m", 9, 4, 3, 2)], FACES)
    mesh = ops.merge_at_positions(v, t)
    assert {r.vertex_id for r in mesh.vertices.collect()} == {1, 2, 3}  # vertex 0 is in no face
    assert {tuple(r)[1:] for r in mesh.triangles.select("model_id", "triangle_id", "v0", "v1", "v2").collect()} == {(7, 3, 1, 2), (9, 1, 3, 2)}
    assert mesh.vertices.where(F.col("vertex_id") == 3).first().x == 0


def grid(model, side, seed):
    """A bumpy square net of side x side points."""
    r = random.Random(seed)
    vertices = [(model, side * i + j, i + r.random() / 3, j + r.random() / 3, r.random(), None) for i in range(side) for j in range(side)]
    corners = [f for i in range(side - 1) for j in range(side - 1) for k in [side * i + j]
               for f in ((k, k + 1, k + side), (k + 1, k + side + 1, k + side))]
    return vertices, [(model, k, *f) for k, f in enumerate(corners)]


def test_large_meshes_are_handled_in_parts(spark, monkeypatch):
    v, t = grid("a", 9, 1)
    more = grid("b", 3, 2)
    v = spark.createDataFrame(v + more[0] + [("a", 500, 1.0, 2.0, 3.0, None)], VERTICES)
    t = spark.createDataFrame(t + more[1] + [("a", 900, 0, 1, 999), ("b", 901, 0, 77, 1)], FACES)  # two name absent vertices
    results = []
    for bits in (16, 4):  # one part for each model, and several for the first
        monkeypatch.setattr(ops, "PART_BITS", bits)
        smoothed = {(r.model_id, r.vertex_id): (r.x, r.y, r.z) for r in ops.smooth_taubin(v, t).collect()}
        placed = sorted(map(tuple, ops.face_positions(v, t).select("model_id", "triangle_id", "x0", "y1", "z2").collect()))
        results.append((smoothed, placed, sorted(r.triangle_id for r in ops.valid_faces(v, t).collect())))
    (a, placed, valid), (b, placed_in_parts, valid_in_parts) = results
    assert len(a) == 91 and a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], abs=1e-9) for k in a)
    assert a["a", 500] == (1.0, 2.0, 3.0) and placed == placed_in_parts and len(placed) == 136
    assert valid == valid_in_parts and not {900, 901} & set(valid)


def test_smoothing_shuffles_each_mesh_once(spark):
    """The steps of a mesh that is one part run together, so no positions are written between them."""
    v, t = grid("a", 5, 3)
    smoothed = ops.smooth_taubin(spark.createDataFrame(v, VERTICES), spark.createDataFrame(t, FACES))
    folder = smoothed.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[0]
    assert sorted(os.listdir(folder)) == ["divided", "smoothed"]


def test_repair_measures_only_faces_around_crowded_edges(spark, monkeypatch):
    vertices, faces = grid("a", 5, 4)
    faces.append(("a", 99, 0, 1, 24))
    measured, cross = [], ops._cross
    monkeypatch.setattr(ops, "_cross", lambda df: (measured.append(df.select("triangle_id").distinct().count()), cross(df))[1])
    v, t = spark.createDataFrame(vertices, VERTICES), spark.createDataFrame(faces + [("a", 100, 1, 0, 12)], FACES)
    assert ops.drop_non_manifold_edges(v, t).count() == len(faces)
    assert measured == [3]


def test_trimming_and_cropping_leave_vertices_in_place(spark, monkeypatch):
    """Thresholds and boxes are one row per model, so the vertices are not shuffled to meet them."""
    vertices, faces = tangle("a", 7)
    v, t = spark.createDataFrame(vertices, VERTICES), spark.createDataFrame(faces, FACES)
    plans_of, keep = {}, ops.materialize
    monkeypatch.setattr(ops, "materialize", lambda df, path: (plans_of.update({path.rsplit("/", 1)[1]: df}), keep(df, path))[1])
    ops.trim_by_quantile(v, t, q=0.3)
    for df in (plans_of["vertices"], ops.crop_to_box(v, t).vertices):
        assert "Exchange hashpartitioning" not in df._jdf.queryExecution().executedPlan().toString()


def test_cleanup_stores_positions_only(spark, data_dir):
    stages = plans.cleanup_stages(spark, f"{data_dir}/sf0.001")
    assert all(mesh.vertices.columns == ["model_id", "vertex_id", "x", "y", "z"] for _, mesh in stages[1:])
