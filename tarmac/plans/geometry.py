"""Geometry jobs over the stored vertices and triangles tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import clouds
from tarmac.operators import geometry as ops
from tarmac.session import materialize, new_work_dir
from tarmac.sources.tables import Tables

# Neighbour radius for normal estimation on the stored models, whose points lie
# units apart; a radius of 0.1 would suit only much denser clouds.
NORMAL_RADIUS = 2.5
# Box scale used when cropping stored models; 1.05 keeps every vertex of a model.
CROP_SCALE = 0.9
CLEANUP_CROP_SCALE = 1.05
SAMPLES_PER_MESH = 10_000


def _mesh(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, folder)
    return t.vertices, t.triangles


def geometry_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.geometry_summary(*_mesh(spark, folder))


def bounding_box(spark: SparkSession, folder: str) -> DataFrame:
    return ops.bounding_box(Tables(spark, folder).vertices)


def vertex_normals(spark: SparkSession, folder: str) -> DataFrame:
    return ops.vertex_normals(*_mesh(spark, folder))


def sample_surface(spark: SparkSession, folder: str) -> DataFrame:
    """Evenly spaced points over every mesh, the same number on each."""
    return clouds.even_sample(*_mesh(spark, folder), n=SAMPLES_PER_MESH)


def mesh_to_point_cloud(spark: SparkSession, folder: str) -> DataFrame:
    """Every mesh as an even point cloud with normals and colours, stored in the scratch folder."""
    cloud = clouds.point_cloud(*_mesh(spark, folder), n=SAMPLES_PER_MESH).withColumnRenamed("vertex_id", "point_id")
    return materialize(cloud, new_work_dir(spark, "point-clouds") + "/points")


def estimate_normals(spark: SparkSession, folder: str) -> DataFrame:
    """A normal for every vertex from its nearest neighbours within a radius."""
    return clouds.estimate_normals(Tables(spark, folder).vertices, radius=NORMAL_RADIUS, max_nn=30)


def voxelize(spark: SparkSession, folder: str) -> DataFrame:
    return ops.voxelize(Tables(spark, folder).vertices, size=0.99)


def trim_by_quantile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.elements(ops.trim_by_quantile(*_mesh(spark, folder), score="score", q=0.05))


def crop_to_box(spark: SparkSession, folder: str) -> DataFrame:
    return ops.elements(ops.crop_to_box(*_mesh(spark, folder), scale=CROP_SCALE))


def stored_mesh(spark: SparkSession, mesh: ops.Mesh, purpose: str) -> ops.Mesh:
    """The mesh written as two tables, ``vertices`` and ``triangles``, in a folder of its own, and read back."""
    work = new_work_dir(spark, purpose)
    return ops.Mesh(materialize(mesh.vertices, f"{work}/vertices"), materialize(mesh.triangles, f"{work}/triangles"))


def drop_unreferenced_vertices(spark: SparkSession, folder: str) -> DataFrame:
    mesh = ops.drop_unreferenced_vertices(*_mesh(spark, folder))
    return stored_mesh(spark, mesh, "referenced-mesh").vertices.select(
        "model_id", "vertex_id", "old_vertex_id", "x", "y", "z")


def drop_degenerate_triangles(spark: SparkSession, folder: str) -> DataFrame:
    return ops.drop_degenerate_triangles(Tables(spark, folder).triangles)


def drop_duplicate_triangles(spark: SparkSession, folder: str) -> DataFrame:
    return ops.drop_duplicate_triangles(Tables(spark, folder).triangles)


def merge_duplicate_vertices(spark: SparkSession, folder: str) -> DataFrame:
    mapping, mesh = ops.merge_duplicate_vertices(*_mesh(spark, folder))
    stored_mesh(spark, mesh, "merged-mesh")
    return mapping


def drop_non_manifold_edges(spark: SparkSession, folder: str) -> DataFrame:
    return ops.drop_non_manifold_edges(*_mesh(spark, folder))


def smooth_taubin(spark: SparkSession, folder: str) -> DataFrame:
    return ops.smooth_taubin(*_mesh(spark, folder), iterations=5)


def clip_points(spark: SparkSession, folder: str) -> DataFrame:
    return ops.clip_points(Tables(spark, folder).vertices)


def clip_mesh(spark: SparkSession, folder: str) -> DataFrame:
    m = stored_mesh(spark, ops.clip_mesh(*_mesh(spark, folder)), "clipped-mesh")
    v = m.vertices.select("model_id", F.lit("vertex").alias("element"), F.col("vertex_id").alias("id"),
                          F.col("old_vertex_id").alias("old_id"))
    t = m.triangles.select("model_id", F.lit("triangle").alias("element"), F.col("triangle_id").alias("id"),
                           F.col("triangle_id").alias("old_id"))
    return v.unionByName(t)


def plane_intersects(spark: SparkSession, folder: str) -> DataFrame:
    return ops.plane_intersects(Tables(spark, folder).vertices)


def axis_gradient(spark: SparkSession, folder: str) -> DataFrame:
    return ops.axis_gradient(Tables(spark, folder).vertices, axis="x", green=0.2, eps=1e-9)


def axis_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.axis_extremes(Tables(spark, folder).vertices, axis="z")


def cleanup_stages(spark: SparkSession, folder: str) -> list[tuple[str, ops.Mesh]]:
    """The cleanup before smoothing, as (stage, mesh) pairs; every stage is a written table.

    Stages: input; trimmed (scores at or below the 5 % quantile removed); unreferenced
    vertices removed and renumbered; cropped to the box scaled 1.05 about the vertex mean;
    degenerate and repeated faces removed and repeated vertices merged; non-manifold
    edges repaired.
    """
    v, t = _mesh(spark, folder)
    work = new_work_dir(spark, "mesh-cleanup")
    stages = [("input", ops.Mesh(v, t))]
    v = v.select("model_id", "vertex_id", *ops.AXES, "score")  # old normals and colours don't fit the cleaned mesh
    m = ops.trim_by_quantile(v, t, score="score", q=0.05)
    m = ops.Mesh(m.vertices.drop("score"), materialize(m.triangles, f"{work}/trimmed"))
    stages.append(("trimmed", m))
    m = ops.drop_unreferenced_vertices(m.vertices, m.triangles)
    m = ops.Mesh(m.vertices.drop("old_vertex_id"), materialize(m.triangles, f"{work}/referenced"))
    stages.append(("unreferenced_removed", m))
    inside = materialize(ops.crop_to_box(m.vertices, m.triangles, scale=CLEANUP_CROP_SCALE).vertices, f"{work}/inside")
    m = ops.Mesh(inside, materialize(ops.valid_faces(inside, m.triangles), f"{work}/cropped"))
    stages.append(("cropped", m))
    faces = ops.drop_duplicate_triangles(ops.drop_degenerate_triangles(m.triangles))
    _, m = ops.merge_duplicate_vertices(m.vertices, faces)
    m = stored_mesh(spark, m, "merged-mesh")
    stages.append(("merged", m))
    faces = materialize(ops.drop_non_manifold_edges(m.vertices, m.triangles), f"{work}/faces")
    stages.append(("manifold", ops.Mesh(m.vertices, faces)))
    return stages


def mesh_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Trim low-score vertices, drop unreferenced vertices, crop, drop degenerate and
    repeated faces, merge repeated vertices, fix non-manifold edges, smooth, and
    recompute normals.

    The finished mesh, vertices and faces, is stored in the scratch folder; returns its vertices
    with their new normals.
    """
    m = cleanup_stages(spark, folder)[-1][1]
    smoothed = ops.smooth_taubin(m.vertices, m.triangles, iterations=5)
    normals = ops.vertex_normals(smoothed, m.triangles)
    finished = ops.Mesh(smoothed.join(normals, ["model_id", "vertex_id"]), m.triangles)
    return stored_mesh(spark, finished, "clean-mesh").vertices


def clean_rebuilt_mesh(spark: SparkSession, rebuilt: ops.Mesh, original: DataFrame) -> DataFrame:
    """Clean a rebuilt mesh against the vertices of its original and keep all ids.

    Trims low scores, crops to the original's box, drops degenerate and repeated faces, merges equal
    positions, repairs crowded edges, smooths, and recomputes normals.  The finished mesh is stored as
    two tables; the result has both, ``element`` telling faces (corners) from vertices (position, normal).
    """
    work = new_work_dir(spark, "rebuilt-mesh")
    placed = rebuilt.vertices.select("model_id", "vertex_id", *ops.AXES, "score")  # all that the cleanup needs
    trimmed = ops.trim_by_quantile(placed, rebuilt.triangles, score="score", q=0.05).vertices
    inside = materialize(ops.crop_to_box(trimmed, rebuilt.triangles, scale=CLEANUP_CROP_SCALE, original=original)
                         .vertices.select("model_id", "vertex_id", *ops.AXES), f"{work}/inside")
    single = lambda faces: ops.drop_duplicate_triangles(ops.drop_degenerate_triangles(faces))
    merged = ops.merge_at_positions(inside, materialize(single(ops.valid_faces(inside, rebuilt.triangles)), f"{work}/faces"))
    faces = materialize(single(merged.triangles), f"{work}/merged")  # merging may make new ones of both kinds
    faces = materialize(ops.drop_non_manifold_edges(merged.vertices, faces), f"{work}/triangles")
    used = faces.select("model_id", F.explode(F.array(*ops.CORNERS)).alias("vertex_id")).distinct()
    smoothed = ops.smooth_taubin(merged.vertices.join(used, ["model_id", "vertex_id"], "left_semi"), faces, iterations=5)
    vertices = materialize(smoothed.join(ops.vertex_normals(smoothed, faces), ["model_id", "vertex_id"]), f"{work}/vertices")
    return (vertices.withColumnRenamed("vertex_id", "id").withColumn("element", F.lit("vertex"))
            .unionByName(faces.withColumnRenamed("triangle_id", "id").withColumn("element", F.lit("triangle")), allowMissingColumns=True)
            .select("model_id", "element", "id", *ops.AXES, "nx", "ny", "nz", *ops.CORNERS))


def mesh_cleanup_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Vertex and face counts per model after each cleanup stage (smoothing keeps both)."""
    stages = cleanup_stages(spark, folder)
    counts = None
    for order, (stage, mesh) in enumerate(stages):
        nv = mesh.vertices.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_vertices"))
        nt = mesh.triangles.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_triangles"))
        c = nv.join(nt, "model_id", "full").select("model_id", F.lit(stage).alias("stage"),
                                                   "n_vertices", "n_triangles")
        counts = c if counts is None else counts.unionByName(c)
    v, t = stages[0][1].vertices, stages[0][1].triangles
    models = v.select("model_id").unionByName(t.select("model_id")).distinct()
    grid = models.select("model_id", F.posexplode(F.array(*[F.lit(s) for s, _ in stages])).alias("step", "stage"))
    return (grid.join(counts, ["model_id", "stage"], "left")
            .select("model_id", "step", "stage", F.coalesce("n_vertices", F.lit(0)).cast("long").alias("n_vertices"),
                    F.coalesce("n_triangles", F.lit(0)).cast("long").alias("n_triangles")))


def point_cloud_clip(spark: SparkSession, folder: str) -> DataFrame:
    """Clip each cloud at its box centre in x, colour the rest by height, mark the extremes."""
    points = Tables(spark, folder).vertices
    kept = ops.clip_points(points).select("model_id", "vertex_id", "x", "y", "z")
    coloured = ops.axis_gradient(kept, axis="z", green=0.3, eps=None, flat_half=True)
    ext = ops.axis_extremes(kept, axis="z")
    marks = (ext.groupBy("model_id", "vertex_id")
             .agg(F.min(F.when(F.col("which") == "lowest", 0).otherwise(1)).alias("__w"))
             .select("model_id", "vertex_id",
                     F.when(F.col("__w") == 0, "lowest").otherwise("highest").alias("extreme")))
    return (kept.join(coloured, ["model_id", "vertex_id"]).join(marks, ["model_id", "vertex_id"], "left")
            .select("model_id", "vertex_id", "x", "y", "z", "r", "g", "b", "extreme"))


def point_cloud_clip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Kept and removed point counts per model for the clip at the box centre."""
    points = Tables(spark, folder).vertices
    return ops.clip_counts(points, ops.clip_points(points))
