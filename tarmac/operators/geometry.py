"""Triangle meshes and point clouds as tables, many models at once.

A mesh is the pair (vertices, triangles) keyed by ``model_id``; a point cloud
is a vertices table.  Every per-model statistic is a grouped aggregate.  Corner
lookups and smoothing work on parts of a model, ranges of its vertex ids, so a
very large model does not have to fit in one task.  Renumbering uses chunked ordinals (see
:mod:`tarmac.functions.ordinals`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.functions.ordinals import exact_quantile, ordinal_within, running_values
from tarmac.session import materialize, new_work_dir

AXES = ("x", "y", "z")
CORNERS = ("v0", "v1", "v2")
# Vertex ids per chunk when renumbering or numbering samples.
ID_CHUNK = 1 << 16
# A part of a model holds 2 ** PART_BITS consecutive vertex ids.
PART_BITS = 16


@dataclass
class Mesh:
    vertices: DataFrame
    triangles: DataFrame


# Faces ----------------------------------------------------------------------

def _part(vertex_id: str) -> Column:
    return F.shiftright(vertex_id, PART_BITS)


def _corner_join(faces: DataFrame, table: DataFrame, how: str = "inner",
                 values: tuple[str, ...] = (), suffix=lambda name, i: f"{name}{i}") -> DataFrame:
    """Join each corner v0, v1, v2 of the faces to ``table`` on (model_id, vertex_id).

    A face whose corners lie in one part of its model meets that part's vertices once, and all three
    are looked up there.  Faces between parts take three joins, each spread by vertex.
    """
    sides = [table.select("model_id", F.col("vertex_id").alias(corner), *[F.col(v).alias(suffix(v, i)) for v in values])
             for i, corner in enumerate(CORNERS)]
    added = [side.schema[suffix(v, i)] for i, side in enumerate(sides) for v in values]
    names = [{v: suffix(v, i) for v in values} for i in range(len(CORNERS))]
    kind = "left semi" if how == "left_semi" else how

    def look_up(some: pa.Table, part: pa.Table) -> pa.Table:
        found = some.select(CORNERS).append_column("__row", pa.array(np.arange(len(some))))
        for corner, new in zip(CORNERS, names):
            side = part.select(["vertex_id", *new]).rename_columns([corner, *new.values()])
            found = found.join(side, corner, join_type=kind, use_threads=False)
        some = some.take(found["__row"])
        for field in added:
            some = some.append_column(field.name, found[field.name])
        return some

    within = (_part("v0") == _part("v1")) & (_part("v1") == _part("v2"))
    near = (faces.where(within & F.col("model_id").isNotNull()).groupBy("model_id", _part("v0"))
            .cogroup(table.select("model_id", "vertex_id", *values).groupBy("model_id", _part("vertex_id")))
            .applyInArrow(look_up, StructType([*faces.schema, *added])))
    far = faces.where(~within)
    models = F.broadcast(far.select("model_id").distinct())
    for corner, side in zip(CORNERS, sides):
        far = far.join(side.join(models, "model_id", "left_semi"), ["model_id", corner], how)
    return near.unionByName(far)


def valid_faces(vertices: DataFrame, triangles: DataFrame) -> DataFrame:
    """Faces whose three corners all exist among their model's vertices."""
    return _corner_join(triangles, vertices, "left_semi")


def face_positions(vertices: DataFrame, faces: DataFrame) -> DataFrame:
    """Faces with their corner coordinates x0..z2; those that name an absent vertex drop out."""
    return _corner_join(faces, vertices, values=AXES)


def _cross(df: DataFrame) -> DataFrame:
    """Add the face's (p1 - p0) x (p2 - p0) as cx, cy, cz and its area."""
    ux, uy, uz = (F.col(f"{a}1") - F.col(f"{a}0") for a in AXES)
    vx, vy, vz = (F.col(f"{a}2") - F.col(f"{a}0") for a in AXES)
    df = df.select("*", (uy * vz - uz * vy).alias("cx"), (uz * vx - ux * vz).alias("cy"),
                   (ux * vy - uy * vx).alias("cz"))
    return df.withColumn("area", 0.5 * F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2 + F.col("cz") ** 2))


def _kept_faces(faces: DataFrame, kept_vertices: DataFrame) -> DataFrame:
    """Faces all three of whose corners are among ``kept_vertices`` (model_id, vertex_id)."""
    return valid_faces(kept_vertices, faces)


def _elements(vertices: DataFrame, faces: DataFrame) -> DataFrame:
    return (vertices.select("model_id", F.lit("vertex").alias("element"), F.col("vertex_id").alias("id"))
            .unionByName(faces.select("model_id", F.lit("triangle").alias("element"),
                                      F.col("triangle_id").alias("id"))))


# Summaries -------------------------------------------------------------------

def geometry_summary(vertices: DataFrame, triangles: DataFrame) -> DataFrame:
    """Per model: vertex and triangle counts, and whether every vertex has normals / colours."""
    def all_set(cols):
        return F.coalesce(F.min(F.when(F.greatest(*[F.col(c).isNull() for c in cols]), 0).otherwise(1)), F.lit(0)) == 1
    v = vertices.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_vertices"),
                                         all_set(["nx", "ny", "nz"]).alias("has_normals"),
                                         all_set(["r", "g", "b"]).alias("has_colors"))
    t = triangles.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_triangles"))
    return (v.join(t, "model_id", "full")
            .select("model_id", F.coalesce("n_vertices", F.lit(0)).cast("long").alias("n_vertices"),
                    F.coalesce("n_triangles", F.lit(0)).cast("long").alias("n_triangles"),
                    F.coalesce("has_normals", F.lit(False)).alias("has_normals"),
                    F.coalesce("has_colors", F.lit(False)).alias("has_colors")))


def bounding_box(points: DataFrame) -> DataFrame:
    """Axis-aligned box per model: corners, centre, extents, largest extent, diagonal, vertex mean."""
    aggs = []
    for a in AXES:
        aggs += [F.min(a).alias(f"min_{a}"), F.max(a).alias(f"max_{a}"), F.avg(a).alias(f"mean_{a}")]
    b = points.groupBy("model_id").agg(*aggs)
    cols = ["model_id"] + [f"min_{a}" for a in AXES] + [f"max_{a}" for a in AXES]
    cols += [((F.col(f"min_{a}") + F.col(f"max_{a}")) / 2).alias(f"center_{a}") for a in AXES]
    cols += [(F.col(f"max_{a}") - F.col(f"min_{a}")).alias(f"extent_{a}") for a in AXES]
    b = b.select(*cols, *[f"mean_{a}" for a in AXES])
    b = b.withColumn("max_extent", F.greatest(*[F.col(f"extent_{a}") for a in AXES]))
    b = b.withColumn("diagonal", F.sqrt(sum(F.col(f"extent_{a}") ** 2 for a in AXES)))
    order = (["model_id"] + [f"min_{a}" for a in AXES] + [f"max_{a}" for a in AXES]
             + [f"center_{a}" for a in AXES] + [f"extent_{a}" for a in AXES]
             + ["max_extent", "diagonal"] + [f"mean_{a}" for a in AXES])
    return b.select(*order)


# Normals ---------------------------------------------------------------------

def _unit(x: Column, y: Column, z: Column) -> list[Column]:
    norm = F.sqrt(x * x + y * y + z * z)
    return [F.when(norm > 0, c / norm).otherwise(F.lit(0.0)) for c in (x, y, z)]


def vertex_normals(vertices: DataFrame, triangles: DataFrame) -> DataFrame:
    """Area-weighted vertex normals: the normalised sum of adjacent faces' cross products."""
    faces = _cross(face_positions(vertices, triangles))
    per_corner = faces.select("model_id", F.explode(F.array(*CORNERS)).alias("vertex_id"), "cx", "cy", "cz")
    sums = per_corner.groupBy("model_id", "vertex_id").agg(
        F.sum("cx").alias("sx"), F.sum("cy").alias("sy"), F.sum("cz").alias("sz"))
    j = vertices.select("model_id", "vertex_id").join(sums, ["model_id", "vertex_id"], "left")
    sx, sy, sz = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("sx", "sy", "sz"))
    nx, ny, nz = _unit(sx, sy, sz)
    return j.select("model_id", "vertex_id", nx.alias("nx"), ny.alias("ny"), nz.alias("nz"))


# Sampling and voxels -----------------------------------------------------------

def _unit_hash(*cols: Column) -> Column:
    """A deterministic value in [0, 1) from the given columns."""
    return (F.pmod(F.xxhash64(*cols), F.lit(1 << 52)).cast("double") / float(1 << 52))


def surface_area(vertices: DataFrame, triangles: DataFrame) -> DataFrame:
    """The area of every model that has a surface."""
    faces = _cross(face_positions(vertices, triangles))
    return faces.groupBy("model_id").agg(F.sum("area").alias("area")).where(F.col("area") > 0)


def scattered_points(vertices: DataFrame, triangles: DataFrame, n: int) -> DataFrame:
    """``n`` points per mesh scattered over its surface in proportion to the area.

    Stratified area sampling: the surface is laid out face by face along
    [0, total area) and point k sits at (k + 0.5)/n of it, so each face gets
    points in proportion to its area; the position inside the face comes from
    a hash of (model, face, k), so reruns give the same cloud.
    """
    faces = _cross(face_positions(vertices, triangles))
    faces = faces.where(F.col("area") > 0)
    cum = running_values(faces, ["model_id"], ["triangle_id"], F.floor(F.col("triangle_id") / ID_CHUNK),
                         sums={"cum_area": F.col("area")})
    totals = faces.groupBy("model_id").agg(F.sum("area").alias("total"))
    c = cum.join(totals, "model_id")
    lo_k = F.ceil((F.col("cum_area") - F.col("area")) * n / F.col("total") - 0.5)
    hi_k = F.least(F.ceil(F.col("cum_area") * n / F.col("total") - 0.5), F.lit(n)) - 1
    c = c.withColumn("k_lo", F.greatest(lo_k, F.lit(0)).cast("long")).withColumn("k_hi", hi_k.cast("long"))
    pts = c.where(F.col("k_lo") <= F.col("k_hi")).withColumn("k", F.explode(F.sequence("k_lo", "k_hi")))
    r1 = F.sqrt(_unit_hash(F.col("model_id"), F.col("triangle_id"), F.col("k"), F.lit(1)))
    r2 = _unit_hash(F.col("model_id"), F.col("triangle_id"), F.col("k"), F.lit(2))
    coords = [((1 - r1) * F.col(f"{a}0") + r1 * (1 - r2) * F.col(f"{a}1") + r1 * r2 * F.col(f"{a}2")).alias(a)
              for a in AXES]
    nx, ny, nz = _unit(F.col("cx"), F.col("cy"), F.col("cz"))
    return pts.select("model_id", F.col("k").alias("vertex_id"), *coords,
                      nx.alias("nx"), ny.alias("ny"), nz.alias("nz"))


def voxelize(points: DataFrame, size: float = 0.99) -> DataFrame:
    """Occupied cells per model with point counts and mean colour."""
    mins = points.groupBy("model_id").agg(*[F.min(a).alias(f"min_{a}") for a in AXES])
    p = points.join(mins, "model_id")
    idx = [F.floor((F.col(a) - (F.col(f"min_{a}") - size / 2)) / size).cast("int").alias(ch)
           for a, ch in zip(AXES, ("i", "j", "k"))]
    return (p.select("model_id", *idx, "r", "g", "b")
            .groupBy("model_id", "i", "j", "k")
            .agg(F.count(F.lit(1)).alias("n_points"), F.avg("r").alias("r"), F.avg("g").alias("g"),
                 F.avg("b").alias("b")))


# Selection ---------------------------------------------------------------------

def trim_by_quantile(vertices: DataFrame, triangles: DataFrame, score: str = "score",
                     q: float = 0.05) -> Mesh:
    """Drop vertices scoring at or below their model's q-quantile, and faces using them.

    Models with no score keep everything.  Quantiles interpolate linearly at
    position q*(n-1) and are exact, computed without gathering a model's scores.
    """
    work = new_work_dir(vertices.sparkSession, "trimmed")
    # Once stored, a small table is known to be small, and joining it doesn't shuffle the vertices.
    thresholds = materialize(exact_quantile(vertices, ["model_id"], score, q, "__q"), f"{work}/thresholds")
    v = vertices.join(thresholds, "model_id", "left")
    kept = v.where(F.col("__q").isNull() | (F.col(score) > F.col("__q"))).drop("__q")
    kept = materialize(kept, f"{work}/vertices")
    return Mesh(kept, _kept_faces(triangles, kept))


def crop_to_box(vertices: DataFrame, triangles: DataFrame, scale: float = 1.05,
                original: DataFrame | None = None) -> Mesh:
    """Keep vertices inside a bounding box scaled by ``scale`` about its vertices' mean.

    The box is that of the same model in ``original``, by default of the mesh itself.  An axis on
    which the box is flat removes nothing, and a model that ``original`` lacks stays whole.
    """
    box = materialize(bounding_box(vertices if original is None else original),
                      new_work_dir(vertices.sparkSession, "cropped") + "/boxes")
    v = vertices.join(box.select("model_id", *[F.col(f"{s}_{a}").alias(f"__{s}_{a}")
                                               for s in ("min", "max", "mean") for a in AXES]), "model_id", "left")
    inside = F.lit(True)
    for a in AXES:
        low, high, mean = (F.col(f"__{s}_{a}") for s in ("min", "max", "mean"))
        inside = inside & ((low == high) | F.col(a).between(mean + F.lit(scale) * (low - mean),
                                                            mean + F.lit(scale) * (high - mean)))
    kept = v.where(F.col("__min_x").isNull() | inside).select(*vertices.columns)
    return Mesh(kept, _kept_faces(triangles, kept))


def _renumber(vertices: DataFrame, out: str = "new_id") -> DataFrame:
    return ordinal_within(vertices, ["model_id"], ["vertex_id"],
                          F.floor(F.col("vertex_id") / ID_CHUNK), out)


def _remap_faces(faces: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rewrite face corners through mapping (model_id, vertex_id -> new_id)."""
    joined = _corner_join(faces.select("model_id", "triangle_id", *CORNERS), mapping,
                          values=("new_id",), suffix=lambda name, i: f"__n{i}")
    return joined.select("model_id", "triangle_id", *[F.col(f"__n{i}").alias(c) for i, c in enumerate(CORNERS)])


def drop_unreferenced_vertices(vertices: DataFrame, triangles: DataFrame) -> Mesh:
    """Keep vertices some valid face uses, renumbered 0.. per model; faces rewritten.

    The returned vertices carry ``vertex_id`` (new) and ``old_vertex_id``.
    """
    faces = valid_faces(vertices, triangles)
    used = faces.select("model_id", F.explode(F.array(*CORNERS)).alias("vertex_id")).distinct()
    kept = materialize(_renumber(vertices.join(used, ["model_id", "vertex_id"], "left_semi")),
                       new_work_dir(vertices.sparkSession, "referenced") + "/vertices")
    new_faces = _remap_faces(triangles, kept)  # the corners of other faces have no new id
    out = kept.select("model_id", F.col("new_id").alias("vertex_id"), F.col("vertex_id").alias("old_vertex_id"),
                      *[c for c in vertices.columns if c not in ("model_id", "vertex_id")])
    return Mesh(out, new_faces)


def drop_degenerate_triangles(triangles: DataFrame) -> DataFrame:
    """Faces whose three corner indices are pairwise different."""
    return triangles.where((F.col("v0") != F.col("v1")) & (F.col("v1") != F.col("v2"))
                           & (F.col("v0") != F.col("v2")))


def drop_duplicate_triangles(triangles: DataFrame) -> DataFrame:
    """One face per rotation class (smallest triangle_id); reversed winding stays distinct."""
    rot = F.least(F.array("v0", "v1", "v2"), F.array("v1", "v2", "v0"), F.array("v2", "v0", "v1"))
    keep = (triangles.groupBy("model_id", rot.alias("__canon"))
            .agg(F.min_by(F.struct("triangle_id", "v0", "v1", "v2"), F.col("triangle_id")).alias("f")))
    return keep.select("model_id", "f.triangle_id", "f.v0", "f.v1", "f.v2")


def merge_duplicate_vertices(vertices: DataFrame, triangles: DataFrame) -> tuple[DataFrame, Mesh]:
    """Merge vertices with equal coordinates into the one with the smallest id.

    Returns the mapping (model_id, vertex_id, new_vertex_id) for every vertex,
    and the merged mesh: survivors renumbered 0.. by id, faces rewritten.
    """
    coords = [F.col(a) + F.lit(0.0) for a in AXES]   # +0.0 turns -0.0 into 0.0
    survivor = (vertices.groupBy("model_id", *[c.alias(a) for c, a in zip(coords, AXES)])
                .agg(F.min("vertex_id").alias("survivor")))
    survivors = _renumber(survivor.select("model_id", F.col("survivor").alias("vertex_id")))
    per_vertex = (vertices.select("model_id", "vertex_id", *[c.alias(a) for c, a in zip(coords, AXES)])
                  .join(survivor, ["model_id", *AXES])
                  .join(survivors.select("model_id", F.col("vertex_id").alias("survivor"), "new_id"),
                        ["model_id", "survivor"]))
    mapping = materialize(per_vertex.select("model_id", "vertex_id", F.col("new_id").alias("new_vertex_id"), "survivor"),
                          new_work_dir(vertices.sparkSession, "merged") + "/mapping")
    survivors = mapping.where("vertex_id = survivor").select("model_id", "vertex_id", F.col("new_vertex_id").alias("new_id"))
    mapping = mapping.drop("survivor")
    merged_v = (vertices.join(survivors, ["model_id", "vertex_id"])
                .select("model_id", F.col("new_id").alias("vertex_id"),
                        *[c for c in vertices.columns if c not in ("model_id", "vertex_id")]))
    faces = _remap_faces(triangles, mapping.select("model_id", "vertex_id", F.col("new_vertex_id").alias("new_id")))
    return mapping, Mesh(merged_v, faces)


def merge_at_positions(vertices: DataFrame, faces: DataFrame) -> Mesh:
    """Merge used vertices with equal coordinates into the one of the smallest id; all ids stay as they were."""
    work = new_work_dir(vertices.sparkSession, "merged-positions")
    used = faces.select("model_id", F.explode(F.array(*CORNERS)).alias("vertex_id")).distinct()
    at = vertices.join(used, ["model_id", "vertex_id"], "left_semi").withColumns({a: F.col(a) + F.lit(0.0) for a in AXES})
    survivors = at.groupBy("model_id", *AXES).agg(F.min("vertex_id").alias("new_id"))
    mapping = materialize(at.join(survivors, ["model_id", *AXES]).select("model_id", "vertex_id", "new_id"), f"{work}/mapping")
    kept = at.join(mapping.where("vertex_id = new_id").select("model_id", "vertex_id"), ["model_id", "vertex_id"], "left_semi")
    return Mesh(kept.select(*vertices.columns), _remap_faces(faces, mapping))


def drop_non_manifold_edges(vertices: DataFrame, triangles: DataFrame) -> DataFrame:
    """Drop faces until no edge has more than two, the smallest first and none needlessly.

    The result is that of going through all faces from the largest and keeping each one that still has
    room on its edges.  Only faces with a crowded edge matter.  In every round those stay that are among
    the two largest left on all their crowded edges, and those go that find two larger ones settled.
    """
    work = new_work_dir(vertices.sparkSession, "manifold")
    sides = F.array(*[F.array(F.least(a, b), F.greatest(a, b)) for a, b in (("v0", "v1"), ("v1", "v2"), ("v2", "v0"))])
    edge = F.explode(F.filter(F.array_distinct(sides), lambda e: e[0] != e[1])).alias("edge")
    faces = valid_faces(vertices, triangles)
    crowded = materialize(faces.select("model_id", edge).groupBy("model_id", "edge").count().where("count > 2")
                          .select("model_id", "edge"), f"{work}/crowded")
    around = materialize(triangles.select("model_id", "triangle_id", *CORNERS, edge).join(crowded, ["model_id", "edge"]),
                         f"{work}/around")
    left = start = materialize(_cross(face_positions(vertices, around)).select("model_id", "triangle_id", "area", "edge").distinct()
                               .withColumn("settled", F.lit(False)), f"{work}/0")
    by_size = Window.partitionBy("model_id", "edge").orderBy(F.desc("area"), "triangle_id")
    larger = by_size.rowsBetween(Window.unboundedPreceding, -1)
    turn = 0
    while not left.where("NOT settled").isEmpty():
        turn += 1
        seen = left.select("*", F.row_number().over(by_size).alias("rank"), F.count_if("settled").over(larger).alias("above"))
        verdict = seen.groupBy("model_id", "triangle_id").agg((F.max("rank") <= 2).alias("stays"), (F.max("above") >= 2).alias("goes"))
        left = materialize(left.join(verdict, ["model_id", "triangle_id"]).where("NOT goes")
                           .withColumn("settled", F.col("settled") | F.col("stays")).drop("stays", "goes"), f"{work}/{turn}")
    gone = (start.select("model_id", "triangle_id").distinct()
            .join(left.select("model_id", "triangle_id").distinct(), ["model_id", "triangle_id"], "left_anti"))
    return faces.join(gone, ["model_id", "triangle_id"], "left_anti")


def _smoother(factors: Sequence[float]):
    """Moves the points of one part by each factor in turn, given all faces around them.

    Points of other parts only serve as neighbours and are left out of the result.
    """
    def run(points: pa.Table, faces: pa.Table) -> pa.Table:
        own = pc.fill_null(pc.equal(pc.shift_right(points["vertex_id"], PART_BITS), points["part"]), True)
        if not len(points) or not len(faces):
            return points.filter(own).select(["model_id", "vertex_id", *AXES])
        ids = pc.fill_null(points["vertex_id"], int(np.iinfo(np.int64).min)).to_numpy()
        ids, first, row = np.unique(ids, return_index=True, return_inverse=True)
        at = np.stack([points[a].to_numpy() for a in AXES], 1)[first]
        known = np.all([points[a].is_valid().to_numpy() for a in AXES], 0)[first]
        corners = np.stack([faces[c].to_numpy() for c in CORNERS])
        place = np.minimum(np.searchsorted(ids, corners), len(ids) - 1)
        place = place[:, (ids[place] == corners).all(0)]
        one, other = place.ravel(), np.roll(place, 1, 0).ravel()
        one, other = np.concatenate([one, other]), np.concatenate([other, one])
        one, other = np.divmod(np.unique((one * len(ids) + other)[one != other]), len(ids))
        linked = np.zeros(len(ids), bool)
        linked[one] = True
        for factor in factors:
            if not known.all():  # a neighbour without a position has no weight
                both = known[one] & known[other]
                one, other = one[both], other[both]
            weight = 1.0 / (np.sqrt(((at[other] - at[one]) ** 2).sum(1)) + 1e-12)
            total = np.bincount(one, weight, len(ids))
            known = known & (~linked | (total != 0))
            moves = linked & known
            mean = np.stack([np.bincount(one, weight * at[other, k], len(ids))[moves] for k in range(3)], 1) / total[moves, None]
            at[moves] += factor * (mean - at[moves])
        out = points.select(["model_id", "vertex_id"])
        lost = (linked & ~known)[row]
        for k, a in enumerate(AXES):
            out = out.append_column(a, pa.array(at[row, k], mask=lost | ~points[a].is_valid().to_numpy()))
        return out.filter(own)
    return run


def smooth_taubin(vertices: DataFrame, triangles: DataFrame, iterations: int = 5,
                  lam: float = 0.5, mu: float = -0.53, checkpoint_every: int = 2) -> DataFrame:
    """Taubin smoothing: alternate shrink (lam) and inflate (mu) neighbour-average steps.

    Weights are inverse distances (+1e-12).  Vertices without neighbours never move.  A model whose
    faces each lie within one part takes all steps at once, part by part.  In the others each part also
    gets the outside corners of its faces, whose new positions it needs in every step.  Every
    ``checkpoint_every`` steps, and at the end, these models' positions are written to the session's
    shared scratch folder and read back, so the plan does not grow with the number of steps.
    """
    work = new_work_dir(vertices.sparkSession, "taubin")
    factors = [f for _ in range(iterations) for f in (lam, mu)]
    start = vertices.select("model_id", "vertex_id", *AXES)
    faces = triangles.select("model_id", *CORNERS).dropna()
    parts = F.array_distinct(F.array(*map(_part, CORNERS)))
    divided = materialize(faces.where(F.size(parts) > 1).select("model_id").distinct(), f"{work}/divided")

    def moved(points: DataFrame, faces: DataFrame, factors: Sequence[float]) -> DataFrame:
        return (points.groupBy("model_id", "part").cogroup(faces.groupBy("model_id", "part"))
                .applyInArrow(_smoother(factors), start.schema))

    own = start.withColumn("part", _part("vertex_id"))
    whole = moved(own.join(F.broadcast(divided), "model_id", "left_anti"),
                  faces.join(F.broadcast(divided), "model_id", "left_anti").withColumn("part", _part("v0")), factors)
    if divided.isEmpty():
        return materialize(whole, f"{work}/smoothed")

    at = start.join(F.broadcast(divided), "model_id", "left_semi")
    faces = materialize(valid_faces(at, faces.join(F.broadcast(divided), "model_id", "left_semi"))
                        .withColumn("part", F.explode(parts)), f"{work}/faces")
    outside = materialize(faces.select("model_id", "part", F.explode(F.array(*CORNERS)).alias("vertex_id"))
                          .where(_part("vertex_id") != F.col("part")).distinct(), f"{work}/outside")
    for step, f in enumerate(factors, start=1):
        around = at.join(outside, ["model_id", "vertex_id"])
        at = moved(at.withColumn("part", _part("vertex_id")).unionByName(around), faces, [f])
        if checkpoint_every and step % checkpoint_every == 0 and step < len(factors):
            at = materialize(at, f"{work}/p{step}")
    return materialize(at.unionByName(whole), f"{work}/smoothed")


# Clipping and colouring -----------------------------------------------------------

def _centre_x(points: DataFrame) -> DataFrame:
    return points.groupBy("model_id").agg(((F.min("x") + F.max("x")) / 2).alias("__cut"))


def clip_points(points: DataFrame, threshold: float | None = None) -> DataFrame:
    """Points with x <= threshold (default: each model's box centre in x), colours kept, normals not."""
    if threshold is None:
        p = points.join(_centre_x(points), "model_id")
    else:
        p = points.withColumn("__cut", F.lit(threshold))
    return p.where(F.col("x") <= F.col("__cut")).select("model_id", "vertex_id", *AXES, "r", "g", "b")


def clip_counts(points: DataFrame, kept: DataFrame) -> DataFrame:
    """Kept and removed point counts per model."""
    total = points.groupBy("model_id").agg(F.count(F.lit(1)).alias("total"))
    k = kept.groupBy("model_id").agg(F.count(F.lit(1)).alias("kept"))
    j = total.join(k, "model_id", "left").withColumn("kept", F.coalesce("kept", F.lit(0)))
    return j.select("model_id", "kept", (F.col("total") - F.col("kept")).alias("removed"))


def _plane_distance(points: DataFrame, point: Sequence[float] | None, normal: Sequence[float]) -> DataFrame:
    if point is None:
        box = bounding_box(points).select("model_id", *[F.col(f"center_{a}").alias(f"__c{a}") for a in AXES])
        p = points.join(box, "model_id")
    else:
        p = points.select("*", *[F.lit(float(c)).alias(f"__c{a}") for a, c in zip(AXES, point)])
    d = sum((F.col(a) - F.col(f"__c{a}")) * F.lit(float(n)) for a, n in zip(AXES, normal))
    return p.withColumn("__d", d)


def clip_mesh(vertices: DataFrame, triangles: DataFrame, point: Sequence[float] | None = None,
              normal: Sequence[float] = (1.0, 0.0, 0.0)) -> Mesh:
    """Keep vertices with (p - point).normal <= 0, renumbered; keep whole faces on that side.

    The returned vertices carry ``vertex_id`` (new) and ``old_vertex_id``; faces
    keep their triangle_id with corners rewritten.
    """
    d = _plane_distance(vertices, point, normal)
    numbered = materialize(_renumber(d.where(F.col("__d") <= 0).select(*vertices.columns)),
                           new_work_dir(vertices.sparkSession, "clipped") + "/vertices")
    new_faces = _remap_faces(triangles, numbered)  # a face with a corner on the other side finds no new id for it
    out = numbered.select("model_id", F.col("new_id").alias("vertex_id"), F.col("vertex_id").alias("old_vertex_id"),
                          *[c for c in vertices.columns if c not in ("model_id", "vertex_id")])
    return Mesh(out, new_faces)


def plane_intersects(points: DataFrame, point: Sequence[float] | None = None,
                     normal: Sequence[float] = (1.0, 0.0, 0.0)) -> DataFrame:
    """True when the plane has vertices strictly on both sides."""
    d = _plane_distance(points, point, normal)
    return d.groupBy("model_id").agg(((F.min("__d") < 0) & (F.max("__d") > 0)).alias("intersects"))


def axis_gradient(points: DataFrame, axis: str = "x", green: float = 0.2, eps: float | None = 1e-9,
                  flat_half: bool = False) -> DataFrame:
    """Colour by position along an axis: t = (a - min) / (max - min + eps); r = t, b = 1 - t.

    With ``flat_half`` and no eps, a model flat on the axis gets t = 0.5.
    """
    rng = points.groupBy("model_id").agg(F.min(axis).alias("__lo"), F.max(axis).alias("__hi"))
    p = points.join(rng, "model_id")
    span = F.col("__hi") - F.col("__lo")
    if eps is not None:
        t = (F.col(axis) - F.col("__lo")) / (span + F.lit(eps))
    else:
        t = (F.col(axis) - F.col("__lo")) / span
    if flat_half:
        t = F.when(span == 0, F.lit(0.5)).otherwise(t)
    return p.select("model_id", "vertex_id", t.alias("r"), F.lit(float(green)).alias("g"), (1 - t).alias("b"))


def axis_extremes(points: DataFrame, axis: str = "z") -> DataFrame:
    """Lowest and highest point per model along an axis; the smallest vertex_id wins ties."""
    row = F.struct("vertex_id", *AXES)
    e = points.groupBy("model_id").agg(
        F.min_by(row, F.struct(F.col(axis), F.col("vertex_id"))).alias("lowest"),
        F.min_by(row, F.struct(-F.col(axis), F.col("vertex_id"))).alias("highest"))
    out = e.select("model_id", F.explode(F.array(
        F.struct(F.lit("lowest").alias("which"), F.col("lowest").alias("p")),
        F.struct(F.lit("highest").alias("which"), F.col("highest").alias("p")))).alias("e"))
    return out.select("model_id", "e.which", "e.p.vertex_id", "e.p.x", "e.p.y", "e.p.z")


def elements(mesh: Mesh) -> DataFrame:
    """(model_id, element, id) rows of a mesh's vertices and faces."""
    return _elements(mesh.vertices, mesh.triangles)


# Per-model summaries as plain SQL (DuckDB dialect), used to check the operators above.
GEOMETRY_SUMMARY_SQL = """
WITH v AS (SELECT model_id, count(*) AS nv,
                  bool_and(nx IS NOT NULL AND ny IS NOT NULL AND nz IS NOT NULL) AS hn,
                  bool_and(r IS NOT NULL AND g IS NOT NULL AND b IS NOT NULL) AS hc
           FROM vertices GROUP BY model_id),
     t AS (SELECT model_id, count(*) AS nt FROM triangles GROUP BY model_id)
SELECT coalesce(v.model_id, t.model_id) AS model_id, coalesce(nv, 0)::BIGINT AS n_vertices,
       coalesce(nt, 0)::BIGINT AS n_triangles, coalesce(hn, false) AS has_normals, coalesce(hc, false) AS has_colors
FROM v FULL JOIN t ON v.model_id = t.model_id
"""
BOUNDING_BOX_SQL = """
SELECT model_id, min(x) min_x, min(y) min_y, min(z) min_z, max(x) max_x, max(y) max_y, max(z) max_z,
       (min(x) + max(x)) / 2 center_x, (min(y) + max(y)) / 2 center_y, (min(z) + max(z)) / 2 center_z,
       max(x) - min(x) extent_x, max(y) - min(y) extent_y, max(z) - min(z) extent_z,
       greatest(max(x) - min(x), max(y) - min(y), max(z) - min(z)) max_extent,
       sqrt((max(x) - min(x)) ^ 2 + (max(y) - min(y)) ^ 2 + (max(z) - min(z)) ^ 2) diagonal,
       avg(x) mean_x, avg(y) mean_y, avg(z) mean_z
FROM vertices GROUP BY model_id
"""
VOXELIZE_SQL = """
WITH m AS (SELECT model_id, min(x) mx, min(y) my, min(z) mz FROM vertices GROUP BY model_id)
SELECT v.model_id, floor((x - (mx - 0.99 / 2)) / 0.99)::INT i, floor((y - (my - 0.99 / 2)) / 0.99)::INT j,
       floor((z - (mz - 0.99 / 2)) / 0.99)::INT k, count(*)::BIGINT n_points, avg(r) r, avg(g) g, avg(b) b
FROM vertices v JOIN m ON v.model_id = m.model_id GROUP BY 1, 2, 3, 4
"""
DROP_DEGENERATE_TRIANGLES_SQL = """
SELECT * FROM triangles WHERE v0 <> v1 AND v1 <> v2 AND v0 <> v2
"""
CLIP_POINTS_SQL = """
WITH c AS (SELECT model_id, (min(x) + max(x)) / 2 cut FROM vertices GROUP BY model_id)
SELECT v.model_id, vertex_id, x, y, z, r, g, b FROM vertices v JOIN c ON v.model_id = c.model_id WHERE x <= cut
"""
PLANE_INTERSECTS_SQL = """
WITH c AS (SELECT model_id, (min(x) + max(x)) / 2 cx FROM vertices GROUP BY model_id)
SELECT v.model_id, min(x - cx) < 0 AND max(x - cx) > 0 AS intersects
FROM vertices v JOIN c ON v.model_id = c.model_id GROUP BY v.model_id
"""
AXIS_GRADIENT_SQL = """
WITH m AS (SELECT model_id, min(x) lo, max(x) hi FROM vertices GROUP BY model_id)
SELECT v.model_id, vertex_id, (x - lo) / (hi - lo + 1e-9) r, 0.2::DOUBLE g, 1 - (x - lo) / (hi - lo + 1e-9) b
FROM vertices v JOIN m ON v.model_id = m.model_id
"""
AXIS_EXTREMES_SQL = """
SELECT model_id, which, vertex_id, x, y, z FROM (
  SELECT model_id, 'lowest' AS which, vertex_id, x, y, z,
         row_number() OVER (PARTITION BY model_id ORDER BY z, vertex_id) rk FROM vertices
  UNION ALL
  SELECT model_id, 'highest', vertex_id, x, y, z,
         row_number() OVER (PARTITION BY model_id ORDER BY z DESC, vertex_id) FROM vertices) WHERE rk = 1
"""
