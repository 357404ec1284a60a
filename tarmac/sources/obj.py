"""OBJ mesh files to vertex and triangle rows.

Files are read line by line, so a large file splits across tasks.  Each line
keeps its file, the start of its split and a per-split increasing id; element
ids are then chunked ordinals over (file, element) with the split as chunk, so
numbering never gathers a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.ordinals import ordinal_within


class EmptyMeshError(ValueError):
    """An OBJ file without vertices or without faces."""


class FaceError(ValueError):
    """A face that is not a triangle."""


def read_obj_meshes(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every ``*.obj`` in ``folder`` into rows (model_id, element, id, x, y, z, v0, v1, v2).

    ``model_id`` is the file name without extension; ``id`` counts the
    element's lines from 0 in file order; face corners are 1-based
    ``v[/vt[/vn]]`` tokens and are stored 0-based.  Other line kinds are
    ignored.  A file without vertices or faces raises :class:`EmptyMeshError`, a face of more or
    fewer than three corners :class:`FaceError`.
    """
    lines = (spark.read.option("pathGlobFilter", "*.obj").text(folder)
             .select(F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.[^.]*$", 1).alias("model_id"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"),
                     F.split(F.trim(F.col("value")), r"\s+").alias("tok")))
    kind = F.col("tok")[0]
    typed = (lines.where(kind.isin("v", "f"))
             .withColumn("element", F.when(kind == "v", "vertex").otherwise("triangle")))
    odd = typed.where((kind == "f") & (F.size("tok") != 4)).select("model_id", F.size("tok") - 1).take(1)
    if odd:
        raise FaceError(f"mesh file {odd[0][0]!r} has a face of {odd[0][1]} corners; only triangles are read")
    numbered = ordinal_within(typed, ["model_id", "element"], ["block", "line"], F.col("block"), "id")

    def corner(i):
        return (F.split(F.col("tok")[i], "/")[0].cast("long") - 1)
    is_v = F.col("element") == "vertex"
    out = numbered.select(
        "model_id", "element", "id",
        *[F.when(is_v, F.col("tok")[i].cast("double")).alias(a) for i, a in ((1, "x"), (2, "y"), (3, "z"))],
        *[F.when(~is_v, corner(i)).alias(c) for i, c in ((1, "v0"), (2, "v1"), (3, "v2"))])
    counts = (out.groupBy("model_id").agg(F.count(F.when(is_v, 1)).alias("nv"),
                                          F.count(F.when(~is_v, 1)).alias("nf"))
              .where((F.col("nv") == 0) | (F.col("nf") == 0)).take(1))
    if counts:
        raise EmptyMeshError(f"mesh file {counts[0]['model_id']!r} has no vertices or no faces")
    return out


def mesh_tables(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed OBJ rows into (vertices, triangles) tables."""
    v = rows.where(F.col("element") == "vertex").select("model_id", F.col("id").alias("vertex_id"), "x", "y", "z")
    t = rows.where(F.col("element") == "triangle").select("model_id", F.col("id").alias("triangle_id"),
                                                          "v0", "v1", "v2")
    return v, t
