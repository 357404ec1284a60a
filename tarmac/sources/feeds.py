"""Feed readers for the loaders.

Every reader returns the feed with an ``__order`` column: a struct that sorts
rows in input order (file, then position in the file).  Parquet exposes the
row index of each row; text files use the split's start offset and a
per-partition increasing id, which are the same when a task is re-run.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.schemas import column_names

ORDER = "__order"

# Header aliases a roads text feed may use, by stored column name.
ROAD_ALIASES = {
    "segment_id": ("segment", "segmentID", "seg_id"),
    "road_id": ("road", "roadID"),
    "from_lat": ("from_latitude",),
    "from_lon": ("from_longitude",),
    "to_lat": ("to_latitude",),
    "to_lon": ("to_longitude",),
    "length_m": ("length_meters", "length"),
    "speed_limit_kph": ("speed_limit",),
    "oneway": ("one_way",),
    "municipality": ("city", "muni"),
    "province": ("state", "prov"),
}


def is_text_feed(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".csv", ".txt"))


def read_parquet_feed(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select("*", F.struct(F.col("_metadata.file_path").alias("f"),
                                   F.col("_metadata.row_index").alias("i")).alias(ORDER))


def read_arriving_files(spark: SparkSession, folder: str, names: str, ddl: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder`` whose names match the glob ``names``.

    A match may also be a folder, as Spark writes a table: all files in it then belong to the stream.
    """
    reader = spark.readStream.schema(ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The braces make any name a pattern; Spark streams a path without one only if it is a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{names}}}")


def _text_order() -> F.Column:
    return F.struct(F.col("_metadata.file_path").alias("f"),
                    F.col("_metadata.file_block_start").alias("b"),
                    F.monotonically_increasing_id().alias("i"))


def read_staged_csv(spark: SparkSession, path: str, ddl: str, multi_line: bool = False) -> DataFrame:
    """Read a UTF-8 CSV feed as text, skipping the header and binding columns by position.

    ``multi_line`` allows quoted values with line breaks; it keeps each file in
    one task, so it is off unless a feed needs it.
    """
    names = column_names(ddl)
    strings = ", ".join(f"`{n}` string" for n in names)
    df = (spark.read.schema(strings).option("header", True).option("escape", '"')
          .option("mode", "FAILFAST").option("enforceSchema", True).option("multiLine", multi_line).csv(path))
    return df.select(*names, _text_order().alias(ORDER))


def conform_columns(df: DataFrame, names: list[str], aliases: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """Rename aliased headers, drop unknown columns, add missing ones as NULL, and reorder.

    Two headers that name the same column are an error.
    """
    sources: dict[str, str] = {}
    for header in df.columns:
        if header == ORDER:
            continue
        target = header if header in names else next(
            (n for n, alts in aliases.items() if header in alts), None)
        if target is None:
            continue
        if target in sources:
            raise ValueError(f"columns {sources[target]!r} and {header!r} both map to {target!r}")
        sources[target] = header
    cols = [F.col(f"`{sources[n]}`").alias(n) if n in sources else F.lit(None).cast("string").alias(n)
            for n in names]
    return df.select(*cols, ORDER)


def read_header_csv(spark: SparkSession, path: str, ddl: str,
                    aliases: Mapping[str, tuple[str, ...]], multi_line: bool = False) -> DataFrame:
    """Read a CSV feed as text, binding columns by header name with aliases."""
    df = (spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST")
          .option("inferSchema", False).option("multiLine", multi_line).csv(path))
    return conform_columns(df.select("*", _text_order().alias(ORDER)), column_names(ddl), aliases)


def read_feed(spark: SparkSession, path: str, ddl: str, by_header: bool = False,
              aliases: Mapping[str, tuple[str, ...]] | None = None, multi_line: bool = False) -> DataFrame:
    """Read a feed (Parquet, or CSV text) with its input-order column."""
    if is_text_feed(path):
        if by_header:
            return read_header_csv(spark, path, ddl, aliases or {}, multi_line)
        return read_staged_csv(spark, path, ddl, multi_line)
    return read_parquet_feed(spark, path)
