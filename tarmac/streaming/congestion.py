"""Congestion episodes of road segments, kept up to date from a stream of speed readings.

An episode is a run of slow readings of one segment without a longer gap.  Each micro-batch stores its
unseen readings and works out again the slow runs of the segments and days that they touch, and no others.
Readings and runs are published as one version, so a batch that runs twice changes nothing.  Late
readings of any age may lengthen, join or split episodes.  Runs that reach from one day into the next are
joined on read, from the few runs at either end of a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import schemas
from tarmac.operators import ingest
from tarmac.sources import versions
from tarmac.sources.feeds import read_arriving_files
from tarmac.streaming.incidents import ARRIVAL

SPEC = ingest.SPECS["historical_speeds"]
RUN = "started timestamp, ended timestamp, readings bigint, lowest_freeflow decimal(5,3), opens_day boolean, closes_day boolean"
RUNS = f"segment_id string, of_day date, version bigint, runs array<struct<{RUN}>>"
#: Batches after which their readings and runs are put together in larger files.
TOGETHER = 64


def reading_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Speed readings arriving as Parquet files in ``folder``, with an arrival-order column."""
    readings = read_arriving_files(spark, folder, file_glob, schemas.HISTORICAL_SPEEDS, max_files_per_trigger)
    return readings.select("*", F.struct(
        "_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index").alias(ARRIVAL))


def _soon_after(earlier: Column, minutes: int) -> Column:
    return F.col("started") <= earlier + F.make_dt_interval(mins=F.lit(minutes))


def _run_columns() -> list[Column]:
    return [F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("readings").alias("readings"),
            F.min("lowest_freeflow").alias("lowest_freeflow")]


def day_runs(readings: DataFrame, slow_below: float, gap_minutes: int) -> DataFrame:
    """The slow runs within each segment's days, one row per ``segment_id`` and ``day`` that has any.

    A run knows whether it holds the day's first or last reading, so that only such runs can go on in
    another day.  Readings without ``pct_freeflow`` are ignored.
    """
    within = Window.partitionBy("segment_id", "day").orderBy("started")
    known = (readings.where("pct_freeflow IS NOT NULL")
             .select("segment_id", "day", F.col("timestamp").alias("started"), F.col("timestamp").alias("ended"),
                     F.lit(1).cast("long").alias("readings"), F.col("pct_freeflow").alias("lowest_freeflow"),
                     (F.col("pct_freeflow") < slow_below).alias("slow")))
    goes_on = F.lag("slow").over(within) & _soon_after(F.lag("started").over(within), gap_minutes)
    placed = known.select("*", F.lag("started").over(within).isNull().alias("opens_day"),
                          F.lead("started").over(within).isNull().alias("closes_day"),
                          F.when(goes_on, 0).otherwise(1).alias("begins"))
    runs = (placed.withColumn("run", F.sum("begins").over(within)).where("slow").groupBy("segment_id", "day", "run")
            .agg(*_run_columns(), F.bool_or("opens_day").alias("opens_day"), F.bool_or("closes_day").alias("closes_day")))
    return runs.groupBy("segment_id", "day").agg(F.collect_list(F.struct(
        "started", "ended", "readings", "lowest_freeflow", "opens_day", "closes_day")).alias("runs"))


def _newest(runs: DataFrame) -> DataFrame:
    return (runs.groupBy("segment_id", "of_day")
            .agg(F.max("version").alias("version"), F.max_by("runs", "version").alias("runs")))


def update_episodes(spark: SparkSession, batch: DataFrame, folder: str, slow_below: float = 0.5,
                    gap_minutes: int = 60) -> int:
    """Store the batch's unseen readings and the slow runs of the days they touch; returns their number."""
    version, files = versions.current(spark, folder)
    stored = {SPEC.name: [*files.get(SPEC.name, ()), *files.get("recent", ())]}
    added = ingest.add_unseen(spark, ingest.first_per_key(batch, SPEC.keys, ARRIVAL), folder, stored, SPEC)
    if not added:
        return 0
    read = lambda paths: versions.read(spark, folder, {SPEC.name: paths}, SPEC.name, SPEC.ddl)
    touched = read(stored[SPEC.name][-1:]).select("segment_id", "day").distinct()
    days = [r.day for r in touched.select("day").distinct().collect()]  # calendar days, which prune the stored files
    readings = read(stored[SPEC.name]).where(F.col("day").isin(days)).join(touched, ["segment_id", "day"], "left_semi")
    runs = day_runs(readings, slow_below, gap_minutes).select(
        "segment_id", F.col("day").alias("of_day"), F.lit(version + 1).cast("long").alias("version"), "runs")
    path = versions.new_files("runs")
    runs.write.parquet(f"{folder}/{path}")
    files = {**files, "recent": [*files.get("recent", ()), stored[SPEC.name][-1]], "runs": [*files.get("runs", ()), path]}
    if len(files["recent"]) >= TOGETHER:
        files = _put_together(spark, folder, files, read(files["recent"]).drop("load"))
    versions.publish(spark, folder, version, files)
    return added


def _put_together(spark: SparkSession, folder: str, files: versions.Files, recent: DataFrame) -> versions.Files:
    """The same readings and newest runs in fewer files."""
    readings, runs = versions.new_files(SPEC.name), versions.new_files("runs")
    recent.repartitionByRange("day", *SPEC.keys).write.partitionBy("day").parquet(f"{folder}/{readings}")
    _newest(versions.read(spark, folder, files, "runs", RUNS)).write.parquet(f"{folder}/{runs}")
    return {**files, SPEC.name: [*files.get(SPEC.name, ()), readings], "recent": [], "runs": [runs]}


def current_episodes(spark: SparkSession, folder: str, gap_minutes: int = 60) -> DataFrame:
    """All episodes so far: ``segment_id``, ``started``, ``ended``, ``readings`` and ``lowest_freeflow``."""
    columns = ["segment_id", "started", "ended", "readings", "lowest_freeflow"]
    files = versions.current(spark, folder)[1]
    runs = _newest(versions.read(spark, folder, files, "runs", RUNS)).select("segment_id", F.inline("runs"))
    along = Window.partitionBy("segment_id").orderBy("started")
    goes_on = (F.col("opens_day") & F.lag("closes_day").over(along)
               & _soon_after(F.lag("ended").over(along), gap_minutes))
    at_edges = (runs.where("opens_day OR closes_day").withColumn("begins", F.when(goes_on, 0).otherwise(1))
                .withColumn("episode", F.sum("begins").over(along))
                .groupBy("segment_id", "episode").agg(*_run_columns()))
    return runs.where("NOT (opens_day OR closes_day)").select(*columns).unionByName(at_edges.select(*columns))


def start_congestion_episodes(readings: DataFrame, folder: str, checkpoint: str, available_now: bool = False,
                              trigger_seconds: int = 30) -> StreamingQuery:
    """Start following the readings; ``available_now`` consumes what is there and stops."""
    spark = readings.sparkSession
    writer = (readings.writeStream.foreachBatch(lambda batch, _: update_episodes(spark, batch, folder) and None)
              .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return writer.trigger(**trigger).start()


# The episodes of all readings at once (DuckDB dialect, {folder} filled in), used to check the stream.
CONGESTION_EPISODES_SQL = """
WITH firsts AS (SELECT segment_id, timestamp, arg_min(struct_pack(p := pct_freeflow), file_row_number).p AS p
                FROM read_parquet('{folder}/historical_speeds.parquet', file_row_number = true) GROUP BY ALL),
     known AS (SELECT *, lag(timestamp) OVER w AS t_before, lag(p) OVER w AS p_before FROM firsts WHERE p IS NOT NULL
               WINDOW w AS (PARTITION BY segment_id ORDER BY timestamp)),
     slow AS (SELECT *, sum(CASE WHEN p_before < 0.5 AND timestamp <= t_before + INTERVAL 60 MINUTE THEN 0 ELSE 1 END)
                        OVER (PARTITION BY segment_id ORDER BY timestamp) AS episode FROM known WHERE p < 0.5)
SELECT segment_id, min(timestamp), max(timestamp), count(*), min(p) FROM slow GROUP BY segment_id, episode
"""
