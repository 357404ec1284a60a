"""Live latest value of every metric series.

A streaming aggregation keeps one state row per series (metric plus sorted
label entries) holding the newest non-NULL sample; in update mode each
micro-batch emits only the series it changed.  Changes are written after the
last published snapshot, one folder per batch id (rewritten if a batch is
replayed); every so many batches the stream publishes a new snapshot with one row
per series.  Reading takes the snapshot and the few changes after it, so its cost
follows the number of series, not the age of the stream.  Late samples never win
because the greatest ts does, which also makes a replayed change harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import schemas
from tarmac.functions.columns import label_key, label_map
from tarmac.sources import versions
from tarmac.sources.feeds import read_arriving_files

SERIES = "metric string, lkey array<struct<key: string, value: string>>, ts timestamp, value double"


def sample_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet") -> DataFrame:
    return read_arriving_files(spark, folder, file_glob, schemas.METRIC_SAMPLES)


def latest_state(samples: DataFrame) -> DataFrame:
    """Streaming aggregate: per series, the greatest ts among non-NULL samples and its value."""
    return (samples.where(F.col("value").isNotNull())
            .groupBy("metric", label_key("labels").alias("lkey"))
            .agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value")))


def _batches(spark: SparkSession, folder: str, version: int) -> int:
    """The number of batches written after a snapshot."""
    fs, make = versions.file_system(spark, folder)
    return len(fs.globStatus(make(f"{folder}/changes/after={version}/batch=*/_SUCCESS")) or ())


def _series(spark: SparkSession, folder: str, version: int, files: versions.Files) -> DataFrame:
    """The newest sample per series among a snapshot and the changes after it."""
    rows = versions.read(spark, folder, files, "values", SERIES).select("metric", "lkey", "ts", "value")
    if _batches(spark, folder, version):
        rows = rows.unionByName(spark.read.schema(SERIES).parquet(f"{folder}/changes/after={version}/batch=*"))
    return (rows.groupBy("metric", "lkey")
            .agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value")))


def store_changes(spark: SparkSession, changed: DataFrame, batch_id: int, folder: str, snapshot_every: int = 64) -> None:
    """Write the series that a batch changed; publish a new snapshot once enough batches have come together."""
    version, files = versions.current(spark, folder)
    changed.write.mode("overwrite").parquet(f"{folder}/changes/after={version}/batch={batch_id}")
    if _batches(spark, folder, version) >= snapshot_every:
        path = versions.new_files("values")
        _series(spark, folder, version, files).write.parquet(f"{folder}/{path}")
        versions.publish(spark, folder, version, {"values": [path]})


def start_latest_values(samples: DataFrame, folder: str, checkpoint: str, available_now: bool = False,
                        trigger_seconds: int = 15, snapshot_every: int = 64) -> StreamingQuery:
    spark = samples.sparkSession
    writer = (latest_state(samples).writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: store_changes(spark, batch, batch_id, folder, snapshot_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def current_values(spark: SparkSession, folder: str) -> DataFrame:
    """The latest value per series from the stream's folder."""
    series = _series(spark, folder, *versions.current(spark, folder))
    return series.select("metric", label_map("lkey").alias("labels"), "ts", "value")
