"""Recorded API polls turned into exporter samples as a stream.

Each micro-batch stores what depends on its polls alone: their weather samples and
their outcomes.  The health gauges (error count, last status and duration, last
success) run over all polls of a target in time order, so they are computed from the
stored outcomes on read; polls may arrive in any order.  Batches are written under
their batch id, so a replayed batch rewrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac import schemas
from tarmac.operators import telemetry as ops
from tarmac.sources.feeds import read_arriving_files


def poll_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    return read_arriving_files(spark, folder, file_glob, schemas.POLLS, max_files_per_trigger)


def start_poll_exporter(polls: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                        trigger_seconds: int = 20) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        ops.weather_samples(batch).write.mode("overwrite").parquet(f"{out}/weather/batch={batch_id}")
        ops.poll_outcomes(batch).write.mode("overwrite").parquet(f"{out}/outcomes/batch={batch_id}")

    writer = polls.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def exported_samples(spark: SparkSession, out: str) -> DataFrame:
    """All samples of the polls stored so far, as a batch run over the same polls gives them."""
    health = ops.health_gauges(spark.read.parquet(f"{out}/outcomes").drop("batch"))
    return ops.health_samples(health).unionByName(spark.read.parquet(f"{out}/weather").drop("batch"))
