"""Continuous incident ingest.

Incident events are read as a file stream, enriched with the same expressions
as the batch path, and appended to the stored incidents table in micro-batches.
Each batch keeps its first row per incident id and inserts only ids not yet
stored, so a replayed batch or a restart from the checkpoint stores nothing
twice.  No watermark is set: an unseen id is accepted at any age.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import schemas
from tarmac.operators import ingest
from tarmac.operators.incidents import enrich_incident_events, midpoint_columns, require_roads
from tarmac.sources.feeds import ORDER, read_arriving_files, read_parquet_feed

DEFAULT_TRIGGER_SECONDS = 7
ARRIVAL = "__order"
# Streamed incidents are stored by UTC day: an id is built from the event's UTC
# second, so the id determines the day and each batch reads only its days.
STREAM_SPEC = replace(ingest.SPECS["incidents"], partition_by_date_of="timestamp")


def prepare_midpoints(spark: SparkSession, roads_path: str, out_path: str) -> DataFrame:
    """Midpoints of the first roads row per segment (input order), written once for the stream."""
    roads = read_parquet_feed(spark, roads_path)
    require_roads(roads)
    first = ingest.first_per_key(roads.select("segment_id", "from_lat", "from_lon", "to_lat", "to_lon", ORDER),
                                 ["segment_id"])
    midpoint_columns(first).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def event_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Incident events arriving as Parquet files in ``folder``, with an arrival-order column."""
    df = read_arriving_files(spark, folder, file_glob, schemas.INCIDENT_EVENTS, max_files_per_trigger)
    return df.select("*", F.struct(F.col("_metadata.file_modification_time").alias("t"),
                                   F.col("_metadata.file_path").alias("f"),
                                   F.col("_metadata.row_index").alias("i")).alias(ARRIVAL))


def store_batch(spark: SparkSession, batch: DataFrame, midpoints: DataFrame, target: str) -> int:
    """Enrich one micro-batch and insert its unseen incident ids; returns rows added."""
    enriched = enrich_incident_events(batch, midpoints)
    firsts = ingest.first_per_key(enriched, ["incident_id"], ARRIVAL)
    return ingest.insert_if_absent(spark, firsts, target, STREAM_SPEC)


def start_incident_ingest(spark: SparkSession, events: DataFrame, midpoints: DataFrame, target: str,
                          checkpoint: str, available_now: bool = False,
                          trigger_seconds: int = DEFAULT_TRIGGER_SECONDS) -> StreamingQuery:
    """Start the ingest stream; ``available_now`` consumes what is there and stops."""
    def run(batch: DataFrame, batch_id: int) -> None:
        store_batch(spark, batch, midpoints, target)

    writer = events.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
