"""Jobs placing incident events on segments and ingesting them as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import incidents as ops
from tarmac.operators import ingest
from tarmac.session import new_work_dir
from tarmac.sources.feeds import ORDER, read_parquet_feed
from tarmac.sources.tables import Tables, table_path
from tarmac.streaming import incident_report
from tarmac.streaming import incidents as stream


def segment_midpoints(spark: SparkSession, folder: str) -> DataFrame:
    return ops.segment_midpoints(Tables(spark, folder).roads)


def enrich_incident_events(spark: SparkSession, folder: str) -> DataFrame:
    """Batch enrichment: one incident row per event, midpoint of the segment's first roads row."""
    roads = read_parquet_feed(spark, table_path(folder, "roads"))
    first = ingest.first_per_key(roads.select("segment_id", "from_lat", "from_lon", "to_lat", "to_lon", ORDER),
                                 ["segment_id"])
    return ops.enrich_incident_events(Tables(spark, folder).incident_events,
                                      ops.midpoint_columns(first))


def ingest_incident_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's incident events into a fresh stored incidents table, then read it."""
    work = new_work_dir(spark, "incident-stream")
    midpoints = stream.prepare_midpoints(spark, table_path(folder, "roads"), f"{work}/midpoints")
    events = stream.event_stream(spark, folder, "incident_events.parquet")
    target = f"{work}/incidents"
    query = stream.start_incident_ingest(spark, events, midpoints, target, f"{work}/checkpoint",
                                         available_now=True)
    query.awaitTermination()
    return ingest.read_stored(spark, target, stream.STREAM_SPEC)


def live_incident_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's incident events into a fresh report and read it."""
    work = new_work_dir(spark, "incident-report")
    segments = incident_report.prepare_segments(spark, table_path(folder, "roads"), f"{work}/segments")
    events = stream.event_stream(spark, folder, "incident_events.parquet")
    incident_report.start_incident_report(spark, events, segments, f"{work}/report", f"{work}/checkpoint",
                                          available_now=True).awaitTermination()
    return incident_report.current_report(spark, f"{work}/report")
