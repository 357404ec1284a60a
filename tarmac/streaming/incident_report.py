"""Incident counts that follow a stream of incident events.

Each micro-batch stores its unseen incidents and adds them to the counts per municipality and type.
Both are published as one version, so the counts always match the stored incidents: after a stop, the
batch runs again and finds either both or neither.  A batch costs what it brings, not what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.operators import ingest
from tarmac.operators.incidents import enrich_incident_events, midpoint_columns, require_roads
from tarmac.sources import versions
from tarmac.sources.feeds import ORDER, read_parquet_feed
from tarmac.streaming.incidents import ARRIVAL, DEFAULT_TRIGGER_SECONDS, STREAM_SPEC

COUNTS = "municipality string, type string, incidents bigint, severe bigint, latest timestamp"
SEVERE = 3
#: Batches after which their incidents are put together in larger files.
TOGETHER = 64


def prepare_segments(spark: SparkSession, roads_path: str, out_path: str) -> DataFrame:
    """Midpoint and municipality of the first roads row per segment, written once; no roads are an error."""
    roads = read_parquet_feed(spark, roads_path)
    require_roads(roads)
    first = ingest.first_per_key(roads.select("segment_id", "from_lat", "from_lon", "to_lat", "to_lon", "municipality", ORDER),
                                 ["segment_id"])
    both = midpoint_columns(first).join(first.select("segment_id", "municipality"), "segment_id")
    both.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def _counted(incidents: DataFrame, segments: DataFrame) -> DataFrame:
    """The counts of some incidents; those on no known segment are left out."""
    places = segments.select(F.col("segment_id").alias("affected_segment_id"), "municipality")
    return (incidents.join(places, "affected_segment_id").groupBy("municipality", "type")
            .agg(F.count(F.lit(1)).alias("incidents"), F.count_if(F.col("severity") >= SEVERE).alias("severe"),
                 F.max("timestamp").alias("latest")))


def _incidents(files: versions.Files) -> versions.Files:
    return {"incidents": [*files.get("incidents", ()), *files.get("recent", ())]}


def update_report(spark: SparkSession, batch: DataFrame, segments: DataFrame, folder: str) -> int:
    """Store the batch's unseen incidents and count them; returns their number."""
    version, files = versions.current(spark, folder)
    enriched = enrich_incident_events(batch, segments.drop("municipality"))
    stored = _incidents(files)
    added = ingest.add_unseen(spark, ingest.first_per_key(enriched, ["incident_id"], ARRIVAL), folder, stored, STREAM_SPEC)
    if not added:
        return 0
    read = lambda paths: versions.read(spark, folder, {"incidents": paths}, "incidents", STREAM_SPEC.ddl)
    recent = [*files.get("recent", ()), stored["incidents"][-1]]
    counts = versions.read(spark, folder, files, "report", COUNTS).select("municipality", "type", "incidents", "severe", "latest")
    report = (counts.unionByName(_counted(read(recent[-1:]), segments)).groupBy("municipality", "type")
              .agg(F.sum("incidents").alias("incidents"), F.sum("severe").alias("severe"), F.max("latest").alias("latest")))
    files = {**files, "recent": recent, "report": [versions.new_files("report")]}
    report.write.parquet(f"{folder}/{files['report'][0]}")
    if len(recent) >= TOGETHER:
        path = versions.new_files("incidents")
        (read(recent).drop("load").repartitionByRange(ingest.PARTITION_COLUMN, "incident_id")
         .write.partitionBy(ingest.PARTITION_COLUMN).parquet(f"{folder}/{path}"))
        files |= {"incidents": [*files.get("incidents", ()), path], "recent": []}
    versions.publish(spark, folder, version, files)
    return added


def current_report(spark: SparkSession, folder: str) -> DataFrame:
    """The counts as last published: ``municipality``, ``type``, ``incidents``, ``severe`` and ``latest``."""
    report = versions.read(spark, folder, versions.current(spark, folder)[1], "report", COUNTS)
    return report.select("municipality", "type", "incidents", "severe", "latest")


def stored_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """The incidents that the published counts cover."""
    files = _incidents(versions.current(spark, folder)[1])
    return versions.read(spark, folder, files, "incidents", STREAM_SPEC.ddl).select(*ingest.column_names(STREAM_SPEC.ddl))


def start_incident_report(spark: SparkSession, events: DataFrame, segments: DataFrame, folder: str, checkpoint: str,
                          available_now: bool = False, trigger_seconds: int = DEFAULT_TRIGGER_SECONDS) -> StreamingQuery:
    """Start following the events; ``available_now`` consumes what is there and stops."""
    writer = (events.writeStream.foreachBatch(lambda batch, _: update_report(spark, batch, segments, folder) and None)
              .option("checkpointLocation", checkpoint))
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return writer.trigger(**trigger).start()


# The report over all events at once (DuckDB dialect, {folder} filled in), used to check the stream.
LIVE_INCIDENT_REPORT_SQL = """
WITH places AS (SELECT segment_id, arg_min(coalesce(municipality, chr(0)), file_row_number) AS municipality
                FROM read_parquet('{folder}/roads.parquet', file_row_number = true) GROUP BY segment_id),
     named AS (SELECT *, strftime(ts, '%Y%m%d%H%M%S') || '-' || lpad((event_id % 10000)::VARCHAR, 4, '0') AS id
               FROM read_parquet('{folder}/incident_events.parquet', file_row_number = true)),
     firsts AS (SELECT id, arg_min(struct_pack(ts, type, severity, segment_id), file_row_number) AS e FROM named GROUP BY id)
SELECT nullif(municipality, chr(0)), e.type, count(*), count(*) FILTER (e.severity >= 3), max(e.ts)
FROM firsts JOIN places ON e.segment_id = places.segment_id GROUP BY 1, 2
"""
