"""Streaming incident ingest: replays and restarts store every id once."""

import os
import time

from pyspark.sql import functions as F

from tarmac.operators import ingest
from tarmac.streaming import incidents as stream


def test_replay_and_restart_give_the_batch_answer(spark, sf01, tmp_dir):
    events = spark.read.parquet(f"{sf01}/incident_events.parquet").select("*", "_metadata.row_index")
    src = os.path.join(tmp_dir, "events")
    n = events.count()
    parts = [(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n), (0, n // 3)]   # the last file replays the first
    midpoints = stream.prepare_midpoints(spark, f"{sf01}/roads.parquet", os.path.join(tmp_dir, "mid"))
    target = os.path.join(tmp_dir, "incidents")
    checkpoint = os.path.join(tmp_dir, "ckpt")
    for i, (lo, hi) in enumerate(parts):
        (events.where((F.col("row_index") >= lo) & (F.col("row_index") < hi)).drop("row_index")
         .coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp_dir, f"part{i}")))
        os.makedirs(src, exist_ok=True)
        for f in os.listdir(os.path.join(tmp_dir, f"part{i}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(tmp_dir, f"part{i}", f), os.path.join(src, f"batch{i}.parquet"))
        time.sleep(0.01)
        # Each pass restarts the query from its checkpoint.
        q = stream.start_incident_ingest(spark, stream.event_stream(spark, src), midpoints, target, checkpoint,
                                         available_now=True)
        q.awaitTermination()
    stored = ingest.read_stored(spark, target, stream.STREAM_SPEC)
    from tarmac.plans.incidents import enrich_incident_events
    enriched = enrich_incident_events(spark, sf01)
    assert stored.count() == stored.select("incident_id").distinct().count()
    assert stored.select("incident_id").distinct().count() == enriched.select("incident_id").distinct().count()
    assert stored.exceptAll(enriched).count() == 0


def test_poll_exporter_stream_equals_batch(spark, sf01, tmp_dir):
    from tarmac.operators import telemetry as ops
    from tarmac.streaming import polls as pstream
    polls = spark.read.parquet(f"{sf01}/polls.parquet")
    src = os.path.join(tmp_dir, "polls")
    os.makedirs(src)
    cuts = ["2026-03-20", "2026-04-15", "2026-05-10"]
    bounds = [None] + cuts + [None]
    for i in (2, 0, 3, 1):   # files arrive out of time order
        part = polls
        if bounds[i]:
            part = part.where(F.col("ts") >= F.lit(bounds[i]).cast("timestamp"))
        if bounds[i + 1]:
            part = part.where(F.col("ts") < F.lit(bounds[i + 1]).cast("timestamp"))
        out = os.path.join(tmp_dir, f"p{i}")
        part.coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.link(os.path.join(out, f), os.path.join(src, f"polls{i}.parquet"))
        time.sleep(0.01)
        q = pstream.start_poll_exporter(pstream.poll_stream(spark, src), os.path.join(tmp_dir, "out"),
                                        os.path.join(tmp_dir, "ckpt"), available_now=True)
        q.awaitTermination()
    got = pstream.exported_samples(spark, os.path.join(tmp_dir, "out"))
    expected = ops.poll_exporter(polls)
    key = ["metric", F.to_json(F.map_from_entries(F.array_sort(F.map_entries("labels")))).alias("l"), "ts", "value"]
    assert got.count() == expected.count()
    assert got.select(*key).exceptAll(expected.select(*key)).count() == 0


def test_latest_values_stream_restarts_equal_batch(spark, sf01, tmp_dir):
    from tarmac.operators import telemetry as ops
    from tarmac.streaming import metrics as mstream
    samples = spark.read.parquet(f"{sf01}/metric_samples.parquet").select("*", "_metadata.row_index")
    n = samples.count()
    src = os.path.join(tmp_dir, "samples")
    os.makedirs(src)
    # Files arrive out of time order: later rows first, then the earliest ones.
    for i, (lo, hi) in enumerate([(n // 2, n), (0, n // 4), (n // 4, n // 2)]):
        out = os.path.join(tmp_dir, f"s{i}")
        samples.where((F.col("row_index") >= lo) & (F.col("row_index") < hi)).drop("row_index") \
            .coalesce(1).write.parquet(out)
        for f in os.listdir(out):
            if f.endswith(".parquet"):
                os.link(os.path.join(out, f), os.path.join(src, f"part{i}.parquet"))
        time.sleep(0.01)
        q = mstream.start_latest_values(mstream.sample_stream(spark, src), os.path.join(tmp_dir, "changes"),
                                        os.path.join(tmp_dir, "ckpt"), available_now=True, snapshot_every=2)
        q.awaitTermination()
    # Two of the three batches are in the published snapshot, one comes after it.
    assert os.listdir(os.path.join(tmp_dir, "changes", "changes", "after=1")) == ["batch=2"]
    # A replayed batch that the snapshot holds already changes nothing.
    old = mstream.latest_state(spark.read.parquet(os.path.join(src, "part0.parquet")))
    mstream.store_changes(spark, old, 0, os.path.join(tmp_dir, "changes"))
    key = ["metric", F.to_json(F.map_from_entries(F.array_sort(F.map_entries("labels")))).alias("l"), "ts"]
    got = mstream.current_values(spark, os.path.join(tmp_dir, "changes")).select(*key)
    expected = ops.latest_values(spark.read.parquet(f"{sf01}/metric_samples.parquet")).select(*key)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_ingest_refuses_empty_roads(spark, sf01, tmp_dir):
    import pytest
    from tarmac.operators.incidents import EmptyRoadsError
    roads = os.path.join(tmp_dir, "roads.parquet")
    spark.read.parquet(f"{sf01}/roads.parquet").limit(0).write.parquet(roads)
    with pytest.raises(EmptyRoadsError):
        stream.prepare_midpoints(spark, roads, os.path.join(tmp_dir, "mid"))


def test_events_of_a_table_stored_as_a_folder_are_ingested(spark, tmp_dir):
    from tarmac import schemas
    from tarmac.plans import incidents
    write = lambda rows, ddl, name: rows.to(schemas.struct(ddl)).repartition(3).write.parquet(f"{tmp_dir}/{name}.parquet")
    write(spark.sql("SELECT 'S1' segment_id, 1.5BD from_lat, 2BD from_lon, 1.7BD to_lat, 3BD to_lon"), schemas.ROADS, "roads")
    write(spark.range(9).selectExpr("id event_id", "timestamp_seconds(60 * id) ts", "'S1' segment_id", "'crash' type", "2 severity"),
          schemas.INCIDENT_EVENTS, "incident_events")
    assert incidents.ingest_incident_stream(spark, tmp_dir).select("timestamp").distinct().count() == 9


def test_polls_of_a_table_stored_as_a_folder_are_exported(spark, tmp_dir):
    from tarmac import schemas
    from tarmac.plans import telemetry
    polls = spark.range(6).selectExpr("'site' target", "timestamp_seconds(60 * id) ts", "503 http_status", "0.5D duration_s", "'' body")
    polls.to(schemas.struct(schemas.POLLS)).repartition(3).write.parquet(f"{tmp_dir}/polls.parquet")
    assert telemetry.poll_exporter_stream(spark, tmp_dir).where("metric = 'wx_http_status' AND value = 503").count() == 6
