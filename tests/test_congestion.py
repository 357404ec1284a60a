"""Congestion episodes from a stream, and delivery costs, against plain SQL."""

import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators.deliveries import DELIVERY_COSTS_SQL
from tarmac.plans import segments
from tarmac.streaming import congestion
from tests.conftest import normalize


def follow(spark, source, out):
    congestion.start_congestion_episodes(congestion.reading_stream(spark, source, max_files_per_trigger=1), f"{out}/episodes",
                                         f"{out}/checkpoint", available_now=True).awaitTermination()


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_cuts_replays_and_restarts_change_nothing(spark, data_dir, duck, tmp_dir, size, monkeypatch):
    monkeypatch.setattr(congestion, "TOGETHER", 2)
    folder = f"{data_dir}/{size}"
    want = normalize(duck.execute(congestion.CONGESTION_EPISODES_SQL.format(folder=folder)).fetchall())
    assert len(want) > 1000 and normalize(segments.congestion_episodes(spark, folder).collect()) == want
    rows = spark.read.parquet(f"{folder}/historical_speeds.parquet").select("*", F.col("_metadata.row_index").alias("i"))
    third = rows.count() // 3 + 1
    os.makedirs(f"{tmp_dir}/source")
    for k, part in enumerate([0, 1, 0, 2]):  # the first third comes twice
        rows.where(F.col("i").between(part * third, part * third + third - 1)).drop("i").coalesce(1).write.parquet(f"{tmp_dir}/{k}")
        [name] = [f for f in os.listdir(f"{tmp_dir}/{k}") if f.endswith(".parquet")]
        os.link(f"{tmp_dir}/{k}/{name}", f"{tmp_dir}/source/{k}.parquet")
        if k != 1:  # two files wait for the second start
            follow(spark, f"{tmp_dir}/source", tmp_dir)
    assert normalize(congestion.current_episodes(spark, f"{tmp_dir}/episodes").collect()) == want


def test_late_readings_join_and_split_episodes(spark, tmp_dir):
    midnight = datetime(2026, 3, 2, tzinfo=timezone.utc)

    def arrive(*readings):
        rows = [("s", midnight + timedelta(minutes=m), None, p and Decimal(p), None, None, None) for m, p in readings]
        batch = spark.createDataFrame(rows, schemas.HISTORICAL_SPEEDS).withColumn(congestion.ARRIVAL, F.monotonically_increasing_id())
        congestion.update_episodes(spark, batch, tmp_dir)
        found = congestion.current_episodes(spark, tmp_dir).orderBy("started")
        minutes = lambda c: ((F.unix_seconds(c) - int(midnight.timestamp())) / 60).cast("int")
        return [tuple(r) for r in found.select(minutes(F.col("started")), minutes(F.col("ended")), "readings").collect()]

    assert arrive((-50, "0.4"), (50, "0.3")) == [(-50, -50, 1), (50, 50, 1)]
    assert arrive((0, "0.2"), (-50, "0.9")) == [(-50, 50, 3)]              # joined over midnight; a repeated key is ignored
    assert arrive((-20, None), (111, "0.1")) == [(-50, 50, 3), (111, 111, 1)]
    assert arrive((-10, "0.5")) == [(-50, -50, 1), (0, 50, 2), (111, 111, 1)]
    assert arrive((-10, "0.5")) == [(-50, -50, 1), (0, 50, 2), (111, 111, 1)]




@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_delivery_costs(spark, data_dir, duck, size):
    want = duck.execute(DELIVERY_COSTS_SQL.format(folder=f"{data_dir}/{size}")).fetchall()
    assert normalize(segments.delivery_costs(spark, f"{data_dir}/{size}").collect()) == normalize(want)
