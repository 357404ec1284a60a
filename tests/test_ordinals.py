"""Chunked ordinals and running values equal their single-window versions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.functions.ordinals import ordinal_within, running_values


def test_ordinal_within_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), ((F.col("id") * 7919) % 5000).alias("o"))
    got = ordinal_within(df, ["g"], ["o"], F.floor(F.col("o") / 97), "k")
    expected = df.withColumn("k", F.row_number().over(Window.partitionBy("g").orderBy("o")) - 1)
    assert got.select("g", "o", "k").exceptAll(expected.select("g", "o", "k")).count() == 0
    assert got.count() == 5000


def test_running_values_match_window(spark):
    df = spark.range(0, 3000).select(
        (F.col("id") % 4).alias("g"), F.col("id").alias("o"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id") % 7).alias("v"))
    got = running_values(df, ["g"], ["o"], F.floor(F.col("o") / 211),
                         sums={"s": F.coalesce("v", F.lit(0))}, lasts={"l": F.col("v")})
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    expected = df.select("g", "o", F.sum(F.coalesce("v", F.lit(0))).over(w).alias("s"),
                         F.last("v", ignorenulls=True).over(w).alias("l"))
    assert got.select("g", "o", "s", "l").exceptAll(expected).count() == 0


def test_exact_quantile_matches_numpy(spark):
    import numpy as np
    from tarmac.functions.ordinals import exact_quantile
    rows = [(g, None if i % 11 == 0 else float((i * 37) % 101 // 3)) for g in ("a", "b", "c") for i in range(997)]
    rows += [("d", 5.0), ("e", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    for q in (0.05, 0.5, 0.95):
        got = {r.g: r.quantile for r in exact_quantile(df, ["g"], "v", q).collect()}
        expected = {}
        for g in {r[0] for r in rows}:
            vals = [v for k, v in rows if k == g and v is not None]
            if vals:
                expected[g] = float(np.quantile(vals, q))
        assert got.keys() == expected.keys()
        assert all(abs(got[g] - expected[g]) < 1e-9 for g in expected)
