"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialize, new_work_dir


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it reaches, for every id in ``links`` (a, b).

    Each step hangs all neighbours of a node under the smallest of them, first the larger
    neighbours, then the smaller ones, until only stars around the smallest ids are left.  The
    number of steps grows with the logarithm of the longest chain.  Minima are aggregated before
    the shuffle and joined back, so a node with very many links is no burden to one task; each
    step is written to the shared folder, so a lost executor costs no earlier step.
    """
    work = new_work_dir(links.sparkSession, "components")
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), f"{work}/0")
    state, step = _state(edges), 0
    while state[0]:
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(least.select("a", F.col("m").alias("b"))))
        edges = materialize(smaller.distinct(), f"{work}/{step}")
        before, state = state, _state(edges)
        if state == before:
            break
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
