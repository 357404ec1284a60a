"""Distributed ordinals and running totals.

A per-group ``row_number`` or running sum over a plain window sends a whole
group to one task.  These helpers split each group into chunks of a column that
rises with the order (a vertex-id range, a file block, a day), number or sum
inside each chunk, and add the totals of the earlier chunks, which come from a
small per-chunk table.  A group of any size is then spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def ordinal_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   chunk: Column, out: str = "ordinal") -> DataFrame:
    """Add ``out``: 0-based position of each row within its group, by ``order_cols``.

    ``chunk`` must not decrease along the order inside a group; ties in the
    order are broken arbitrarily but consistently.
    """
    tmp = "__chunk"
    tagged = df.withColumn(tmp, chunk)
    counts = tagged.groupBy(*group_cols, tmp).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*_cols(group_cols)).orderBy(tmp).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_cols, tmp,
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inner = Window.partitionBy(*_cols(group_cols), F.col(tmp)).orderBy(*_cols(order_cols))
    return (tagged.join(offsets, [*group_cols, tmp])
            .withColumn(out, (F.col("__offset") + F.row_number().over(inner) - 1).cast("long"))
            .drop(tmp, "__offset"))


def running_values(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                   chunk: Column, sums: dict[str, Column] | None = None,
                   lasts: dict[str, Column] | None = None) -> DataFrame:
    """Add running sums and last-non-NULL values per group along ``order_cols``.

    ``sums`` maps an output name to a numeric expression summed from the start of
    the group up to and including each row.  ``lasts`` maps an output name to an
    expression whose latest non-NULL value up to each row is carried forward.
    The work runs per (group, chunk); only one row per chunk crosses chunks.
    """
    sums = sums or {}
    lasts = lasts or {}
    tmp = "__chunk"
    order = F.struct(*_cols(order_cols))
    tagged = df.withColumn(tmp, chunk).withColumn("__ord", order)
    for name, expr in sums.items():
        tagged = tagged.withColumn(f"__s_{name}", expr)
    for name, expr in lasts.items():
        tagged = tagged.withColumn(f"__l_{name}", expr)

    chunk_aggs = [F.sum(f"__s_{n}").alias(f"__cs_{n}") for n in sums]
    chunk_aggs += [F.max_by(f"__l_{n}", F.when(F.col(f"__l_{n}").isNotNull(), F.col("__ord")))
                   .alias(f"__cl_{n}") for n in lasts]
    chunk_aggs.append(F.count(F.lit(1)).alias("__rows"))
    per_chunk = tagged.groupBy(*group_cols, tmp).agg(*chunk_aggs)
    before = Window.partitionBy(*_cols(group_cols)).orderBy(tmp).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_chunk.select(
        *group_cols, tmp,
        *[F.coalesce(F.sum(f"__cs_{n}").over(before), F.lit(0)).alias(f"__ps_{n}") for n in sums],
        *[F.last(f"__cl_{n}", ignorenulls=True).over(before).alias(f"__pl_{n}") for n in lasts])

    inner = Window.partitionBy(*_cols(group_cols), F.col(tmp)).orderBy(*_cols(order_cols)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = tagged.join(carried, [*group_cols, tmp])
    for n in sums:
        out = out.withColumn(n, F.col(f"__ps_{n}") + F.coalesce(F.sum(f"__s_{n}").over(inner), F.lit(0)))
    for n in lasts:
        out = out.withColumn(n, F.coalesce(F.last(f"__l_{n}", ignorenulls=True).over(inner),
                                           F.col(f"__pl_{n}")))
    drop = [tmp, "__ord"] + [c for c in out.columns if c.startswith("__")]
    return out.drop(*drop)


def exact_quantile(df: DataFrame, group_cols: Sequence[str], value: str, q: float,
                   out: str = "quantile") -> DataFrame:
    """Exact q-quantile of the non-NULL ``value`` per group, interpolated at q*(n-1).

    Equal values are counted first, so a value that fills most of a group is one row
    from then on.  The distinct values are range-partitioned by (group, value), each
    partition holding a contiguous slice of every group's order, and only the values
    at the two positions around q*(n-1) are kept.
    """
    counted = (df.where(F.col(value).isNotNull()).groupBy(*group_cols, F.col(value).cast("double").alias("distinct_value"))
               .agg(F.count(F.lit(1)).alias("times")))
    ranged = (counted.repartitionByRange(*group_cols, "distinct_value")
              .withColumn("slice", F.spark_partition_id()))
    ranked = running_values(ranged, group_cols, ["distinct_value"], F.col("slice"), sums={"up_to": F.col("times")})
    pos = (F.col("__n") - 1) * F.lit(float(q))
    bounds = counted.groupBy(*group_cols).agg(F.sum("times").alias("__n")).select(
        *group_cols, pos.alias("__pos"), F.floor(pos).cast("long").alias("__lo"), F.ceil(pos).cast("long").alias("__hi"))
    picked = (ranked.join(bounds, list(group_cols))
              .where((F.col("up_to") > F.col("__lo")) & (F.col("up_to") - F.col("times") <= F.col("__hi")))
              .groupBy(*group_cols, "__pos", "__lo")
              .agg(F.min("distinct_value").alias("__a"), F.max("distinct_value").alias("__b")))
    frac = F.col("__pos") - F.col("__lo")
    return picked.select(*group_cols, (F.col("__a") + frac * (F.col("__b") - F.col("__a"))).alias(out))
