"""What planned deliveries cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_costs(deliveries: DataFrame, assignments: DataFrame) -> DataFrame:
    """Per delivery: how many assignments have a price, the cheapest one, its cost and the highest cost.

    An assignment costs its distance and its driving time at the delivery's rates.  Prices are compared as
    exact decimals, so equal ones are ties, which the smaller ``assignment_id`` wins.  Cancelled assignments
    don't count, and those that lack a rate, distance or time have no price.  ``deliveries`` has one row per
    delivery and ``assignments`` one per assignment.
    """
    sixty_times = (F.col("per_km_cost_rand") * F.col("planned_distance_km") * 60
                   + F.col("per_hour_cost_rand") * F.col("planned_duration_min"))
    priced = (assignments.where("status IS NULL OR status <> 'cancelled'").join(deliveries, "delivery_id")
              .select("delivery_id", F.struct(sixty_times.alias("price"), "assignment_id").alias("option"))
              .where("option.price IS NOT NULL")
              .groupBy("delivery_id").agg(F.count(F.lit(1)).alias("options"), F.min("option").alias("cheapest"),
                                          F.max("option.price").alias("dearest")))
    return (deliveries.select("delivery_id").join(priced, "delivery_id", "left")
            .select("delivery_id", F.coalesce("options", F.lit(0)).cast("long").alias("options"),
                    F.col("cheapest.assignment_id").alias("assignment_id"),
                    (F.col("cheapest.price").cast("double") / 60).alias("cost"),
                    (F.col("dearest").cast("double") / 60).alias("highest_cost")))


# The same over the feeds' first rows (DuckDB dialect, {folder} filled in), used as a check.
DELIVERY_COSTS_SQL = """
WITH d AS (SELECT * FROM read_parquet('{folder}/deliveries.parquet', file_row_number = true)
           QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY file_row_number) = 1),
     a AS (SELECT * FROM read_parquet('{folder}/assignments.parquet', file_row_number = true)
           QUALIFY row_number() OVER (PARTITION BY assignment_id ORDER BY file_row_number) = 1),
     p AS (SELECT d.delivery_id, assignment_id,
                  per_km_cost_rand * planned_distance_km * 60 + per_hour_cost_rand * planned_duration_min AS price
           FROM a JOIN d ON a.delivery_id = d.delivery_id WHERE status IS DISTINCT FROM 'cancelled')
SELECT d.delivery_id, count(price), first(assignment_id ORDER BY price, assignment_id) FILTER (price IS NOT NULL),
       min(price)::DOUBLE / 60, max(price)::DOUBLE / 60
FROM d LEFT JOIN p ON d.delivery_id = p.delivery_id GROUP BY d.delivery_id
"""
