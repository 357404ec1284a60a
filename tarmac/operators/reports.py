"""Report datasets and their shaping: shares, a pivot, a histogram, a column profile.

The report queries join a fact table to another fact table through a shared
segment, so each row is repeated once per partner row.  That repetition is part
of the answer.  It is computed from per-key sums and counts (weights), never by
building the many-to-many product, so the work stays proportional to the inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tarmac.functions.columns import ratio, utc_date, utc_hour, utc_text
from tarmac.functions.ordinals import exact_quantile
from tarmac.functions.routes import route_or_empty


def _readings_per_segment(speeds: DataFrame) -> DataFrame:
    return speeds.groupBy("segment_id").agg(F.count(F.lit(1)).alias("n_readings"))


def incidents_by_municipality_type(incidents: DataFrame, roads: DataFrame,
                                   speeds: DataFrame) -> DataFrame:
    """Incidents per (municipality, type), each counted max(1, readings on its segment) times."""
    inc = (incidents.where(F.col("affected_segment_id").isNotNull())
           .groupBy(F.col("affected_segment_id").alias("segment_id"), "type")
           .agg(F.count(F.lit(1)).alias("n")))
    weighted = (inc.join(roads.select("segment_id", "municipality"), "segment_id")
                .join(_readings_per_segment(speeds.select("segment_id")), "segment_id", "left")
                .withColumn("w", F.col("n") * F.greatest(F.coalesce("n_readings", F.lit(0)), F.lit(1))))
    return (weighted.groupBy("municipality", "type").agg(F.sum("w").alias("total_incidents"))
            .orderBy(F.col("municipality").asc_nulls_last(), F.col("type").asc_nulls_last()))


def speed_by_road_and_incident_type(speeds: DataFrame, roads: DataFrame,
                                    incidents: DataFrame) -> DataFrame:
    """Mean reading speed per (road type, incident type) over segments with that incident type."""
    s = speeds.groupBy("segment_id").agg(F.sum("avg_speed_kph").alias("sum_speed"),
                                         F.count("avg_speed_kph").alias("n_speed"))
    inc = (incidents.where(F.col("affected_segment_id").isNotNull())
           .groupBy(F.col("affected_segment_id").alias("segment_id"), F.col("type").alias("incident_type"))
           .agg(F.count(F.lit(1)).alias("n")))
    j = s.join(inc, "segment_id").join(roads.select("segment_id", "road_type"), "segment_id")
    return (j.groupBy("road_type", "incident_type")
            .agg(ratio(F.sum(F.col("sum_speed") * F.col("n")), F.sum(F.col("n_speed") * F.col("n")))
                 .alias("avg_speed"))
            .orderBy(F.col("avg_speed").desc_nulls_first()))


def _delivery_trucks(deliveries: DataFrame, trucks: DataFrame) -> DataFrame:
    return deliveries.select("delivery_id", "truck_id", "priority").join(
        trucks.select("truck_id", "max_weight_tons"), "truck_id")


def _route(assignments: DataFrame) -> F.Column:
    """The route's segments, from the feed's text or from the list that a load stores."""
    if assignments.schema["route_segments"].dataType.typeName() == "array":
        return F.coalesce("route_segments", F.array().cast("array<string>"))
    return route_or_empty("route_segments")


def route_duration_by_road_type(assignments: DataFrame, deliveries: DataFrame, trucks: DataFrame,
                                roads: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` mean planned durations per (road type crossed, delivery priority).

    Each assignment meets every row of its delivery and that delivery's truck;
    the multiplicity ``m`` per (delivery, priority) is counted once, the route is
    expanded to its distinct segments, and the sums are reduced per
    (segment, priority) before the small join to the roads.
    """
    mult = (_delivery_trucks(deliveries, trucks)
            .groupBy("delivery_id", "priority").agg(F.count(F.lit(1)).alias("m")))
    a = assignments.select("delivery_id", "planned_duration_min",
                           F.array_distinct(_route(assignments)).alias("route"))
    expanded = (a.join(mult, "delivery_id")
                .select("priority", "m", "planned_duration_min", F.explode("route").alias("segment_id")))
    per_seg = expanded.groupBy("segment_id", "priority").agg(
        F.sum(F.col("planned_duration_min") * F.col("m")).alias("sum_dur"),
        F.sum(F.when(F.col("planned_duration_min").isNotNull(), F.col("m"))).alias("n_dur"))
    j = per_seg.join(roads.select("segment_id", "road_type"), "segment_id")
    return (j.groupBy("road_type", "priority")
            .agg(ratio(F.sum("sum_dur"), F.sum("n_dur")).alias("avg_duration"))
            .orderBy(F.col("avg_duration").desc_nulls_first(), F.col("road_type").asc_nulls_last(),
                     F.col("priority").asc_nulls_last())
            .limit(k))


def daily_speed_vs_rain(speeds: DataFrame, weather: DataFrame, roads: DataFrame) -> DataFrame:
    """Daily mean speed beside the mean precipitation of observations on the same segment, any time."""
    s = speeds.groupBy("segment_id", utc_date("timestamp").alias("day")).agg(
        F.sum("avg_speed_kph").alias("sum_speed"), F.count("avg_speed_kph").alias("n_speed"),
        F.count(F.lit(1)).alias("n_rows"))
    w = (weather.where(F.col("nearest_segment_id").isNotNull())
         .groupBy(F.col("nearest_segment_id").alias("segment_id"))
         .agg(F.count(F.lit(1)).alias("wx_rows"), F.sum("precip_mm_h").alias("sum_rain"),
              F.count("precip_mm_h").alias("n_rain")))
    rr = roads.groupBy("segment_id").agg(F.count(F.lit(1)).alias("road_rows"))
    j = (s.join(w, "segment_id").join(rr, "segment_id", "left")
         .withColumn("rw", F.coalesce("road_rows", F.lit(1))))
    return (j.groupBy("day").agg(
        ratio(F.sum(F.col("sum_speed") * F.col("wx_rows") * F.col("rw")),
              F.sum(F.col("n_speed") * F.col("wx_rows") * F.col("rw"))).alias("avg_speed"),
        ratio(F.sum(F.col("n_rows") * F.col("sum_rain") * F.col("rw")),
              F.sum(F.col("n_rows") * F.col("n_rain") * F.col("rw"))).alias("avg_rain"))
        .orderBy("day"))


def delivery_cost_rows(deliveries: DataFrame, trucks: DataFrame, assignments: DataFrame) -> DataFrame:
    """One cost row per delivery-truck pair and assignment of the delivery (at least one).

    The repeated rows come from joining the assignment rows themselves, so a
    delivery with very many assignments is spread over the assignments'
    partitions instead of being expanded in one task; pairs without any
    assignment are added once through an anti join.
    """
    pairs = deliveries.select("delivery_id", "truck_id", "commodity", "per_km_cost_rand").join(
        trucks.select("truck_id", "max_weight_tons"), "truck_id")
    cols = ["commodity", F.col("per_km_cost_rand").alias("cost_per_km"), "max_weight_tons"]
    assigned = assignments.select("delivery_id")
    with_assignments = pairs.join(assigned, "delivery_id").select(*cols)
    without = pairs.join(assigned, "delivery_id", "left_anti").select(*cols)
    return with_assignments.unionByName(without)


def distance_vs_duration(assignments: DataFrame, deliveries: DataFrame, trucks: DataFrame,
                         roads: DataFrame) -> DataFrame:
    """One row per (assignment, delivery row, truck row, roads row on the route)."""
    a = (assignments.where(F.col("planned_distance_km").isNotNull()
                           & F.col("planned_duration_min").isNotNull())
         .select("delivery_id", "planned_distance_km", "planned_duration_min",
                 F.array_distinct(_route(assignments)).alias("route")))
    seg_rows = roads.groupBy("segment_id").agg(F.count(F.lit(1)).alias("road_rows"))
    on_route = (a.join(_delivery_trucks(deliveries, trucks), "delivery_id")
                .select("planned_distance_km", "planned_duration_min", "priority", "max_weight_tons",
                        F.explode("route").alias("segment_id")))
    return (on_route.join(seg_rows, "segment_id")
            .select("planned_distance_km", "planned_duration_min", "priority", "max_weight_tons",
                    F.explode(F.array_repeat(F.lit(0), F.col("road_rows").cast("int"))).alias("_r"))
            .drop("_r"))


def speed_volume_timeline(speeds: DataFrame, roads: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean speed and vehicle count per (reading timestamp, municipality).

    Each reading counts once per roads row of its segment (NULL municipality if
    none) times max(1, observations on the segment in the same UTC hour).
    """
    wx = (weather.where(F.col("nearest_segment_id").isNotNull())
          .groupBy(F.col("nearest_segment_id").alias("segment_id"), utc_hour("timestamp").alias("hour"))
          .agg(F.count(F.lit(1)).alias("wx_rows")))
    s = (speeds.select("segment_id", "timestamp", "avg_speed_kph", "vehicle_count",
                       utc_hour("timestamp").alias("hour"))
         .groupBy("segment_id", "timestamp", "hour").agg(
             F.sum("avg_speed_kph").alias("sum_speed"), F.count("avg_speed_kph").alias("n_speed"),
             F.sum("vehicle_count").alias("sum_vc"), F.count("vehicle_count").alias("n_vc")))
    j = (s.join(wx, ["segment_id", "hour"], "left")
         .withColumn("w", F.greatest(F.coalesce("wx_rows", F.lit(1)), F.lit(1)))
         .join(roads.select("segment_id", "municipality"), "segment_id", "left"))
    return (j.groupBy("timestamp", "municipality").agg(
        ratio(F.sum(F.col("sum_speed") * F.col("w")), F.sum(F.col("n_speed") * F.col("w"))).alias("avg_speed"),
        ratio(F.sum(F.col("sum_vc") * F.col("w")), F.sum(F.col("n_vc") * F.col("w"))).alias("avg_vehicles"))
        .orderBy("timestamp", F.col("municipality").asc_nulls_last()))


def time_frames(df: DataFrame, ts: str = "timestamp", out: str = "time") -> DataFrame:
    """Add the UTC minute of ``ts`` as text 'yyyy-MM-dd HH:mm' (an animation frame label)."""
    return df.withColumn(out, utc_text(ts, "yyyy-MM-dd HH:mm"))


def share_of_total(df: DataFrame, key: str, value: str, total: str = "total",
                   pct: str = "pct", digits: int = 1) -> DataFrame:
    """Sum ``value`` per non-NULL ``key`` and give each its percentage of the grand total.

    The grand total is a window over the already-aggregated rows, one per key.
    """
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(value).alias(total))
    grand = F.sum(total).over(Window.partitionBy())
    return per_key.withColumn(pct, F.round(ratio(F.col(total) * 100, grand), digits))


def pivot_matrix(df: DataFrame, index: str, column: str, value: str,
                 columns: Sequence[str]) -> DataFrame:
    """``index`` by ``column`` matrix of ``value``; missing cells are NULL."""
    return (df.where(F.col(index).isNotNull() & F.col(column).isNotNull())
            .groupBy(index).pivot(column, list(columns)).agg(F.first(value)))


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram of a numeric column over [min, max], empty bins kept.

    Bin edges are lo + i*(hi-lo)/bins; a value v lands in bin i when
    e_i <= v < e_(i+1), the last bin also taking hi.  A constant column widens
    the range by 0.5 each side.  With no values there are no rows.
    """
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    schema = "bin int, lower double, upper double, count bigint"
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = bounds["lo"], bounds["hi"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def edge(i):
        return F.lit(lo) + i.cast("double") * F.lit(hi - lo) / F.lit(float(bins))

    guess = F.least(F.greatest(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(0)),
                    F.lit(bins - 1)).cast("int")
    b = F.col("b0")
    fixed = (F.when((b > 0) & (F.col("v") < edge(b)), b - 1)
             .when((b < bins - 1) & (F.col("v") >= edge(b + 1)), b + 1)
             .otherwise(b))
    counts = (values.withColumn("b0", guess).withColumn("bin", fixed)
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", edge(F.col("bin")).alias("lower"), edge(F.col("bin") + 1).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"))
            .orderBy("bin"))


def profile_columns(df: DataFrame, dataset: str) -> DataFrame:
    """Per column of ``df``: display width, numeric or not, and min, median, max."""
    return profile_datasets({dataset: df})


def profile_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """Per (dataset, column): display width, numeric or not, and min, median, max.

    Width is the longest text among the header and the values (NULL and zero
    count as 0) plus 3.  One aggregate pass per dataset gives widths, minima
    and maxima; the medians of every numeric column of every dataset come
    from one exact distributed quantile over (dataset, position, value) rows.
    """
    rows_all, long_all = None, None
    for dataset, df in datasets.items():
        aggs = []
        fields = df.schema.fields
        numeric = {i for i, f in enumerate(fields) if isinstance(f.dataType, NumericType)}
        for i, field in enumerate(fields):
            c = F.col(f"`{field.name}`")
            shown = F.when(c.isNull(), 0)
            if i in numeric:
                shown = shown.when(c == 0, 0)
            aggs.append(F.max(shown.otherwise(F.length(c.cast("string")))).alias(f"w{i}"))
            if i in numeric:
                aggs += [F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}")]
        none = F.lit(None).cast("double")
        entries = [F.struct(
            F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
            (F.greatest(F.coalesce(F.col(f"w{i}"), F.lit(0)), F.lit(len(f.name))) + 3).cast("int").alias("width"),
            F.lit(i in numeric).alias("is_numeric"),
            (F.col(f"lo{i}") if i in numeric else none).alias("min_value"),
            (F.col(f"hi{i}") if i in numeric else none).alias("max_value")) for i, f in enumerate(fields)]
        rows = (df.agg(*aggs).select(F.explode(F.array(*entries)).alias("e"))
                .select(F.lit(dataset).alias("dataset"), "e.*"))
        rows_all = rows if rows_all is None else rows_all.unionByName(rows)
        if numeric:
            long = df.select(F.explode(F.array(*[
                F.struct(F.lit(i).alias("position"), F.col(f"`{fields[i].name}`").cast("double").alias("v"))
                for i in sorted(numeric)])).alias("e")).select(F.lit(dataset).alias("dataset"), "e.*")
            long_all = long if long_all is None else long_all.unionByName(long)
    if long_all is not None:
        medians = exact_quantile(long_all, ["dataset", "position"], "v", 0.5, "median_value")
        rows_all = rows_all.join(medians, ["dataset", "position"], "left")
    else:
        rows_all = rows_all.withColumn("median_value", F.lit(None).cast("double"))
    order = {name: k for k, name in enumerate(datasets)}
    rank = F.create_map(*[F.lit(x) for kv in order.items() for x in kv])[F.col("dataset")]
    return (rows_all.select("dataset", "column_name", "width", "is_numeric", "min_value", "median_value",
                            "max_value", rank.alias("__d"), "position")
            .orderBy("__d", "position").drop("__d", "position"))


# The report datasets as plain fan-out SQL joins (DuckDB dialect), used to check them.
INCIDENTS_BY_MUNICIPALITY_TYPE_SQL = """
SELECT r.municipality, i.type, count(*)::BIGINT AS total_incidents
FROM incidents i JOIN roads r ON i.affected_segment_id = r.segment_id
LEFT JOIN historical_speeds h ON r.segment_id = h.segment_id
GROUP BY r.municipality, i.type
"""
SPEED_BY_ROAD_AND_INCIDENT_TYPE_SQL = """
SELECT r.road_type, i.type AS incident_type, avg(h.avg_speed_kph)::DOUBLE AS avg_speed
FROM historical_speeds h JOIN roads r ON h.segment_id = r.segment_id
JOIN incidents i ON i.affected_segment_id = r.segment_id
GROUP BY r.road_type, i.type
"""
DAILY_SPEED_VS_RAIN_SQL = """
SELECT CAST(timezone('UTC', h."timestamp") AS DATE) AS day, avg(h.avg_speed_kph)::DOUBLE AS avg_speed,
       avg(w.precip_mm_h)::DOUBLE AS avg_rain
FROM historical_speeds h JOIN weather w ON h.segment_id = w.nearest_segment_id
LEFT JOIN roads r ON h.segment_id = r.segment_id
GROUP BY 1
"""
SPEED_VOLUME_TIMELINE_SQL = """
SELECT h."timestamp", r.municipality, avg(h.avg_speed_kph)::DOUBLE AS avg_speed,
       avg(h.vehicle_count)::DOUBLE AS avg_vehicles
FROM historical_speeds h LEFT JOIN roads r ON h.segment_id = r.segment_id
LEFT JOIN weather w ON w.nearest_segment_id = h.segment_id
 AND date_trunc('hour', timezone('UTC', w."timestamp")) = date_trunc('hour', timezone('UTC', h."timestamp"))
GROUP BY h."timestamp", r.municipality
"""
DELIVERY_COST_ROWS_SQL = """
SELECT d.commodity, d.per_km_cost_rand AS cost_per_km, t.max_weight_tons
FROM deliveries d JOIN truck_profiles t ON d.truck_id = t.truck_id
LEFT JOIN assignments a ON a.delivery_id = d.delivery_id
"""
INCIDENT_TYPE_SHARE_SQL = """
WITH c AS (
  SELECT i.type, count(*)::BIGINT AS n
  FROM incidents i JOIN roads r ON i.affected_segment_id = r.segment_id
  LEFT JOIN historical_speeds h ON r.segment_id = h.segment_id
  WHERE i.type IS NOT NULL GROUP BY i.type)
SELECT type, n AS total, round(100.0 * n / sum(n) OVER (), 1)::DOUBLE AS pct FROM c
"""
