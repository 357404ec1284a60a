"""Placing incident events on the road network and turning them into incident rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import utc_text

# Description of each incident type, as the incident feed writes it.
DESCRIPTIONS = {
    "accident": "Two-vehicle collision reported by motorists",
    "roadwork": "Maintenance crew working on lane resurfacing",
    "closure": "Temporary closure due to local event",
    "hazard": "Debris on road — caution",
}
SOURCE_TAG = "simulator"


class EmptyRoadsError(ValueError):
    """Incidents cannot be placed without road segments."""


def require_roads(roads: DataFrame) -> None:
    if not roads.take(1):
        raise EmptyRoadsError("the roads table is empty")


def midpoint_columns(roads: DataFrame) -> DataFrame:
    """Segment midpoints: exact decimal means of the endpoints, rounded half away from zero."""
    def mid(a, b):
        return F.round((F.col(a) + F.col(b)) / 2, 6).cast("decimal(9,6)")
    return roads.select("segment_id", mid("from_lat", "to_lat").alias("mid_lat"),
                        mid("from_lon", "to_lon").alias("mid_lon"))


def segment_midpoints(roads: DataFrame) -> DataFrame:
    """Midpoint of every roads row; an empty roads table is an error."""
    require_roads(roads)
    return midpoint_columns(roads)


def incident_id(ts: str = "ts", event_id: str = "event_id") -> F.Column:
    """'INC-<UTC yyyyMMddHHmmss>-<event_id mod 10000, four digits>': a replayed event keeps its id."""
    return F.concat(F.lit("INC-"), utc_text(ts, "yyyyMMddHHmmss"), F.lit("-"),
                    F.lpad(F.pmod(F.col(event_id), F.lit(10000)).cast("string"), 4, "0"))


def enrich_incident_events(events: DataFrame, midpoints: DataFrame) -> DataFrame:
    """Incident rows from raw events.

    ``midpoints`` holds one row per segment (segment_id, mid_lat, mid_lon); an
    event on a NULL or unknown segment gets NULL coordinates.
    """
    descriptions = F.create_map(*[F.lit(x) for kv in DESCRIPTIONS.items() for x in kv])
    keep = [c for c in events.columns if c.startswith("__")]
    return (events.join(midpoints, "segment_id", "left")
            .select(incident_id().alias("incident_id"), F.col("ts").alias("timestamp"), "type",
                    "severity", F.col("mid_lat").alias("lat"), F.col("mid_lon").alias("lon"),
                    F.col("segment_id").alias("affected_segment_id"),
                    F.try_element_at(descriptions, F.col("type")).alias("description"),
                    F.lit(SOURCE_TAG).alias("source"), *keep))
