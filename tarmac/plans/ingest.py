"""Load jobs: each loads one feed of a dataset folder into a fresh stored table.

The stored tables live under the session's shared scratch folder; each call
uses a new warehouse folder, so the result is the table a first load stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.routes import route_parts
from tarmac.operators import ingest as ops
from tarmac.session import new_work_dir
from tarmac.sources.tables import Tables, table_path


def load_one(spark: SparkSession, folder: str, table: str, warehouse: str | None = None) -> DataFrame:
    """Load ``<folder>/<table>`` into ``<warehouse>/<table>`` and return the stored table."""
    warehouse = warehouse or new_work_dir(spark, "warehouse")
    feed = ops.find_feed(spark, folder, table) or table_path(folder, table)
    target = f"{warehouse}/{table}"
    ops.load_table(spark, table, feed, target)
    return ops.read_stored(spark, target, ops.SPECS[table])


def load_roads(spark: SparkSession, folder: str) -> DataFrame:
    """Load the roads feed into a fresh stored table: first row per segment, header aliases."""
    return load_one(spark, folder, "roads")


def load_historical_speeds(spark: SparkSession, folder: str) -> DataFrame:
    """Load speed readings: one row per (segment, timestamp), stored by UTC day."""
    return load_one(spark, folder, "historical_speeds")


def load_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Load incidents: one row per incident id, incident type checked against its labels."""
    return load_one(spark, folder, "incidents")


def load_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Load weather observations: one row per (station, timestamp), stored by UTC day."""
    return load_one(spark, folder, "weather")


def load_truck_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Load truck profiles: one row per truck, first row wins."""
    return load_one(spark, folder, "truck_profiles")


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load deliveries: one row per delivery, first row wins."""
    return load_one(spark, folder, "deliveries")


def load_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Load route assignments: one row per assignment, route text turned into a list."""
    return load_one(spark, folder, "assignments")


def load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Load all seven feeds of ``folder`` into a fresh warehouse as one unit."""
    return ops.load_dataset(spark, folder, new_work_dir(spark, "warehouse"))


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Append the incidents feed to an empty stored table with no key check."""
    spec = ops.SPECS["incidents"]
    target = f"{new_work_dir(spark, 'warehouse')}/incidents"
    feed = ops.prepare_feed(spark, "incidents", table_path(folder, "incidents"))
    ops.append_rows(spark, feed.typed.drop(ops.ORDER), target, spec)
    return ops.read_stored(spark, target, spec)


def normalize_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Each assignment's route list, or NULL and rejected=true for text the rule rejects."""
    route, rejected = route_parts("route_segments")
    return Tables(spark, folder).assignments.select("assignment_id", route.alias("route"),
                                                    rejected.alias("rejected"))
