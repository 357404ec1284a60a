"""Loading feeds into stored tables: cast, check, keep the first row per key, insert if absent.

A load is validated in one aggregate pass before anything is written, so a bad
value fails the load with nothing stored.  The first row per key is chosen with
``min_by`` over the input-order column, so one row per key and task is
shuffled, not every repeat.  New keys are found with an anti join against the
stored keys, which makes every load idempotent: a rerun adds nothing and a
rerun after a stop completes the load.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarmac import schemas
from tarmac.functions.columns import utc_date
from tarmac.functions.routes import route_parts
from tarmac.schemas import column_names
from tarmac.session import materialize, new_work_dir
from tarmac.sources import versions
from tarmac.sources.feeds import ORDER, ROAD_ALIASES, read_feed

PARTITION_COLUMN = "day"
CHECK_PREFIX = "__bad_"
# What one task of a load sorts: rows of a shuffle, and the part of a file it reads.
ROWS_PER_TASK = 1_000_000
SPLIT_SIZE = "16m"


class LoadError(ValueError):
    """A feed broke its types, labels or route rule; nothing was written."""

    def __init__(self, table: str, problems: Mapping[str, int]):
        self.table = table
        self.problems = dict(problems)
        detail = ", ".join(f"{k}: {v} rows" for k, v in self.problems.items())
        super().__init__(f"{table}: {detail}")


@dataclass(frozen=True)
class TableSpec:
    """How one table loads: schema, key, checked label column, date partitioning."""
    name: str
    ddl: str
    keys: tuple[str, ...]
    label_column: str | None = None
    default_labels: tuple[str, ...] | None = None
    # Timestamp column whose UTC date partitions the stored table; the key must
    # determine that date, because the insert-if-absent join reads only the
    # stored days present in the new rows.
    partition_by_date_of: str | None = None
    by_header: bool = False
    aliases: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    route_column: str | None = None


SPECS = {
    "roads": TableSpec("roads", schemas.ROADS, ("segment_id",), "road_type",
                       by_header=True, aliases=ROAD_ALIASES),
    "historical_speeds": TableSpec("historical_speeds", schemas.HISTORICAL_SPEEDS,
                                   ("segment_id", "timestamp"), partition_by_date_of="timestamp"),
    "incidents": TableSpec("incidents", schemas.INCIDENTS, ("incident_id",), "type",
                           default_labels=schemas.INCIDENT_TYPES),
    "weather": TableSpec("weather", schemas.WEATHER, ("station_id", "timestamp"), "wx_condition",
                         partition_by_date_of="timestamp"),
    "truck_profiles": TableSpec("truck_profiles", schemas.TRUCK_PROFILES, ("truck_id",)),
    "deliveries": TableSpec("deliveries", schemas.DELIVERIES, ("delivery_id",), "priority"),
    "assignments": TableSpec("assignments", schemas.ASSIGNMENTS, ("assignment_id",), "status",
                             route_column="route_segments"),
}

# Parents before children.
LOAD_ORDER = ("roads", "historical_speeds", "incidents", "weather", "truck_profiles",
              "deliveries", "assignments")


def _ddl_type(ddl: str, name: str) -> str:
    for part in _split_top(ddl):
        col, typ = part.strip().split(None, 1)
        if col == name:
            return typ
    raise KeyError(name)


def _split_top(ddl: str) -> list[str]:
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(ddl + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(ddl[start:i])
            start = i + 1
    return parts


def cast_columns(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, dict[str, str]]:
    """Cast the feed to the table's types.

    Text columns turn empty strings into NULL and are cast with ``try_cast``;
    a value that is present but does not cast is a violation.  Returns the
    typed frame, which carries one boolean "bad row" column per check, and a
    map from check description to that column's name.
    """
    checks: dict[str, Column] = {}
    cols = []
    for name in column_names(spec.ddl):
        target = _ddl_type(spec.ddl, name)
        src = F.col(f"`{name}`")
        if name == spec.route_column:
            route, rejected = route_parts(src)
            checks[f"{name} (route rule)"] = rejected
            cols.append(route.alias(name))
            continue
        is_text = isinstance(df.schema[name].dataType, StringType)
        if is_text and target != "string":
            cleaned = F.nullif(src, F.lit(""))
            if target == "timestamp":
                cleaned = F.regexp_replace(cleaned, r"^(\d{4}-\d{2}-\d{2})[ T]", "$1T")
            typed = cleaned.try_cast(target)
            checks[f"{name} ({target})"] = cleaned.isNotNull() & typed.isNull()
        elif df.schema[name].dataType.simpleString() == target.replace(" ", ""):
            typed = src
        else:
            typed = src.try_cast(target)
            checks[f"{name} ({target})"] = src.isNotNull() & typed.isNull()
        cols.append(typed.alias(name))
    names = {desc: f"{CHECK_PREFIX}{i}" for i, desc in enumerate(checks)}
    flags = [checks[d].alias(n) for d, n in names.items()]
    return df.select(*cols, *flags, ORDER), names


def label_check(typed: DataFrame, spec: TableSpec, labels: Sequence[str] | None,
                checks: dict[str, str]) -> DataFrame:
    """Add a check that the label column holds NULL or one of the allowed labels."""
    allowed = labels if labels is not None else spec.default_labels
    if spec.label_column is None or not allowed:
        return typed
    c = F.col(spec.label_column)
    name = f"{CHECK_PREFIX}{len(checks)}"
    checks[f"{spec.label_column} (labels)"] = name
    return typed.withColumn(name, c.isNotNull() & ~c.isin(list(allowed)))


ROWS_CHECK = "rows read"


def violation_counts(df: DataFrame, spec: TableSpec, checks: Mapping[str, str]) -> DataFrame:
    """One aggregate pass: rows (table, check, n) with the row count and every violation count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.when(F.col(col), 1)).alias(col) for col in checks.values()]
    entries = [F.struct(F.lit(ROWS_CHECK).alias("check"), F.col("__rows").alias("n"))]
    entries += [F.struct(F.lit(desc).alias("check"), F.col(col).alias("n")) for desc, col in checks.items()]
    return (df.agg(*aggs).select(F.explode(F.array(*entries)).alias("e"))
            .select(F.lit(spec.name).alias("table"), "e.check", "e.n"))


def _outcomes(counts: DataFrame) -> dict[str, tuple[int, dict[str, int]]]:
    """Collect the few count rows: per table, rows read and the non-zero violations."""
    out: dict[str, tuple[int, dict[str, int]]] = {}
    for r in counts.collect():
        rows, problems = out.get(r["table"], (0, {}))
        if r["check"] == ROWS_CHECK:
            rows = r["n"]
        elif r["n"]:
            problems = {**problems, r["check"]: r["n"]}
        out[r["table"]] = (rows, problems)
    return out


def validate(df: DataFrame, spec: TableSpec, checks: Mapping[str, str]) -> int:
    """Count feed rows and every violation in one pass; raise :class:`LoadError` on any."""
    rows, problems = _outcomes(violation_counts(df, spec, checks))[spec.name]
    if problems:
        raise LoadError(spec.name, problems)
    return rows


def without_checks(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(CHECK_PREFIX)])


@contextmanager
def sized_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Splits files and shuffles of a load of ``rows`` rows finely enough that a task's memory doesn't grow with it."""
    shuffles, splits = "spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes"
    before = {key: spark.conf.get(key) for key in (shuffles, splits)}
    spark.conf.set(shuffles, str(max(int(before[shuffles]), -(-rows // ROWS_PER_TASK))))
    spark.conf.set(splits, SPLIT_SIZE)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = ORDER) -> DataFrame:
    """The first row in input order for every key, all its values unchanged."""
    values = [c for c in df.columns if c != order]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*values), F.col(order)).alias("__row"))
    return picked.select("__row.*")


def _with_partition(df: DataFrame, spec: TableSpec) -> DataFrame:
    if spec.partition_by_date_of:
        return df.withColumn(PARTITION_COLUMN, utc_date(spec.partition_by_date_of))
    return df


def stored_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table holds any data file, also one of a load that was stopped before its end."""
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/{files}")) or ())
               for files in ("part-*", f"{PARTITION_COLUMN}=*/part-*"))


def read_stored(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """The stored table with its declared columns."""
    return spark.read.parquet(path).select(*column_names(spec.ddl))


def _append(rows: DataFrame, path: str, spec: TableSpec) -> int:
    """Append rows and return their number, counted as they are written."""
    added = Observation()
    writer = rows.observe(added, F.count(F.lit(1)).alias("n")).write.mode("append")
    if spec.partition_by_date_of:
        writer = writer.partitionBy(PARTITION_COLUMN)
    writer.parquet(path)
    return added.get["n"]


def _unseen(rows: DataFrame, stored: DataFrame | None, spec: TableSpec) -> DataFrame:
    """The rows whose key isn't stored, ready to be appended.

    Date-partitioned tables include the partition column in the anti join and
    read only the stored days present in the new rows (a short list of
    calendar days), so a load or micro-batch never scans the whole history.
    """
    rows = _with_partition(rows, spec)
    keys = list(spec.keys)
    if stored is not None:
        join_keys = keys
        if spec.partition_by_date_of:
            join_keys = keys + [PARTITION_COLUMN]
            days = [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]
            stored = stored.where(F.col(PARTITION_COLUMN).isin(days))
        rows = rows.join(stored.select(*join_keys), join_keys, "left_anti")
    return rows.repartitionByRange(PARTITION_COLUMN, *keys) if spec.partition_by_date_of else rows


def insert_if_absent(spark: SparkSession, rows: DataFrame, path: str, spec: TableSpec) -> int:
    """Append the rows whose key is not stored yet; return how many were added."""
    stored = spark.read.parquet(path) if stored_exists(spark, path) else None
    return _append(_unseen(rows, stored, spec), path, spec)


def add_unseen(spark: SparkSession, rows: DataFrame, folder: str, files: versions.Files, spec: TableSpec) -> int:
    """Write the rows whose key no file of the version has, and add their folder to ``files``; return their number.

    Nothing changes for readers until ``files`` is published.
    """
    path = versions.new_files(spec.name)
    stored = versions.read(spark, folder, files, spec.name, spec.ddl) if files.get(spec.name) else None
    added = _append(_unseen(rows, stored, spec), f"{folder}/{path}", spec)
    if added:
        files[spec.name] = [*files.get(spec.name, ()), path]
    return added


def append_rows(spark: SparkSession, rows: DataFrame, path: str, spec: TableSpec) -> int:
    """Plain append with no key check; returns the number of rows appended."""
    return _append(_with_partition(rows, spec), path, spec)


@dataclass
class PreparedFeed:
    spec: TableSpec
    rows_read: int
    typed: DataFrame


def _typed_feed(spark: SparkSession, table: str, feed_path: str,
                labels: Sequence[str] | None) -> tuple[TableSpec, DataFrame, dict[str, str]]:
    spec = SPECS[table]
    raw = read_feed(spark, feed_path, schemas.ASSIGNMENTS_RAW if table == "assignments" else spec.ddl,
                    by_header=spec.by_header, aliases=spec.aliases)
    typed, checks = cast_columns(raw, spec)
    typed = label_check(typed, spec, labels, checks)
    return spec, typed, checks


def prepare_feed(spark: SparkSession, table: str, feed_path: str,
                 labels: Sequence[str] | None = None) -> PreparedFeed:
    """Read, cast and validate one feed (raises :class:`LoadError`); nothing is written."""
    spec, typed, checks = _typed_feed(spark, table, feed_path, labels)
    rows_read = validate(typed, spec, checks)
    return PreparedFeed(spec, rows_read, without_checks(typed))


def load_table(spark: SparkSession, table: str, feed_path: str, target_path: str,
               labels: Sequence[str] | None = None) -> int:
    """Load one feed into its stored table, first row per key, insert if absent."""
    feed = prepare_feed(spark, table, feed_path, labels)
    with sized_tasks(spark, feed.rows_read):
        return insert_if_absent(spark, first_per_key(feed.typed, feed.spec.keys), target_path, feed.spec)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def find_feed(spark: SparkSession, folder: str, table: str) -> str | None:
    """The feed file for a table in a dataset folder: ``<table>.parquet`` or ``<table>.csv``."""
    for ext in ("parquet", "csv"):
        path = f"{folder.rstrip('/')}/{table}.{ext}"
        if path_exists(spark, path):
            return path
    return None


def load_dataset(spark: SparkSession, folder: str, warehouse: str,
                 labels: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Load the seven feeds parents first, all tables or none.

    Every present feed is read and checked in full before any file is written.  All new rows are then
    written aside and published together as the warehouse's next version, which :class:`StoredDataset`
    reads.  A load that stops earlier changes nothing, and running it again completes it.  Returns one row
    per table: status ('loaded', 'missing', 'failed' or 'not written'), rows read and rows added.
    """
    labels, warehouse = labels or {}, warehouse.rstrip("/")
    report: dict[str, list] = {}
    feeds: dict[str, PreparedFeed] = {}
    folder_ok = path_exists(spark, folder)
    for table in LOAD_ORDER:
        path = find_feed(spark, folder, table) if folder_ok else None
        if path is None:
            report[table] = ["missing", 0, 0]
            continue
        try:
            spec, typed, checks = _typed_feed(spark, table, path, labels.get(table))
            if path.endswith(".csv"):  # text is parsed in full once: a count alone would skip malformed rows
                typed = materialize(typed, new_work_dir(spark, "load") + f"/{table}")
            rows, problems = _outcomes(violation_counts(typed, spec, checks))[table]
            feeds[table] = PreparedFeed(spec, rows, without_checks(typed))
            report[table] = ["failed" if problems else "loaded", rows, 0]
        except (PySparkException, Py4JJavaError):  # a malformed row or header
            report[table] = ["failed", 0, 0]
    if any(status == "failed" for status, _, _ in report.values()):
        for entry in report.values():
            entry[0] = "not written" if entry[0] == "loaded" else entry[0]
    elif feeds:
        version, files = versions.current(spark, warehouse)
        for table, feed in feeds.items():
            rows = first_per_key(feed.typed, feed.spec.keys)
            with sized_tasks(spark, feed.rows_read):
                report[table][2] = add_unseen(spark, rows, warehouse, files, feed.spec)
        versions.publish(spark, warehouse, version, files)
    rows = [(t, *report[t]) for t in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, status string, rows_read bigint, rows_added bigint")


class StoredDataset:
    """The tables of a warehouse as one version has them: ``StoredDataset(spark, warehouse).roads``."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark, self.warehouse = spark, warehouse.rstrip("/")
        self.version, self.files = versions.current(spark, self.warehouse)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SPECS:
            raise AttributeError(name)
        ddl = SPECS[name].ddl
        return versions.read(self.spark, self.warehouse, self.files, name, ddl).select(*column_names(ddl))
