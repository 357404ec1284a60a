"""Stored tables: one Parquet dataset per table inside a folder, or a JDBC database.

Parquet is the default store: scans prune columns and push filters, and the
date-partitioned tables prune days.  JDBC reads split a numeric or date column
into ranges so the database is read by many tasks at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def write_table(df: DataFrame, folder: str, name: str, mode: str = "errorifexists",
                partition_by: Iterable[str] = ()) -> None:
    """Write a table into the folder as ``<name>.parquet``.

    The default mode refuses to replace an existing table; pass ``append`` to
    add rows.
    """
    writer = df.write.mode(mode)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(table_path(folder, name))


def register_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> None:
    """Expose stored tables as temporary views, so ``spark.sql`` can query them by name."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partition_column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a database table; with a partition column, in ``num_partitions`` parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
               mode: str = "append", batch_size: int = 10_000) -> None:
    """Append (or otherwise write) a DataFrame to a database table in batches, one connection per task."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


class Tables:
    """Lazy accessor: ``Tables(spark, folder).roads`` reads ``roads.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
