"""Tables that change together.

Their files are written aside, and then one small file that names them all is put in place under the
next number.  Readers take the newest number, so they see all tables of a change or none, also if the
writer stops in between.  Files that no version names are never read.  A folder has one writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

Files = dict[str, list[str]]


def file_system(spark: SparkSession, path: str):
    """The file system of ``path``, and a function that makes its paths."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def current(spark: SparkSession, folder: str) -> tuple[int, Files]:
    """The newest version's number and, for each table, its folders below ``folder``; 0 and none at first."""
    fs, make = file_system(spark, folder)
    names = [f.getPath().getName() for f in fs.globStatus(make(f"{folder}/_versions/[0-9]*")) or ()]
    if not names:
        return 0, {}
    text = spark.read.text(f"{folder}/_versions/{max(names)}", wholetext=True).first()[0]
    return int(max(names)), json.loads(text)


def publish(spark: SparkSession, folder: str, after: int, files: Files) -> int:
    """Make ``files`` the version that follows ``after``; fails if another writer was faster."""
    fs, make = file_system(spark, folder)
    draft, target = make(f"{folder}/_versions/draft-{uuid.uuid4().hex}"), make(f"{folder}/_versions/{after + 1:012}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(files).encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise RuntimeError(f"{folder} changed meanwhile: version {after + 1} exists")
    return after + 1


def new_files(table: str) -> str:
    """A new folder for rows of a table, which readers see as a partition."""
    return f"{table}/load=v{uuid.uuid4().hex}"


def read(spark: SparkSession, folder: str, files: Files, table: str, ddl: str) -> DataFrame:
    """A table of a version with its declared columns and those its folders are partitioned by; no rows if it has no files."""
    paths = [f"{folder}/{path}" for path in files.get(table, ())]
    return spark.read.schema(ddl).option("basePath", f"{folder}/{table}").parquet(*paths) if paths else spark.createDataFrame([], ddl)
