"""Session construction and the shared scratch area.

Jobs that write intermediate or stored tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be visible to all
executors, so the library never falls back to a machine-local temporary folder
on a cluster; only a ``local[...]`` session gets a private folder when the
setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "8g",
}


def build_session(app_name: str = "tarmac", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stored tables of this session.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session runs
    in local mode, a private folder is created and registered; on a cluster an
    unset value is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tarmac-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the scratch root for one run of a job."""
    path = f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def new_run_dir(base: str) -> str:
    """A fresh folder for one run under a caller's output folder (earlier runs stay untouched)."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
    return f"{base.rstrip('/')}/run-{now}-{uuid.uuid4().hex[:8]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Runs the jobs within under another value of one setting."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def materialize(df, path: str):
    """Write ``df`` as Parquet under ``path`` and read it back, cutting its lineage.

    One computation (a DataFrame checkpoint computes its plan twice) and the
    files live in the shared folder, so a lost executor loses nothing.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
