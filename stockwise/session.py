"""Spark session settings and the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall clock, AQE with skew-join splitting, Arrow batches.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "stockwise", shuffle_partitions: int = 8, **conf):
    """A session with the recommended settings (for local runs and tests)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting is used as it is.  When it is unset, a local session
    gets a fresh private folder; on a cluster that folder would exist on one
    machine only, so the call fails and asks for the setting.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _is_spark_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="stockwise-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def _is_spark_subdir(path: str) -> bool:
    # setCheckpointDir adds a random UUID folder below the configured root.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder; return the shared root."""
    return checkpoint_root(spark)


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job below the shared checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "stockwise", job, run_id or uuid.uuid4().hex)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result as Parquet below the shared folder and read it back.

    Cuts the lineage like a checkpoint, but stays columnar and compressed, and Spark plans with its real
    size: a small result is broadcast by Spark's own threshold, a large one is joined by a shuffle.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of each query run inside when that query ends, not when the driver collects garbage.

    For jobs of many stored steps, which never read an earlier step's shuffle again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)
