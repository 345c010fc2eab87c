"""Spark session settings the library relies on, and its shared work folders."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that the jobs are tuned for. Adaptive execution coalesces small
# shuffles down to the advisory size, splits skewed join partitions and
# re-plans joins at runtime, so one setting serves small and very large
# inputs. Stream state lives in RocksDB rather than on the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trailmark", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; existing settings of `conf` win."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as `spark.checkpoint.dir` names it.

    Jobs that keep state or write intermediate tables do so below it, so the
    next application finds them again. A session that names no folder but has
    had one set on its context uses that one. A machine-local folder is no
    place for state on a cluster, so there is no default.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_folder(spark: SparkSession, job: str, folder: str | None = None) -> str:
    """A fresh folder for one run of `job`: `folder` if given, else below the checkpoint root."""
    if folder:
        return folder
    return os.path.join(checkpoint_root(spark), "trailmark", job, uuid.uuid4().hex)


def run_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable output folder for `job` over `source` below the shared checkpoint root.

    The same source always maps to the same folder, so a rerun replaces its
    earlier output instead of piling up copies.
    """
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "trailmark", job, tag)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet, replacing an earlier one, and continue from the written copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def written_once(df: DataFrame, job: str) -> DataFrame:
    """`df`, computed once into a fresh table of the shared folder and read back.

    For steps that read it more than once and need the same rows in the same
    partitions each time, whatever the session's settings.
    """
    path = work_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
