"""Session helpers: UTC pinning and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def pin_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every timestamp in the dataset is a UTC instant. The library's own time
    arithmetic does not depend on the session zone, but formatting, CSV output
    and Python conversion of results do, so jobs pin it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            return jdir.get()
    except Exception:
        return None
    return None


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Jobs write intermediate tables, checkpoints and outputs below it. On a
    cluster the setting must name shared storage. Only a local-mode session
    without the setting gets a fresh private folder, which is then also made
    the checkpoint folder (``setCheckpointDir``) so later calls agree.
    """
    value = _configured_dir(spark)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    path = tempfile.mkdtemp(prefix="heliogrid-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder below the shared folder for one job's tables.

    With ``fresh=True`` the folder gets a unique suffix so a run never sees
    state left by another run.
    """
    base = shared_dir(spark)
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{base}/heliogrid/{leaf}"


def output_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Stable folder for the output ``name`` of a job run over ``data_dir``.

    Re-running over the same input replaces the same folder; different inputs
    never share one.
    """
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{shared_dir(spark)}/heliogrid/{name}-{tag}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a small result once to a fresh table below the shared folder and
    read it back, cutting its lineage: several actions on it (writing,
    inspecting, model fitting) then neither recompute its plan nor depend on
    an executor that held it. (An eager ``checkpoint`` would run the plan
    twice, once to count and once to save.)"""
    path = job_dir(df.sparkSession, "materialized", fresh=True)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))
