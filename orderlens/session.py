"""Session helpers: where a job may keep its intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since a machine-local folder would not
    be visible to other executors. In local mode (tests, notebooks) with no setting, a
    private folder is registered as the checkpoint folder and used.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
    return sc.getCheckpointDir().rstrip("/")


# Version of the stored layout of incremental jobs (streams, upsert). Bumped when that
# layout changes, so a job never resumes from state written in an older layout.
STATE_LAYOUT = "layout-4"


def state_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for an incremental job's stored state and outputs (versioned layout)."""
    return work_dir(spark, STATE_LAYOUT, *parts)


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared folder for a job's own output."""
    return "/".join([shared_dir(spark), "orderlens", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below :func:`work_dir`, one per run."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through Hadoop's file system so any scheme works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def stage(df, name: str):
    """Write ``df`` as a Parquet table below the shared folder and return it read back.

    Cuts the lineage at a stage boundary: later steps (and recomputation after a lost
    executor) start from the written files instead of re-running the plan. One job,
    unlike an eager RDD checkpoint, which computes the plan once for the action and again
    to write its files.
    """
    path = fresh_dir(df.sparkSession, "stages", name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
