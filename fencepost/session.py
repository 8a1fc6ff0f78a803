"""Session defaults and the shared work folder.

Jobs that write tables, models or streaming checkpoints place them under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that folder
must be shared storage (HDFS, S3, ...); it is read from the session and never
replaced.  Only when it is unset and Spark runs in local mode (tests, a laptop)
does :func:`work_root` pick a local folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "fencepost",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings every job here assumes.

    UTC session time (all feed times are UTC), adaptive execution with skew-join
    splitting, Arrow for pandas exchange, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, job outputs and saved models.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset, a local
    session gets a fresh folder of its own (and the setting is filled in);
    a cluster session raises, because a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running jobs on a cluster")
        root = tempfile.mkdtemp(prefix="fencepost-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Checkpoint ``df`` (eagerly) into the shared work folder.

    Cuts the plan's lineage so later stages and retries after a lost executor
    start from the written data rather than recomputing it.
    """
    work_root(df.sparkSession)
    return df.checkpoint()
