"""Session helpers: building a session and locating shared storage for intermediate tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.riskbeam.output.dir"


def build_session(master: str = "local[*]", app: str = "riskbeam", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs rely on: UTC time, adaptive execution, no web UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present: intermediate tables have to survive the loss of an
    executor, so they never go to a machine-local folder. A local-mode session without the setting
    gets a fresh private folder so that single-machine runs work out of the box.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="riskbeam-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir() or path


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the output root.

    The root is ``spark.riskbeam.output.dir`` when set, otherwise a folder beside the checkpoints.
    Each run gets its own folder, so a run never overwrites or removes another run's files.
    """
    return os.path.join(_output_root(spark), job, uuid.uuid4().hex[:12])


def lasting_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder that all runs over the same tables share, for logs that outlast a run."""
    return os.path.join(_output_root(spark), name, hashlib.sha256(tables_dir.encode()).hexdigest()[:12])


def _output_root(spark: SparkSession) -> str:
    return spark.conf.get(OUTPUT_CONF, None) or os.path.join(checkpoint_dir(spark), "outputs")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in whichever store the path names."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)
