"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Where a local session without a checkpoint setting keeps its work folder.
LOCAL_WORK_KEY = "loanlens.local.workDir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's ``spark.checkpoint.dir``. Only a local-mode session
    without that setting gets a fresh folder under the system temp folder
    (Spark does not allow setting ``spark.checkpoint.dir`` after start, so
    the folder is recorded under the library's own key); a cluster session
    must name a shared folder.
    """
    sc = spark.sparkContext
    configured = (
        spark.conf.get(CHECKPOINT_KEY, None)
        or sc.getConf().get(CHECKPOINT_KEY, None)
        or spark.conf.get(LOCAL_WORK_KEY, None)
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="loanlens-")
        spark.conf.set(LOCAL_WORK_KEY, configured)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, uniquely named folder for one run's outputs inside the work folder."""
    return os.path.join(work_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


# Settings the jobs are designed for: adaptive execution (partition
# coalescing, skew-join splitting, runtime broadcast) and no web UI.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(app: str = "loanlens", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings, for trying the jobs out."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(partitions))
    builder = builder.config("spark.driver.memory", "8g")
    return builder.getOrCreate()
