"""Session settings and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can
reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
it is read from the session and never replaced.  Only a local-mode session
with no such setting (a laptop or a test run) gets a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "eventlens",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the settings the library is tuned for.

    UTC session time, adaptive execution with partition coalescing and
    skew-join splitting, Arrow for pandas transfer, and no web UI.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one (registering it
    as the context's checkpoint folder if that is not done yet), else the
    context's checkpoint folder.  A local-mode session with neither gets a
    new private folder as its checkpoint folder; a cluster session with
    neither is an error, because a machine-local folder is not visible to
    other executors.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    registered = spark.sparkContext.getCheckpointDir()
    if current and not registered:
        spark.sparkContext.setCheckpointDir(current)
    current = current or registered
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="eventlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
