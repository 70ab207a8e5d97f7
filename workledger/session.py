"""Session helpers.

The library never forces a master or cluster settings; it only fills in
what a job needs when the caller left it unset (time zone, adaptive
execution) and resolves shared folders from the session configuration.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for timestamp-to-date conversion,
# ANSI arithmetic so that overflow raises instead of wrapping, and adaptive
# execution for runtime join selection, partition coalescing and skew splits.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def ensure_defaults(spark: SparkSession) -> SparkSession:
    """Apply DEFAULTS where the session has no explicit value; the time zone is always UTC."""
    for key, value in DEFAULTS.items():
        if key == "spark.sql.session.timeZone":
            spark.conf.set(key, value)
            continue
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def local_session(app: str = "workledger", cores: int = 8, **conf: str) -> SparkSession:
    """A local session for tests and timing runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder for published versions and stream checkpoints.

    Uses ``workledger.root`` when set, else the cluster's
    ``spark.checkpoint.dir`` (a shared folder on a cluster), else, in local
    sessions only, the SQL warehouse folder.
    """
    root = spark.conf.get("workledger.root", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir or workledger.root to a folder that all machines share")
        root = spark.conf.get("spark.sql.warehouse.dir", None) or "spark-warehouse"
        if root.startswith("file:"):
            root = root[len("file:"):]
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a shared folder to go to.

    A cluster names its own ``spark.checkpoint.dir``; it is only set here
    when it is missing, as in local runs.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(shared_root(spark), "checkpoints", uuid.uuid4().hex)
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where several outputs derive from one expensive result; the
    checkpoint goes to the shared checkpoint folder, so a lost executor
    does not force recomputing the whole plan.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
