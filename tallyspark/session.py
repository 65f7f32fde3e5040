"""Session helpers: building a session and finding shared scratch space."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: exact decimal arithmetic with ANSI errors,
# UTC for timestamps, and adaptive execution for runtime re-planning
# (coalescing small shuffles, splitting skewed join partitions, switching
# joins to broadcast once the real size of a side is known).
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tallyspark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Jobs cut long lineages and stage their outputs there, so the folder must
    be on storage every executor can reach.  It comes from the session
    (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``).  Only a
    session on one machine may go without: it gets ``_checkpoints`` under its
    warehouse folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tallyspark-{name}-{uuid.uuid4().hex}"
