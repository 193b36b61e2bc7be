"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the package relies on.  Adaptive execution re-plans
# joins from measured shuffle sizes (a broadcast only happens when the built
# side is measured below spark.sql.adaptive.autoBroadcastJoinThreshold), splits
# skewed join partitions and coalesces small ones.  ANSI mode makes malformed
# numbers fail a job instead of turning into NULL.  All times are UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def make_session(master: str | None = None, app_name: str = "reelframe",
                 conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a SparkSession with the package defaults.

    ``conf`` entries override the defaults; on a cluster leave ``master`` unset
    so that ``spark-submit`` decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Settings the jobs' results depend on: dates are UTC calendar dates and
# malformed numbers must fail.  They are applied to any session a job runs in.
REQUIRED_SQL_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_session(app_name: str = "reelframe") -> SparkSession:
    """The session for ``spark-submit``: the cluster's settings (memory,
    partitions, checkpoint folder ...) stay as submitted; only the settings
    results depend on are enforced."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in REQUIRED_SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` and
    streaming jobs keep their progress below this folder, so it must be on
    storage every executor can reach.  It is read from the session.  Only a
    ``local`` session, whose executors all run on this machine, gets a fresh
    temporary folder when none is set; on a cluster an unset folder is an
    error.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path and sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="reelframe-checkpoints-")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the checkpoint root for one run's state."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
