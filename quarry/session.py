"""Session construction and shared working folders.

Jobs that write intermediate or output datasets place them under the folder named by the
session's ``spark.checkpoint.dir`` setting, which on a cluster points at shared storage.
Only a local session without that setting (a laptop or a test run) gets a local folder,
recorded in the session so that later calls see the same root. On a cluster the setting is
required, as executors could not see each other's local files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings these jobs rely on.

    Adaptive execution re-plans joins and coalesces partitions at run time, skew-join
    splitting guards the hot keys the shop data carries, and times are UTC so that day
    boundaries do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, as in local
    tests, a fresh local folder is created once and recorded in the session. Raises
    RuntimeError if it is unset on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        require_local(spark.sparkContext.master)
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.conf.set(CHECKPOINT_KEY, root)
    spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def require_local(master: str) -> None:
    """Raise unless all tasks of ``master`` run on this machine."""
    if not master.split("[")[0] == "local":
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all executors of {master} share")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
