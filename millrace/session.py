"""Session construction and shared working folders.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` so that any executor can read them
back after a failure.  Only a local session without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpointed intermediates are compressed like shuffle files.
    "spark.checkpoint.compress": "true",
    # They are deleted once no frame refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "millrace", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job here relies on (UTC zone, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  A local session without one gets a fresh temporary folder;
    a cluster session without one is an error, because a machine-local
    folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="millrace-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and return it with a cut lineage.

    Spark SQL evaluates a frame again for every branch that reads it (a
    per-bucket summary joined back to its own rows, say), and such reuse
    nests.  A frame that several branches read after expensive work
    (shuffles, sorts, windows) is checkpointed instead: written once to
    ``spark.checkpoint.dir`` (reliable storage, so a lost executor costs
    nothing), with its partitioning kept for the joins that follow.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
