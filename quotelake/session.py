"""Session helpers: a builder for local runs and the shared work folder.

Jobs that write tables (bronze, gold, stream checkpoints) put them under the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared by
all executors, so written tables survive the loss of any executor.  A
machine-local folder is only created when the session runs in local mode and
no checkpoint folder is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "quotelake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    Adaptive execution is on so that joins switch to broadcast only when the
    measured side is small and skewed shuffle partitions are split at run time.
    Checkpoint files are removed once nothing refers to them.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint root, making the context use it.

    On a cluster the folder must be configured; in local mode a fresh
    temporary folder is created when none is set.
    """
    sc = spark.sparkContext
    root = _checkpoint_root(spark)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="quotelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/quotelake/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")
