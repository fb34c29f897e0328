"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for all timestamp logic and
# adaptive execution so shuffle partition counts follow the data.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # An object that repeats a key is still JSON; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    Jobs that write intermediate tables, stream checkpoints or layer tables
    without an explicit destination put them below this folder, so on a
    cluster it must be storage every executor and the driver can reach. Only
    a local-mode session without the setting gets a fresh local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "before running jobs that write work tables"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aerowx-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
