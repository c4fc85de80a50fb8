"""Session helpers: building a session for command-line runs and finding shared scratch space."""

from __future__ import annotations

import gc
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "marquee", shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it has to be storage every executor can reach).  Only a
    local-mode session without the setting gets a fresh folder of its own; the context keeps it,
    so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at shared storage before running iterative jobs"
            )
        root = tempfile.mkdtemp(prefix="marquee-ckpt-")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def parallelism(spark: SparkSession) -> int:
    """Number of tasks that can run at once: the default parallelism, else the shuffle width."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for an intermediate table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def release_unused(spark: SparkSession) -> None:
    """Free the disk of shuffles and checkpoints that no table refers to any more.

    Spark deletes them once the driver collects its garbage, which a driver with little to do puts
    off for up to half an hour.  Worth a call before a step that fills much disk itself.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def cut_lineage(df):
    """Materialize ``df`` to reliable storage and return a DataFrame reading it back.

    Used before loops and multi-use intermediates so a lost executor recomputes from the
    checkpoint instead of the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
