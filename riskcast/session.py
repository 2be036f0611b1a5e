"""Session settings and the shared work folder of a job.

Jobs read their scratch location from the session: the folder named by
``spark.checkpoint.dir`` (shared storage on a cluster). Only when it is unset,
as in a default installation, does ``ensure_checkpoint_dir`` choose one; the
option itself cannot be set on a running session.
"""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions; a
# dimension is broadcast only when its measured size is below the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(app_name: str = "riskcast", cores: int | str = "*",
                  shuffle_partitions: int = 8, extra: dict | None = None,
                  checkpoint_fallback: str | None = None) -> SparkSession:
    """A local session for development and tests (no web UI).

    A checkpoint folder configured for the installation is kept; only when
    none is set does the session get ``checkpoint_fallback`` (or the
    warehouse-based default of ``ensure_checkpoint_dir``).
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_fallback and not checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_fallback)
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return jdir.get() if jdir.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only when unset."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(_fallback_folder(spark))
    return checkpoint_dir(spark)


def _fallback_folder(spark: SparkSession) -> str:
    """A folder all executors share: the user's home on the cluster's default file
    system, or the session's warehouse where that file system is the local disk."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    home = jvm.org.apache.hadoop.fs.FileSystem.get(conf).getHomeDirectory().toString()
    if home.startswith("file:"):
        home = spark.conf.get("spark.sql.warehouse.dir")
    return f"{home.rstrip('/')}/_riskcast_checkpoints"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """The name of a fresh folder for one job run below the session's checkpoint
    folder; whoever writes to it creates it."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_work_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """A folder as ``new_work_dir`` names it, for what is read within the block only: it goes when the block ends."""
    path = new_work_dir(spark, label)
    try:
        yield path
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def release_finished(spark: SparkSession) -> None:
    """Let go of the shuffle files and broadcasts of finished steps.

    Spark removes them once the driver's JVM has found that no plan refers to them any more, which it
    looks for only when its memory runs short; a job of many small steps fills disks before that.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
