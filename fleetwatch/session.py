"""Session helpers: a tuned builder and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every fleetwatch run relies on or benefits from.  The session time
# zone must be UTC because all report text and day boundaries are UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Scans of the large fact tables split into 256 MB tasks, and adaptive
    # execution merges small shuffle partitions up to 128 MB: at 100 TB this
    # keeps a full scan near 400,000 tasks instead of 800,000.
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "fleetwatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings in ``RECOMMENDED_CONF``.

    ``master`` is left to ``spark-submit`` when None.  On a cluster, size
    ``shuffle_partitions`` so that one shuffle partition holds roughly
    100-200 MB of the largest fact table's shuffled rows (about 800,000 for
    a full shuffle of 100 TB).  Adaptive execution merges partitions that
    turn out small but never splits large ones, so the number is also used
    as the initial partition count that it coalesces from.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = (builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
                   .config("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                           str(shuffle_partitions)))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Make the session render and bucket times in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage (HDFS, object store).
    Only a local-mode session without the setting gets a private temporary
    folder, because there the executors share the machine's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running "
            "jobs that write intermediate tables or stream checkpoints")
    folder = tempfile.mkdtemp(prefix="fleetwatch-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/fleetwatch/{purpose}/{uuid.uuid4().hex}"


def as_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


__all__ = ["RECOMMENDED_CONF", "build_session", "pin_utc", "checkpoint_root",
           "scratch_path", "as_local_path", "is_local_path"]
