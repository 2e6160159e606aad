"""Spark session settings and the shared work folder of a job run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from storepulse.config import AS_OF_CONF, DEFAULT

# Settings every storepulse job relies on: UTC wall clock, adaptive execution
# (runtime join selection, partition coalescing, skew splitting) and runtime
# bloom filters that shrink the big side of selective joins before the shuffle.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def partition_settings(input_bytes: int, target_bytes: int = 128 * 1024 * 1024,
                       max_partitions: int = 30_000) -> dict[str, str]:
    """Scan and shuffle sizing for an expected input size.

    Scans split files into ``target_bytes`` pieces. Shuffles start with one
    partition per ``target_bytes`` of input, at least 200 and at most
    ``max_partitions``, which a caller may raise: the jobs project few columns and combine map-side, so
    shuffled bytes stay well below the input, and a higher reducer count would
    only grow the map-output metadata (map tasks times reducers). Adaptive
    execution then coalesces partitions to ``target_bytes`` after each stage and
    splits skewed join partitions.
    """
    partitions = min(max_partitions, max(200, -(-int(input_bytes) // target_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_bytes),
    }


def build_session(master: str = "local[*]", app_name: str = "storepulse",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """A session configured for the storepulse jobs, with the web UI off.

    ``input_bytes`` (the expected size of the tables a job reads) sizes scan and
    shuffle partitions through ``partition_settings``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if input_bytes:
        conf.update(partition_settings(input_bytes))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (UTC above all)."""
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.isModifiable(key):
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or the directory set on the context). Only when
    neither is set, as in a local test session, a fresh folder is made and set.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = sc.getCheckpointDir()
        except Exception:
            root = None
    if not root and not sc.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not root:
        root = tempfile.mkdtemp(prefix="storepulse-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder path no earlier run used, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/storepulse-{purpose}-{uuid.uuid4().hex[:12]}"


def as_of_value(spark: SparkSession, as_of: str | None = None) -> str:
    """The reporting instant: the argument, else the session setting, else the default."""
    if as_of:
        return str(as_of)
    return spark.conf.get(AS_OF_CONF, None) or DEFAULT.default_as_of
