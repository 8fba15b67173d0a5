"""Session-level settings the library relies on: the shared work folder.

Intermediate tables (numbered rows, stored stars, stage outputs) go under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that folder
must be shared storage; the library only creates a private local folder when
the setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DEFAULT: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, read from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on shared storage "
            "so intermediate tables survive executor loss"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_DEFAULT:
        _LOCAL_DEFAULT[key] = tempfile.mkdtemp(prefix="starmart-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DEFAULT[key])
    return _LOCAL_DEFAULT[key]


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the work root for one intermediate result."""
    return f"{work_root(spark)}/starmart/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the library made in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


# Settings the jobs are designed around on a large cluster.  Adaptive execution
# re-plans each shuffle from its measured size: it merges small partitions,
# splits skewed join partitions and turns a join into a broadcast only when the
# measured side is small.  File splits and the target shuffle partition size
# keep every task's input within executor memory at any input size.
SCALE_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.shuffle.partitions": "4000",
}


def apply_scale_settings(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Set ``SCALE_SETTINGS`` (with ``overrides``) on a running session, keeping values already set.

    A value set for the cluster or on the session wins over the default here.
    """
    overrides = overrides or {}
    explicit = _explicitly_set(spark)
    for key, value in {**SCALE_SETTINGS, **overrides}.items():
        if key in overrides or key not in explicit:
            spark.conf.set(key, value)


def _explicitly_set(spark: SparkSession) -> set[str]:
    return {k for k, _ in spark.sparkContext.getConf().getAll()} | set(spark.conf.getAll)
