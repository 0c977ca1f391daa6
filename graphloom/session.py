"""Spark session settings and the shared folder that holds durable job state.

Iterative and streaming jobs keep their intermediate state as Parquet tables and
streaming checkpoints under one root folder. On a cluster that folder must be
shared by all executors, so it is read from ``spark.checkpoint.dir``. Only a
session running in local mode may fall back to a folder on the local disk.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Sub-folder of the state root that holds this library's job folders; the
# session setting NAMESPACE_CONF can name another one to keep runs apart.
STATE_SUBFOLDER = "graphloom"
NAMESPACE_CONF = "spark.graphloom.stateNamespace"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(
    master: str | None = None,
    app_name: str = "graphloom",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are written for.

    AQE is on so shuffle partitions coalesce and skewed join partitions split at
    run time; the session time zone is UTC because all timestamps are UTC.
    Streaming state (pairs of vertices already seen) lives in RocksDB on
    local disk with changelog checkpoints, so it can outgrow executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def state_root(spark: SparkSession) -> str:
    """Root folder for durable job state.

    Uses ``spark.checkpoint.dir`` when the session names one. A local-mode
    session without it gets a folder under the system temporary directory; a
    cluster session without it is an error, because a machine-local folder
    would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError(
                "spark.checkpoint.dir is not set; iterative and streaming jobs "
                "need a folder shared by the whole cluster"
            )
        root = os.path.join(tempfile.gettempdir(), "graphloom-state")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, key: str | None = None) -> str:
    """Folder for one job's state.

    With a ``key`` the folder is stable, so a rerun of the same job on the same
    input finds and resumes its earlier state. Without one it is fresh.
    """
    suffix = key if key is not None else uuid.uuid4().hex
    namespace = spark.conf.get(NAMESPACE_CONF, STATE_SUBFOLDER)
    return f"{state_root(spark)}/{namespace}/{job}/{suffix}"


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder path that does not exist yet, for one run's output."""
    return job_folder(spark, name)


def content_key(params: object, *frames: DataFrame) -> str:
    """Stable key of job parameters and input content.

    Each frame contributes its row count and an order-free sum of row hashes,
    computed on the cluster in one aggregation, so a changed input never
    resumes state that was built from another one.
    """
    digest = hashlib.sha1(repr(params).encode("utf-8"))
    for frame in frames:
        row = frame.select(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(*frame.columns).cast("decimal(38,0)")).alias("h"),
        ).first()
        digest.update(f"|{row['n']}:{row['h']}".encode("utf-8"))
    return digest.hexdigest()[:20]
