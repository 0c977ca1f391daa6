"""Durable rounds for iterative jobs.

An iterative job writes the state after each round as a Parquet table in its
job folder and records the round in a small manifest table. Reading the state
back from the written table cuts the lineage, so plans do not grow with the
round count and a lost executor never forces earlier rounds to be recomputed.
A job restarted on the same folder continues after the last recorded round.

The manifest is appended to only after a round's table is fully written, so a
round interrupted half-way is simply written again under a new name.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.session import job_folder

# Largest frontier, in rows, that a round hands to every task as a broadcast.
# Each round counts its changed rows on the written table, so the size is known
# before the next round is planned; above this bound the round joins by shuffle.
BROADCAST_ROWS = 1_000_000

# Raised when a job keeps its rounds in another form, so that rounds of an older version are not resumed.
VERSION = 2

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType(), False),
        T.StructField("round", T.IntegerType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("changed", T.LongType(), True),
    ]
)


@dataclass(frozen=True)
class Saved:
    """A recorded table: its round, its rows and how many rows changed."""

    round: int
    frame: DataFrame
    changed: int | None


class RoundStore:
    """Per-round Parquet state of one iterative job, kept under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._manifest_path = f"{self.folder}/_manifest"

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "RoundStore":
        return cls(spark, job_folder(spark, job))

    @classmethod
    def keyed(cls, spark: SparkSession, job: str, key: str) -> "RoundStore":
        return cls(spark, job_folder(spark, job, f"v{VERSION}-{key}"))

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self._manifest_path)
        except AnalysisException:
            return None

    def latest(self, name: str) -> Saved | None:
        """The last recorded table of ``name``, or None when there is none."""
        manifest = self._manifest()
        if manifest is None:
            return None
        row = (
            manifest.filter(F.col("name") == name)
            .orderBy(F.col("round").desc())
            .limit(1)
            .collect()
        )
        if not row:
            return None
        entry = row[0]
        return Saved(entry["round"], self.spark.read.parquet(entry["path"]), entry["changed"])

    def save(
        self,
        name: str,
        round_no: int,
        frame: DataFrame,
        changed: str | None = None,
    ) -> Saved:
        """Write ``frame`` as round ``round_no`` of ``name`` and read it back.

        ``changed`` names a boolean column; the number of true rows is counted
        by the write job itself, as an observed metric, and recorded with the
        round. Spark counts a metric once per finished task, so retried tasks
        do not count twice.
        """
        path = f"{self.folder}/{name}-{round_no:06d}-{uuid.uuid4().hex[:12]}"
        observation = None
        if changed is not None:
            observation = Observation(f"{name}-{round_no}-changed-{uuid.uuid4().hex[:8]}")
            frame = frame.observe(observation, F.count_if(F.col(changed)).alias("changed"))
        frame.write.parquet(path)
        written = self.spark.read.parquet(path)
        n_changed = int(observation.get["changed"]) if observation is not None else None
        entry = self.spark.createDataFrame([(name, round_no, path, n_changed)], _MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._manifest_path)
        return Saved(round_no, written, n_changed)

    def table(self, name: str, build) -> DataFrame:
        """A loop-invariant input, written once and reused on restart."""
        saved = self.latest(name)
        if saved is not None:
            return saved.frame
        return self.save(name, 0, build()).frame


def bounded_broadcast(frame: DataFrame, rows: int | None) -> DataFrame:
    """``frame`` marked for broadcast when it is known to hold at most ``BROADCAST_ROWS`` rows."""
    if rows is not None and rows <= BROADCAST_ROWS:
        return F.broadcast(frame)
    return frame
