"""Validation of a raw weighted edge log.

Each row gets the first reason that makes it unusable for weighted graph jobs,
checked in this order: null ``src``, null ``dst``, null ``weight``, NaN
``weight``. One pass writes both tables: the rows are partitioned by the
target table, so clean edges and quarantined rows land in two sub-folders of
one output without reading the input twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLEAN = "edges"
QUARANTINE = "quarantine"


def edge_problems(edges: DataFrame) -> DataFrame:
    """The input rows with a ``reason`` column, null for a clean row."""
    reason = (
        F.when(F.col("src").isNull(), F.lit("null_src"))
        .when(F.col("dst").isNull(), F.lit("null_dst"))
        .when(F.col("weight").isNull(), F.lit("null_weight"))
        .when(F.isnan("weight"), F.lit("nan_weight"))
    )
    return edges.withColumn("reason", reason)


@dataclass(frozen=True)
class ValidatedEdges:
    clean: DataFrame
    quarantine: DataFrame


def write_validated_edges(edges: DataFrame, path: str) -> ValidatedEdges:
    """Write clean rows to ``path/table=edges`` and bad rows with their reason
    to ``path/table=quarantine``; return both tables read back."""
    columns = edges.columns
    checked = edge_problems(edges)
    table = F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE))
    checked.withColumn("table", table).write.mode("errorifexists").partitionBy("table").parquet(path)
    spark = edges.sparkSession
    stored = spark.read.parquet(path)
    clean = stored.filter(F.col("table") == CLEAN).select(*columns)
    quarantine = stored.filter(F.col("table") == QUARANTINE).select(*columns, "reason")
    return ValidatedEdges(clean, quarantine)
