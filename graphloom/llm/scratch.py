"""Intermediate tables in the cluster's shared state folder.

A written table cuts the lineage: when an executor is lost, later stages read
the table again instead of recomputing what led to it.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from graphloom.session import fresh_folder

# Where the tables of this run lie; only these can be discarded.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written as Parquet to a fresh shared folder and read back."""
    spark = frame.sparkSession
    path = fresh_folder(spark, f"llm-{name}")
    frame.write.parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of ``stored`` tables that nothing reads any more, to free disk early."""
    for table in tables:
        path = _folders.pop(table)
        context = table.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
