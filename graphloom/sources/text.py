"""Text files in and out.

``read_lines`` is the splittable scan: Spark's line reader cuts at LF, CR and
CRLF and can split one large file across many tasks. ``read_text`` also keeps
each line's file and 1-based position; positions need a whole file at once,
so it reads files whole and cuts them into lines on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.text import split_lines


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row ``value`` per line of every text file under ``path``."""
    return spark.read.text(path)


def read_text(spark: SparkSession, path: str, file_id_pattern: str | None = None) -> DataFrame:
    """One row per line: ``file``, ``line_no`` (1-based) and ``value``.

    A break at the very end of a file adds no line and an empty file has none.
    With ``file_id_pattern``, a regular expression whose first group captures
    digits of the file name, a bigint ``file_id`` replaces ``file``.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file"), F.col("value").alias("body")
    )
    lines = text_lines(files, F.col("body"), keep=["file"])
    if file_id_pattern is None:
        return lines
    file_id = F.regexp_extract(F.col("file"), file_id_pattern, 1).cast("long")
    return lines.select(file_id.alias("file_id"), "line_no", "value")


def text_lines(frame: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """Cut a text column into ``line_no`` (1-based) and ``value`` rows."""
    return frame.select(*keep, F.posexplode(split_lines(text)).alias("pos", "value")).select(
        *keep, (F.col("pos") + 1).cast("int").alias("line_no"), "value"
    )


def write_lines(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one text line per row to a new folder; fails if it exists."""
    lines.select(column).write.mode("errorifexists").text(path)
