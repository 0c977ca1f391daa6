"""Adjacency lists stored as ``owner:nbr,nbr,...`` text lines.

The owner is the text before the first colon and the list the text after it,
up to a second colon or the end of the line; anything after a second colon is
ignored. Nothing is trimmed, so ids are exact, case- and space-sensitive
strings. The list splits at commas, Java split style: leading and interior
empty pieces are kept, trailing ones dropped. A line without a colon (the
empty line included) or with an empty list is malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.text import split_pieces

NO_COLON = "no_colon"
EMPTY_LIST = "empty_list"


def parse_adjacency(lines: DataFrame, column: str = "value") -> DataFrame:
    """``value, owner, pieces, reason``; ``reason`` is null for a valid line."""
    value = F.col(column)
    parts = F.split(value, ":", -1)
    owner = F.get(parts, 0)
    listed = F.get(parts, 1)
    reason = F.when(F.size(parts) < 2, F.lit(NO_COLON)).when(listed == "", F.lit(EMPTY_LIST))
    return lines.select(
        value.alias("value"),
        owner.alias("owner"),
        F.when(reason.isNull(), split_pieces(listed, ",")).alias("pieces"),
        reason.alias("reason"),
    )


def malformed_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """``value, reason`` for every line that cannot be parsed, repeats kept."""
    return parse_adjacency(lines, column).filter(F.col("reason").isNotNull()).select("value", "reason")


def owner_pieces(lines: DataFrame, column: str = "value", on_malformed: str = "drop") -> DataFrame:
    """``(owner, dst)`` per list piece; a valid line with no piece gives one
    row with a null ``dst``, so its owner is still known.

    ``on_malformed='fail'`` raises when any line is malformed, at the cost of
    one extra pass; ``'drop'`` leaves such lines out.
    """
    parsed = parse_adjacency(lines, column)
    if on_malformed == "fail":
        bad = parsed.filter(F.col("reason").isNotNull()).limit(1).collect()
        if bad:
            raise ValueError(f"malformed adjacency line {bad[0]['value']!r}: {bad[0]['reason']}")
    elif on_malformed != "drop":
        raise ValueError(f"unknown on_malformed {on_malformed!r}")
    valid = parsed.filter(F.col("reason").isNull())
    return valid.select("owner", F.explode_outer("pieces").alias("dst"))


def adjacency_edges(lines: DataFrame, column: str = "value", on_malformed: str = "drop") -> DataFrame:
    """String edge table ``(src, dst)``: one row per kept list piece."""
    pieces = owner_pieces(lines, column, on_malformed)
    return pieces.filter(F.col("dst").isNotNull()).select(F.col("owner").alias("src"), "dst")


def read_adjacency(spark: SparkSession, path: str, on_malformed: str = "drop") -> DataFrame:
    """Read adjacency text files as a string edge table ``(src, dst)``."""
    return adjacency_edges(spark.read.text(path), "value", on_malformed)


def write_quarantine(lines: DataFrame, path: str, column: str = "value") -> DataFrame:
    """Write malformed lines with their reason to ``path``; return them read back."""
    malformed_lines(lines, column).write.parquet(path)
    return lines.sparkSession.read.parquet(path)
