"""Chat logs without the snapshots that longer conversations repeat.

A chat service that logs the whole conversation after every answer leaves a row
of ever longer snapshots. A conversation is one of these when its turns are the
first turns of a longer one. Every prefix of a conversation has a hash, the sum
of its turns' hashes, so a snapshot is found by joining its full hash with the
hashes of proper prefixes. Of equal conversations the one with the smallest id
stays. Only what stays is rendered.

All steps are built-in DataFrame operations. Running sums work in blocks of
turns, so a conversation of any length is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.llm.scratch import stored
from graphloom.sources.tables import read_table

BLOCK_TURNS = 512
_SUMS = ["s0", "s1", "s2", "s3"]


def _halves() -> dict[str, Column]:
    """Two 64-bit hashes of a turn in halves of 32 bits, whose sums cannot overflow."""
    out = {}
    for k in range(2):
        hashed = F.xxhash64("turn", "role", F.col("text").isNull(), "text", F.lit(k))
        out[f"s{2 * k}"] = F.shiftrightunsigned(hashed, 32)
        out[f"s{2 * k + 1}"] = hashed.bitwiseAND(F.lit(0xFFFFFFFF))
    return out


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, s0..s3, last)`` for every turn: the hash of the conversation up to it, and whether it ends there."""
    rows = turns.select("conv_id", "turn", *[c.alias(n) for n, c in _halves().items()]).distinct()
    block = F.floor(F.col("turn") / BLOCK_TURNS)
    per_turn = rows.groupBy("conv_id", "turn").agg(*[F.sum(s).alias(s) for s in _SUMS]).withColumn("block", block)
    per_turn = stored(per_turn, "turn-hashes")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("conv_id")
    blocks = (
        per_turn.groupBy("conv_id", "block")
        .agg(F.max("turn").alias("block_end"), *[F.sum(s).alias(s) for s in _SUMS])
        .select(
            "conv_id",
            "block",
            F.max("block_end").over(whole).alias("end"),
            *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in _SUMS],
        )
    )
    within = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    return per_turn.join(blocks, ["conv_id", "block"]).select(
        "conv_id",
        "turn",
        *[(F.sum(s).over(within) + F.col(f"{s}_before")).alias(s) for s in _SUMS],
        (F.col("turn") == F.col("end")).alias("last"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, copies)`` of the conversations that no longer one begins with; ``copies`` counts equal ones, itself included."""
    prefixes = stored(prefix_hashes(turns), "prefix-hashes")
    ends = prefixes.filter("last").groupBy(*_SUMS).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"))
    beginnings = prefixes.filter("NOT last").select(*_SUMS).distinct()
    return ends.join(beginnings, _SUMS, "left_anti").select("conv_id", "copies")


def collapse_snapshots(conversations: DataFrame) -> DataFrame:
    """Maximal conversations rendered for training.

    ``(conv_id, part, turns, copies, rendered)``: one row per 512 turns, so almost
    always one per conversation. Each turn is ``<|im_start|>role``, its text on
    the next lines, and ``<|im_end|>``. A null text is empty, a null role is
    ``unknown``, and a null turn number comes first. Repeated rows count once;
    different rows of one turn stand in order of role and text. Rows without a
    conversation id are left out, and other columns are not read.
    """
    turns = conversations.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), F.coalesce("role", F.lit("unknown")).alias("role"), "text"
    ).filter("conv_id IS NOT NULL")
    kept = stored(maximal_conversations(turns), "maximal-conversations")
    part = F.greatest(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(0)).alias("part")
    gathered = (
        turns.join(kept, "conv_id")
        .groupBy("conv_id", part)
        .agg(F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("said"), F.first("copies").alias("copies"))
    )
    rendered = F.array_join(
        F.transform(
            "said",
            lambda t: F.concat(F.lit("<|im_start|>"), t["role"], F.lit("\n"), F.coalesce(t["text"], F.lit("")), F.lit("<|im_end|>\n")),
        ),
        "",
    )
    return gathered.select("conv_id", "part", F.size("said").cast("long").alias("turns"), "copies", rendered.alias("rendered"))


def collapse_snapshots_job(spark: SparkSession, folder: str) -> DataFrame:
    """``conversations`` without logged snapshots of longer ones, rendered."""
    return collapse_snapshots(read_table(spark, folder, "conversations"))
