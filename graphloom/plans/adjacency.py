"""Jobs over adjacency-list text: ``owner:nbr,nbr,...`` lines with string ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.iteration import RoundStore
from graphloom.operators import similarity
from graphloom.session import content_key, fresh_folder
from graphloom.sources import adjacency
from graphloom.sources.tables import read_table

# SimRank parameters of the text variant: decay and number of rounds.
DECAY = 0.8
ITERATIONS = 10


def quarantine_adjacency_lines_job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Malformed stored adjacency lines with their reason.

    The quarantine is written as a table to ``output``, a fresh folder by default.
    """
    lines = read_table(spark, folder, "adjacency_lines").select("value")
    return adjacency.write_quarantine(lines, output or fresh_folder(spark, "malformed_lines"))


def read_adjacency_job(spark: SparkSession, files: str) -> DataFrame:
    """String edge table of a folder of adjacency text files; bad lines dropped."""
    return adjacency.read_adjacency(spark, files, on_malformed="drop")


def simrank_adjacency_job(
    spark: SparkSession, files: str, decay: float = DECAY, iterations: int = ITERATIONS
) -> DataFrame:
    """SimRank over adjacency text files, dividing by each owner's list length."""
    lines = spark.read.text(files)
    store = RoundStore.keyed(spark, "simrank_adjacency", content_key((decay, iterations), lines))
    pieces = adjacency.owner_pieces(lines, on_malformed="drop")
    return similarity.simrank_adjacency(pieces, decay, iterations, store=store)


# Similar owners kept per owner.
TOP_K = 5


def simrank_adjacency_top_similar_job(spark: SparkSession, files: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most similar other owners of every owner under the text variant."""
    return similarity.top_similar(simrank_adjacency_job(spark, files), k)
