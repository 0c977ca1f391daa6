"""Clean a document corpus and pack it for training, in five stages.

Every stage takes the documents its predecessor kept and is written to the shared
state folder, so a lost executor costs at most the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm import decontamination, near_dedup, packing, repeated_spans, toxicity
from graphloom.llm.scratch import stored
from graphloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the stored labels, does not reject."""
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates. Rows that share an id stay or go together."""
    others = near_dedup.near_duplicates(docs).filter("NOT kept").select("doc_id")
    return docs.join(stored(others, "near-duplicates"), "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand earlier in the corpus; those of which nothing is left go."""
    whole = docs.filter("doc_id IS NULL")
    cut = repeated_spans.remove_repeated_spans(docs.filter("doc_id IS NOT NULL"), with_text=True).filter("n_bytes = 0 OR n_removed < n_bytes")
    text = F.try_validate_utf8(F.col("kept_bytes").cast("string"))
    text = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), "�", ""))
    others = docs.drop("text", "n_chars").dropDuplicates(["doc_id"])
    left = others.join(cut.select("doc_id", text.alias("text")), "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns).unionByName(whole)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    leaks = decontamination.benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaking-documents"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing.pack_documents(docs, packing.word_tokenizer_json())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
