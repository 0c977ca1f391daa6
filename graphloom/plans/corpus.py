"""Text jobs: tokens and word counts over ``text_files`` and ``documents``.

Stored texts are cut into lines at LF, CR or CRLF and lines into tokens at
each single space. Jobs that start from text files on disk take the folder of
files as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.iteration import RoundStore
from graphloom.operators import phrases, words
from graphloom.session import content_key
from graphloom.sources.tables import read_table
from graphloom.sources.text import read_lines, read_text, text_lines, write_lines

# Words kept by the top-words report.
TOP_K = 100
# Places at which a phrase must start to count as frequent.
MIN_COUNT = 5
# File names written for text_files carry the id as their first digits.
FILE_ID_PATTERN = r"(\d+)"


def _bodies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_files").select("file_id", "body")


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every token of every file, the empty token included."""
    return words.count_words(words.text_tokens(_bodies(spark, folder), "body"))


def word_count_nonempty_job(spark: SparkSession, folder: str) -> DataFrame:
    return words.count_words(words.text_tokens(_bodies(spark, folder), "body"), drop_empty=True)


def word_count_per_file_job(spark: SparkSession, folder: str) -> DataFrame:
    """Term frequencies: non-empty token counts within each file."""
    tokens = words.text_tokens(_bodies(spark, folder), "body", keep=["file_id"])
    return words.count_words(tokens, drop_empty=True, by=["file_id"])


def top_words_job(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    return words.top_words(word_count_nonempty_job(spark, folder), k)


def file_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words of each file that are frequent in it and rare in the other files."""
    return words.keywords(word_count_per_file_job(spark, folder), _bodies(spark, folder).count(), "file_id")


def frequent_phrases_job(spark: SparkSession, folder: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Phrases of any length that recur in the files, each at its full length."""
    bodies = _bodies(spark, folder)
    lines = text_lines(bodies, F.col("body"), keep=["file_id"]).withColumnRenamed("file_id", "text_id")
    store = RoundStore.keyed(spark, "frequent_phrases", content_key(min_count, bodies))
    return phrases.frequent_phrases(lines, min_count, store)


def tokenize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every token with its file, line and position in the line."""
    lines = text_lines(_bodies(spark, folder), F.col("body"), keep=["file_id"])
    return words.tokenize(lines, "value", keep=["file_id", "line_no"])


def document_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word count over the document corpus; null texts give nothing."""
    docs = read_table(spark, folder, "documents").select("text")
    return words.count_words(words.text_tokens(docs, "text"))


def read_text_job(spark: SparkSession, files: str) -> DataFrame:
    """Lines of a folder of text files, with file id and 1-based line number."""
    return read_text(spark, files, FILE_ID_PATTERN)


def word_count_files_job(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Whole word-count job on files: read lines, count, write ``(word,count)``.

    The output folder must not exist; the job fails and leaves it untouched
    otherwise. Returns the written lines read back.
    """
    counts = words.word_count(read_lines(spark, files))
    write_lines(words.format_counts(counts), output)
    return read_lines(spark, output)
