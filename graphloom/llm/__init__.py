"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a DataFrame of texts, pages or
conversations, and a ``<name>_job(spark, folder)`` that runs it over the stored
tables of a folder.
"""
