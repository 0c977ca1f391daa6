"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable. Each test run keeps its job state under
its own namespace, so earlier runs' state is never resumed by a test.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession

from graphloom.graph import Graph
from graphloom.session import NAMESPACE_CONF


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("graphloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="graphloom-tests-"))
    session.conf.set(NAMESPACE_CONF, f"graphloom-test-{uuid.uuid4().hex[:8]}")
    yield session
    session.stop()


@pytest.fixture
def graph_of(spark):
    """Build a graph from ``(src, dst)`` or ``(src, dst, weight)`` tuples."""

    def build(edges, vertices=None, weighted=False):
        schema = "src long, dst long, weight double" if weighted else "src long, dst long"
        frame = spark.createDataFrame(list(edges), schema)
        vframe = None
        if vertices is not None:
            vframe = spark.createDataFrame([(v,) for v in vertices], "id long")
        return Graph.from_edges(frame, vframe)

    return build


def rows(frame, *columns):
    """Sorted tuples of the given columns."""
    cols = columns or frame.columns
    return sorted(tuple(r[c] for c in cols) for r in frame.collect())
