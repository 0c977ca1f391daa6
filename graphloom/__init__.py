"""Graph and text analytics written as Spark DataFrame jobs.

A graph is a pair of DataFrames, vertices and edges (see ``graphloom.graph``).
Operators in ``graphloom.operators`` turn graphs and text into result frames,
``graphloom.sources`` reads and writes the inputs, ``graphloom.plans`` holds the
ready-made jobs over stored tables, and ``graphloom.streaming`` the streaming
jobs.
"""

from graphloom.graph import Graph

__all__ = ["Graph"]
