"""SQL statements that state what the jobs in this folder return.

Each ``<name>.sql`` file beside the jobs (here and in ``graphloom.streaming``) is a DuckDB query over the stored
tables, registered as views under their table names. They are written
independently of the Spark jobs and serve as their test.
"""

from __future__ import annotations

from importlib import resources


# Packages whose folders hold such statements beside their jobs.
SQL_PACKAGES = ("graphloom.plans", "graphloom.streaming")


def sql_statements() -> dict[str, str]:
    """``{name: sql}`` for every ``.sql`` file beside the jobs."""
    statements = {}
    for package in SQL_PACKAGES:
        folder = resources.files(package)
        for entry in sorted(folder.iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                statements[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return statements
