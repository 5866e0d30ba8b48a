"""Reference SQL of the jobs, for checking them against an independent engine.

Each ``sql/<job>.sql`` file states in plain SQL (DuckDB dialect, one view per
table) what a job returns, where that can be said exactly. Recursive CTEs
stand in for the iterative loops; they are fine for test-sized tables and
are not meant to run at scale.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when there is none."""
    path = resources.files("graphloom.plans").joinpath("sql", f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text()


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("graphloom.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
