"""Reference SQL for the jobs, written for DuckDB over the input tables as views.

Each ``sql/<name>.sql`` file states in plain SQL what a job returns; the test
suite runs it next to the Spark job and compares the rows.  Files for jobs
that stamp a run time leave that column out.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``sql/<name>.sql``."""
    return resources.files("ledgerline.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("ledgerline.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
