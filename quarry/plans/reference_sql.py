"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``sql/<job>.sql`` file computes, over views named after the tables, the same result as
the job of that name. The tests run both and compare them.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("quarry.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files("quarry.plans") / "sql" / f"{name}.sql").read_text()
