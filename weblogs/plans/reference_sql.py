"""Reference SQL for some jobs, kept beside the jobs as ``sql/<job>.sql``.

Each file states what its job returns in plain SQL over the delivered
tables registered as views under their own names (``hit_lines``,
``visit_lines``, ``log_requests``, ``part_manifest``).  Tests run the files
on DuckDB and compare the answers with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in FOLDER.glob("*.sql"))


def load(name: str) -> str:
    return (FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
