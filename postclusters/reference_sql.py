"""Reference SQL for the table-level jobs.

Each ``<job>.sql`` file beside a job's code states in plain SQL, over the
tables registered as views under their own names, what the job returns.
Tests run it on DuckDB and compare the result with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_PACKAGES = ("sources", "operators", "plans", "streaming")


def reference_sql_files() -> dict[str, Path]:
    """Job name to the path of its reference SQL."""
    found: dict[str, Path] = {}
    for pkg in _PACKAGES:
        for path in sorted((_ROOT / pkg).glob("*.sql")):
            found[path.stem] = path
    return found


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    path = reference_sql_files().get(name)
    return path.read_text() if path else None
