"""Reference SQL for the jobs, one ``<job name>.sql`` file beside the job modules.

Each file states, in DuckDB SQL over the warehouse tables registered as views
under their own names, what its job returns. Tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL text."""
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(SQL_DIR.glob("*.sql"))}
