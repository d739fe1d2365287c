"""SQL statements of what jobs return, kept beside them, one ``<job name>.sql`` file per job.

Each file states in plain SQL (DuckDB dialect, over views named after the
tables: statuses, topic_records, feed_lines) what its job returns.  The test
suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def load_expected_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file beside the jobs."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
