"""SQL checks for the jobs, in DuckDB's dialect, over the raw tables.

Each ``sql/<job>.sql`` file states what the job of that name returns, in a
different shape from the Spark plan (correlated subqueries and a ``QUALIFY``
per table instead of grouped passes and joins), so comparing the two checks
the plan. A file may start with ``-- uses: a, b``, naming shared CTE files
(such as ``current_versions``) that are put in front of its own CTEs.
The tables are expected as views under their own names.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = ("current_versions", "payment_times", "screening")
_CTE_START = re.compile(r"^\s*\w+\s+AS\s*\(", re.IGNORECASE)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(name: str) -> str:
    """The full SQL text of one job."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    uses = [u.strip() for u in first.split(":", 1)[1].split(",")] if first.startswith("-- uses:") else []
    body = _strip_comments(text)
    ctes = [_strip_comments((SQL_DIR / f"{u}.sql").read_text()) for u in uses]
    if _CTE_START.match(body):
        return "WITH " + ",\n".join([*ctes, body])
    if ctes:
        return "WITH " + ",\n".join(ctes) + "\n" + body
    return body


def oracle_queries() -> dict[str, str]:
    """SQL text per job name, for every job that has an SQL check."""
    return {p.stem: compose(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in SHARED}
