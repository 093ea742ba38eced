"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` is a complete query over the raw tables registered as
views under their own names (``answer_log``, ``member_lines``, ``reg_lines``,
``payment_lines``, ``dim_lines``).  Shared CTEs live in their own files and are
pulled in with ``{{include name}}``; run parameters appear as ``{{name}}``.
The SQL is written for clarity, not speed: the reports join the fanned-out
detail rows directly, so they check the weighted plans independently.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{include ([a-z0-9_]+)\}\}")
_PARAM = re.compile(r"\{\{([a-z_]+)\}\}")


def available() -> list[str]:
    """Queries that have reference SQL (shared CTE files excluded)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("cte_"))


def reference_sql(name: str, **params: str) -> str:
    """The reference SQL of ``name`` with includes expanded and parameters filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    seen: set[str] = set()

    def expand(match: re.Match) -> str:
        inc = match.group(1)
        if inc in seen:
            return ""
        seen.add(inc)
        return _INCLUDE.sub(expand, (SQL_DIR / f"{inc}.sql").read_text().rstrip().rstrip(";"))

    text = _INCLUDE.sub(expand, text)
    # Several includes in one WITH list leave empty items when one repeats.
    text = re.sub(r",\s*,", ",", text)

    def fill(match: re.Match) -> str:
        key = match.group(1)
        if key not in params:
            raise KeyError(f"reference SQL {name!r} needs parameter {key!r}")
        return str(params[key])

    return _PARAM.sub(fill, text)
