"""DuckDB SQL stating what a query returns, used to check the Spark jobs.

Each ``sql/<name>.sql`` file is one SELECT over views named after the input
tables (``app_events``, ``installs``, ``countries``, ``date_ranges``).  A
file may embed another file's SQL as a subquery with ``{{other_name}}`` or
``{{other_name key=value ...}}``, which also replaces ``${key}`` in the
embedded text.  Files whose name starts with ``_`` are shared building
blocks, not queries.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{\s*([a-z0-9_]+)((?:\s+[a-z0-9_]+=\S+)*)\s*\}\}")


def _expand(match: re.Match) -> str:
    text = load_sql(match.group(1))
    for pair in match.group(2).split():
        key, value = pair.split("=", 1)
        text = text.replace("${" + key + "}", value)
    return f"({text})"


@cache
def load_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(_expand, body).strip().rstrip(";")


def expected_sql() -> dict[str, str]:
    """Every available query SQL, by query name."""
    return {p.stem: load_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
