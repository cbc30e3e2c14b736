"""Load the DuckDB reference queries used to independently validate the Spark jobs.

Each query is stored in a ``sql`` directory next to its job and named after the result it computes.
A directive such as ``-- with: a, b`` includes the queries ``a`` and ``b`` as CTEs. The queries
favour simplicity over scalability.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_ROOT = Path(__file__).parent
_WITH_DIRECTIVE = re.compile(r"^-- with: (.+)\n", re.MULTILINE)


def find_statement_files(*extra_roots: Path) -> dict[str, Path]:
    """Map query names to the SQL files found in this package and under ``extra_roots``."""
    return {
        path.stem: path
        for root in (_SQL_ROOT, *extra_roots)
        for path in root.rglob("*.sql")
    }


def load_sql(name: str, *extra_roots: Path) -> str:
    """Load the named query, inlining its dependencies as CTEs so it reads only the raw tables."""
    sql = find_statement_files(*extra_roots)[name].read_text(encoding="utf-8")
    dependencies = [
        dep for line in _WITH_DIRECTIVE.findall(sql) for dep in line.split(", ")
    ]
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{load_sql(dep, *extra_roots)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_WITH_DIRECTIVE.sub('', sql)})\n"
