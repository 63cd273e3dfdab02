"""Reference SQL implementations of the queries, stored in the ``sql`` folder next to each query's code.

They target DuckDB and favor readability over performance: global windows, correlated subqueries and
cross joins are acceptable. The tests check the distributed plans against their results.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def list_statement_names() -> list[str]:
    return sorted(_SQL_FILES)


def render_sql(name: str) -> str:
    """Return the statement in ``name.sql``, with each ``{{other}}`` expanded into a subquery."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{render_sql(match[1])})", template)
