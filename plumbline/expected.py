"""Reference SQL queries for validating job results against a second engine.

Each query is written for DuckDB, reads the source tables by name and is stored in the `sql`
directory next to its job. A `{{name}}` placeholder expands to the named query as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return a mapping from query name to SQL file path."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def expected_sql(name: str) -> str:
    """Load the named query and recursively expand its placeholders."""
    template = statement_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])}\n)", template
    )
