"""Reference DuckDB queries that specify the expected output of each job.

Each `.sql` file is stored next to its job and is written for clarity, not for scale. It reads the
input tables as views and may reference another file's result by that file's name. `{{name}}` inlines
the other query instead, so that it sees any tables the enclosing query has redefined.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_spec_names() -> list[str]:
    """Return the sorted names of all SQL specs."""
    return sorted(_find_sql_files())


def _text(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the specs a query depends on, directly or transitively, in topological order."""
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
        if name in _find_sql_files()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_text(name)), name)
        )
    )


def inline_dependencies(sql: str) -> str:
    """Inline all referenced specs so that the query depends only on the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{_text(name)})" for name in _resolve_dependencies(sql)
    )
    full_sql = f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_spec_sql(match[1]), full_sql)


def load_spec_sql(name: str) -> str:
    """Load the query in a `.sql` file with its dependencies inlined."""
    return inline_dependencies(_text(name))
