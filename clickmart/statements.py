"""DuckDB reference queries, stored alongside the jobs, that define each job's expected output.

They favor simplicity over scalability, and tests compare the Spark jobs' results against them.
A ``-- uses: a, b`` directive lets a statement read other statements as tables, and ``a AS b``
aliases a table or statement to the input name that a later statement expects.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _read_sql(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


def statement_names() -> list[str]:
    """Return all statement names. A job's reference query has the same name as the job."""
    return sorted(_files())


def build_statement(name: str) -> str:
    """Return the named statement with its dependencies, ready to run on a data folder's tables."""
    return completed(_read_sql(name))


def completed(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{body})"
        for name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the transitive dependencies of ``sql`` in topological order."""
    dependencies = {}
    for line in _USES_PATTERN.findall(sql):
        for entry in line.split(", "):
            name, _, alias = entry.partition(" AS ")
            body = _read_sql(name) if name in _files() else f"SELECT * FROM {name}\n"
            dependencies |= _resolve_dependencies(body) | {alias or name: body}
    return dependencies
