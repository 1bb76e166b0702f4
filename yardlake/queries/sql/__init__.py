"""DuckDB SQL reference implementations of the queries, one file per result.

The statements prioritize clear correctness over speed: they join all pairs and sort entire
groups. A file can declare dependencies on other files in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib.resources import files


def has_sql_equivalent(name: str) -> bool:
    """Return whether the query has reference SQL. Model, sketch and layout queries have none."""
    return files(__name__).joinpath(f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Build self-contained SQL for ``name`` that reads views named after the archived tables."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _read_sql(name)
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_read_sql(dep)})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    header = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = header.group(1).split(", ") if header else []
    return [
        *dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep)
        ),
        name,
    ]
