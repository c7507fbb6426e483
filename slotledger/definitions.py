"""Reference implementations of the jobs in DuckDB SQL, to cross-check Spark on small data.

Each ``sql/<name>.sql`` defines a result as simply as possible, without optimizing for scale. A
``-- uses: a, b`` directive lists the definitions it depends on. In a directive, ``a over b as c``
evaluates definition ``a`` against the slots in ``b`` instead of the snapshot, aliased as ``c``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_DEPENDENCY_PATTERN = re.compile(r"(\w+)(?: over (\w+) as (\w+))?")


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def build_definition_sql(name: str) -> str:
    """Build a single SQL statement for ``name`` that depends only on the feed views."""
    return build_standalone_sql(_read_sql(name))


def build_standalone_sql(sql: str) -> str:
    """Return ``sql`` with its direct and transitive dependencies prepended as CTEs."""
    return _prepend_ctes(_resolve_dependencies(sql), sql)


def _resolve_dependencies(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for name, slots_table, alias in _DEPENDENCY_PATTERN.findall(
        ", ".join(_USES_DIRECTIVE_PATTERN.findall(sql))
    ):
        if slots_table:
            ctes[alias] = _prepend_ctes(
                {"raw_appointments": f"SELECT * FROM {slots_table}"},
                build_definition_sql(name),
            )
        else:
            ctes |= {**_resolve_dependencies(_read_sql(name)), name: _read_sql(name)}
    return ctes


def _prepend_ctes(ctes: dict[str, str], sql: str) -> str:
    clauses = ",\n".join(f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{sql})" if ctes else sql


def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
