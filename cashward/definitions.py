"""Reference SQL definitions of the queries, written for DuckDB over the exported tables.

The definitions live in each package's ``sql`` directory and favour clarity over performance.
The tests compare every query with its definition. A file's ``-- uses:`` directive lists the other
definitions that it reads as tables.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> list[str]:
    """Return the sorted names of all definitions, including shared dependencies."""
    return sorted(_SQL_FILES)


def build_definition_sql(name: str) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    statements: dict[str, str] = {}

    def add_with_dependencies(definition_name: str) -> None:
        sql = _SQL_FILES[definition_name].read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_with_dependencies(dependency.strip())
        statements.setdefault(definition_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
