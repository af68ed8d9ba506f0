"""Reference SQL definitions of the queries, for validating the Spark jobs against DuckDB.

Each package keeps its definitions in a `sql` directory, one SELECT per file. A file declares its
dependencies on other definitions in a `-- uses:` line. Timestamps are timezone-naive and represent UTC.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> set[str]:
    """Return the names of all definitions, including those used only as dependencies."""
    return {path.stem for path in Path(__file__).parent.glob("*/sql/*.sql")}


def render_definition(name: str) -> str:
    """Render the definition `name` as a self-contained SQL statement."""
    return prepend_ctes(_read_definition_sql(name))


def prepend_ctes(query: str) -> str:
    """Prepend the transitive dependencies of `query` as common table expressions."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                if name not in ctes:
                    collect_dependencies(_read_definition_sql(name))
                    ctes[name] = _read_definition_sql(name)

    collect_dependencies(query)
    if not ctes:
        return query
    cte_sql = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)"


def _read_definition_sql(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8").strip()
    raise KeyError(f"no SQL definition is called {name}")
