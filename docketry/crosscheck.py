"""Independent DuckDB reference queries that tests compare job results against.

Each ``sql/<name>.sql`` file is one query over the input tables. A directive such as
``-- uses: cleaned_rows, loaded_decisions AS decisions`` declares the other files it depends on.
"""

import re
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def sql(name: str) -> str:
    """Return the named query with its transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(file_name: str, alias: str) -> None:
        if alias in ctes:
            return
        [path] = Path(__file__).parent.glob(f"*/sql/{file_name}.sql")
        query = path.read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(query):
            for dependency in directive.split(", "):
                dependency_name, _, dependency_alias = dependency.partition(" AS ")
                add_cte(dependency_name, dependency_alias or dependency_name)
        ctes[alias] = query

    add_cte(name, name)
    cte_sql = ",\n".join(f"{alias} AS (\n{query})" for alias, query in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
