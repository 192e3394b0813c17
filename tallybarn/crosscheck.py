"""Reference SQL implementations of the jobs, for cross-checking results on a second engine (DuckDB).

The statements are stored in the ``sql`` directory next to the jobs. They favour clarity over scalability and read
the landed tables as views. A ``-- uses: a, b`` line declares other statements as dependencies that can be queried
like tables. A ``{{a}}`` placeholder inlines a statement as a subquery, which reads the tables in scope at that point.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("tallybarn.plans", "tallybarn.streaming")
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    resource_files = (
        file
        for package in _PACKAGES
        for file in files(package).joinpath("sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in resource_files
        if file.name.endswith(".sql")
    }


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statements()[cte_name]
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(
            cte_name,
            _PLACEHOLDER_PATTERN.sub(
                lambda match: f"({build_duckdb_sql(match[1])})", sql
            ),
        )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
