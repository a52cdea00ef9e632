"""Reference SQL queries that define each job's expected output, for validation with DuckDB.

Each package stores them in its `sql` folder, one relation per file. They favor obvious correctness over
performance. A file declares its dependencies in a line such as `-- uses: a, b`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    return sorted(_find_sql_files())


def sql_for(name: str) -> str:
    """Build a relation's query, with its dependencies as CTEs, over views named after the stored tables."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = _find_sql_files()[relation].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(relation, sql)

    add_cte(name)
    clauses = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{sql})" for relation, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
