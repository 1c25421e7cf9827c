"""DuckDB reference SQL for validating query results, written for clarity rather than scale.

Each `<query>.sql` defines one query, which may reference the input tables and any CTE in `steps/`.
"""

import re
from importlib.resources import files

SQL_FOLDER = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    return prepend_ctes((SQL_FOLDER / f"{name}.sql").read_text("utf-8"))


def prepend_ctes(query: str) -> str:
    """Make a query self-contained by prepending the CTEs it references, in dependency order."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            file = SQL_FOLDER / "steps" / f"{name}.sql"
            if name not in ctes and file.is_file():
                cte_sql = file.read_text("utf-8")
                collect_ctes(cte_sql)
                ctes[name] = cte_sql

    collect_ctes(query)
    definitions = ",\n".join(
        f"{name} AS (\n{cte_sql})" for name, cte_sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})" if ctes else query
