"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

``sql/<name>.sql`` defines a query's expected result, and the tests compare the Spark output against it. Each file
declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def build_query_sql(name: str, *extra_folders: Path) -> str:
    """Build a self-contained SQL statement over the input tables, with all dependencies inlined as CTEs."""
    sql_files = {
        path.stem: path
        for folder in (SQL_FOLDER, *extra_folders)
        for path in folder.glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[cte_name].read_text(encoding="utf-8")
        for line in re.findall("^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
