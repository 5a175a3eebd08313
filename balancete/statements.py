"""Reference SQL for the queries, in DuckDB's dialect, used to validate their results independently.

Each `sql/<name>.sql` file contains one SELECT. It reads the raw tables, or references another file's
result by that file's name.
"""

import re
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


def load_statements(*roots: Path) -> dict[str, str]:
    """Load every statement under `roots`, keyed by name, with its dependencies prepended as CTEs."""
    sql_by_name = {
        file.stem: file.read_text("utf-8")
        for root in roots
        for file in sorted(root.glob("**/sql/*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            table
            for table in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[name])
            if table in sql_by_name
        ]
        return list(
            dict.fromkeys(
                dep
                for table in direct_deps
                for dep in [*resolve_dependencies(table), table]
            )
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in [*resolve_dependencies(name), name]
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
