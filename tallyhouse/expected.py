"""Reference implementations of the queries in plain DuckDB SQL, used as expected results in tests.

Each statement is a file in the `sql` folder next to its query. It references raw tables by name
and another statement's result as `$name`. `$(name)` inlines that statement as a subquery, so it is
re-evaluated in a scope where raw table names may be shadowed. The SQL favors clarity over speed.
"""

from __future__ import annotations

import re
from pathlib import Path

REFERENCE_PATTERN = re.compile(r"\$(\w+)")
RERUN_PATTERN = re.compile(r"\$\((\w+)\)")


def load_expected_sql(name: str, *extra_roots: Path) -> str:
    """Load statement `name` and its dependencies as CTEs, from this package or `extra_roots`."""
    roots = (Path(__file__).parent, *extra_roots)
    sql_files = {path.stem: path for root in roots for path in root.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for dependency in REFERENCE_PATTERN.findall(sql):
                add_cte(dependency)
            sql = REFERENCE_PATTERN.sub(r"\1", sql)
            ctes[cte_name] = RERUN_PATTERN.sub(
                lambda match: f"({load_expected_sql(match[1], *extra_roots)})", sql
            )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
