"""Reference SQL definitions of the job outputs, for DuckDB to run against the input tables.

Each job that can be expressed in SQL has a file of the same name in the ``sql`` folder next to its
code. The queries expand every row and then aggregate, whereas the jobs pre-aggregate the factors,
so they serve as an independent check. A first line such as ``-- uses: zone_hours, engine_power``
declares the other files that a query reads as tables.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SQL_DIRS = (_PACKAGE_DIR / "plans" / "sql", _PACKAGE_DIR / "streaming" / "sql")


def load_definitions() -> dict[str, str]:
    """Return all queries keyed by name, each with its dependencies inlined as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for folder in _SQL_DIRS
        for path in sorted(folder.glob("*.sql"))
    }

    def resolve_ctes(name: str) -> list[str]:
        deps = re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql_by_name[name], re.M))
        )
        return list(
            dict.fromkeys([*(cte for dep in deps for cte in resolve_ctes(dep)), name])
        )

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})" for cte in resolve_ctes(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_by_name}
