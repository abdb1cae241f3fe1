"""DuckDB SQL reference implementations of the entry points, used to test the Spark jobs.

``sql/<name>.sql`` reads the raw tables as views of the same name. It may also reference the
shared CTEs in ``sql/shared``, such as ``cleaned_stays``, by file stem.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def names() -> list[str]:
    """List the entry points that have a reference query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a single SQL statement for the entry point, prepending the shared CTEs it depends on."""
    query = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})"
        for cte_name, cte_sql in _resolve_ctes(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_ctes(sql: str) -> dict[str, str]:
    """Recursively collect the shared CTEs referenced by the SQL, in dependency order."""
    ctes = {}
    for path in sorted((_SQL_DIR / "shared").glob("*.sql")):
        if re.search(rf"\b{path.stem}\b", sql):
            cte_sql = path.read_text(encoding="utf-8")
            ctes |= _resolve_ctes(cte_sql) | {path.stem: cte_sql}
    return ctes
