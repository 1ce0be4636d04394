"""Plain SQL equivalents of the queries, used to cross-check results on a second engine.

Each package stores them in its ``sql`` folder. They use the DuckDB dialect and read views named after the raw tables.
An optional first line ``-- uses: a, b`` declares dependencies on other statements.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def sql_files() -> dict[str, Path]:
    """Return the paths of all packaged SQL files, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql(name: str) -> str:
    """Return the named statement with its dependencies prepended as common table expressions (CTEs)."""
    files = sql_files()
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            header, sql = sql.split("\n", 1)
            for dependency in header.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
