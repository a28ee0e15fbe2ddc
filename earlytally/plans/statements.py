"""Load the SQL equivalent of each job, written in DuckDB's dialect against views named after the input tables.

A statement declares its dependencies on other statements in a line starting with `-- uses:`.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_ROOT = Path(__file__).parent.parent
_USES_DIRECTIVE = "-- uses:"


def find_statement_files(*extra_folders: Path) -> dict[str, Path]:
    """Map statement names to the SQL files in the package and in `extra_folders`."""
    return {
        path.stem: path
        for folder in (_PACKAGE_ROOT, *extra_folders)
        for path in folder.rglob("*.sql")
    }


def load_statement(name: str, *extra_folders: Path) -> str:
    """Return `<name>.sql` as a self-contained query, with its dependencies inlined as CTEs."""
    files = find_statement_files(*extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8").strip()
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
