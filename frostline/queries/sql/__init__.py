"""DuckDB SQL reference implementations of the queries. The tests compare every query with its reference.

Each file is one SELECT over the snapshot's tables, with the default settings. It can reference other files by name,
like views, by declaring them as dependencies in a ``-- uses:`` line.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).parent


def list_statement_files(folders: Sequence[Path] = (SQL_DIR,)) -> dict[str, Path]:
    """Return the paths of the available SQL files, keyed by statement name."""
    return {
        file.stem: file for folder in folders for file in sorted(folder.glob("*.sql"))
    }


def build_statement(name: str, folders: Sequence[Path] = (SQL_DIR,)) -> str:
    """Build a self-contained SQL statement, with its transitive dependencies as CTEs."""
    files = list_statement_files(folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        ):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
