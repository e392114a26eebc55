"""Reference implementations of the jobs in DuckDB SQL.

Each package keeps these statements in its `sql` folder. They use standard windows and joins and are not
optimized for scale, which makes them easy to read and an independent check on the Spark code.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named statement as a query that depends only on the input tables.

    Dependencies listed in `-- uses:` lines are prepended as common table expressions;
    `-- uses: a AS b` substitutes statement `a` for table `b`.
    """
    ctes: dict[str, str] = {}

    def add_cte(source: str, alias: str) -> None:
        if alias not in ctes:
            sql = _SQL_FILES[source].read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency.split()[0], dependency.split()[-1])
            ctes[alias] = sql

    add_cte(name, "result")
    return (
        "WITH "
        + ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
        + "\nSELECT * FROM result"
    )
