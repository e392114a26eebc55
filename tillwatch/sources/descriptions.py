"""Table and column descriptions, and views that expose them as SQL comments."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame


class Descriptions:
    """Descriptions loaded from `descriptions.toml`, extended or overridden by `extra` TOML in the same format."""

    def __init__(self, extra: str = "") -> None:
        self._sections = tomllib.loads(
            files(__package__).joinpath("descriptions.toml").read_text(encoding="utf-8")
        )
        for name, section in tomllib.loads(extra).items():
            existing = self._sections.get(name, {})
            self._sections[name] = (
                existing
                | section
                | {"columns": existing.get("columns", {}) | section.get("columns", {})}
            )

    def tables(self) -> list[str]:
        """List the tables that are assigned to a layer."""
        return [name for name in self._sections if self.layer(name)]

    def layer(self, table: str) -> str | None:
        """Return the table's layer: source, staging or mart."""
        return self._sections.get(table, {}).get("layer")

    def of_table(self, table: str) -> str | None:
        """Return the table's description."""
        return self._sections.get(table, {}).get("description")

    def of_column(self, table: str, column: str) -> str | None:
        """Return the column's description for this table, falling back to the shared `all` section."""
        table_columns, shared_columns = (
            self._sections.get(name, {}).get("columns", {}) for name in (table, "all")
        )
        return table_columns.get(column, shared_columns.get(column))

    def view_header(self, table: str, columns: Sequence[str]) -> str:
        """Build the column list and COMMENT clauses that follow the view name in CREATE VIEW."""
        column_list = ", ".join(
            quoted(name) + _comment_clause(self.of_column(table, name))
            for name in columns
        )
        return f"({column_list}){_comment_clause(self.of_table(table))}"

    def expose(self, table: str, df: DataFrame) -> None:
        """Register `df` as a temp view with comments. Spark keeps view-level comments only on permanent views."""
        df.createOrReplaceTempView(f"_{table}_rows")
        header = self.view_header(table, df.columns)
        df.sparkSession.sql(
            f"CREATE OR REPLACE TEMP VIEW {table} {header} AS SELECT * FROM _{table}_rows"
        )


def quoted(name: str) -> str:
    """Escape and backtick-quote a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _comment_clause(text: str | None) -> str:
    return (
        " COMMENT '{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
        if text
        else ""
    )
