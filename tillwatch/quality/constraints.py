"""Declarative data tests: uniqueness, nulls, relationships, accepted values and ranges.

Spark doesn't enforce constraints, so they are validated after the write. Row-level tests share one aggregation
per table, which shuffles only the counts. Cross-row tests group only the column under test. Failures are counted
without joins, so even a heavily skewed foreign key is partially aggregated before the shuffle.
"""

from __future__ import annotations

import tomllib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from tillwatch.errors import ConstraintsViolated
from tillwatch.operators.skew import salted_join
from tillwatch.operators.totals import merge_summaries, union_by_name
from tillwatch.sources.tables import literal_table

TEST_KEY_COLUMNS = ("table_name", "column_name", "test_name")
_BUILT_IN_TESTS = (
    "unique",
    "not_null",
    "relationships",
    "accepted_values",
    "accepted_range",
)
_PER_VALUE_TESTS = ("unique", "relationships", "accepted_values")
_ROW_COUNT = "_row_count"


@dataclass(frozen=True)
class Constraint:
    """A data test on a single column. See `declared_tests.toml` for the tests and their arguments."""

    layer: str
    table_name: str
    column_name: str
    test_name: str
    argument: Any = True

    def __post_init__(self) -> None:
        if self.test_name not in _BUILT_IN_TESTS and not (
            isinstance(self.argument, dict) and "fails_when" in self.argument
        ):
            raise ValueError(
                f"{self.table_name}.{self.column_name}: test {self.test_name} needs `fails_when`"
            )

    @property
    def parent(self) -> tuple[str, str] | None:
        """The table and column referenced by a `relationships` test, or None for other tests."""
        return (
            tuple(self.argument.split(".", 1))
            if self.test_name == "relationships"
            else None
        )

    def suspect(self) -> Column:
        """Return a predicate matching the failing rows or, for cross-row tests, the candidate rows to check."""
        value = col(self.column_name)
        match self.test_name:
            case "unique" | "relationships":
                return value.isNotNull()
            case "not_null":
                return value.isNull()
            case "accepted_values":
                return ~value.isin(self.argument)
            case "accepted_range":
                return (value < self.argument.get("min")) | (
                    value > self.argument.get("max")
                )
            case _:
                return expr(self.argument["fails_when"])


def parse_constraints(toml_text: str) -> list[Constraint]:
    """Parse constraints from TOML, skipping any set to `false`."""
    return [
        Constraint(layer, table, column, test, argument)
        for layer, tables in tomllib.loads(toml_text).items()
        for table, columns in tables.items()
        for column, tests in columns.items()
        for test, argument in tests.items()
        if argument is not False
    ]


def load_constraints(
    *layers: str, extra: Sequence[Constraint] = ()
) -> list[Constraint]:
    """Return the bundled and `extra` constraints that belong to the given layers."""
    bundled = parse_constraints(
        files(__package__).joinpath("declared_tests.toml").read_text(encoding="utf-8")
    )
    return [
        constraint for constraint in (*bundled, *extra) if constraint.layer in layers
    ]


def get_required_tables(constraints: Sequence[Constraint]) -> list[str]:
    """Return the names of all tables that the constraints test or reference."""
    return sorted(
        {c.table_name for c in constraints}
        | {c.parent[0] for c in constraints if c.parent}
    )


def evaluate(
    constraints: Sequence[Constraint], tables: Mapping[str, DataFrame | None]
) -> DataFrame:
    """Return one row per test, with `failures`, `passed` and `rows_tested`. A table passed as None counts as empty.

    `failures` counts duplicated values for `unique`, distinct invalid values for `accepted_values`, and rows otherwise.
    """
    # Add a synthetic test that every row fails, to get each table's row count in the same pass.
    table_names = sorted({constraint.table_name for constraint in constraints})
    tests = [
        *constraints,
        *(
            Constraint("", table, "*", _ROW_COUNT, {"fails_when": "true"})
            for table in table_names
        ),
    ]
    available_tables = {
        name: tables[name]
        for name in get_required_tables(tests)
        if tables[name] is not None
    }
    failure_counts = union_by_name(
        _count_failures(dict(enumerate(tests)), available_tables)
    )
    test_metadata = literal_table(
        failure_counts.sparkSession,
        [
            (test_id, test.layer, test.table_name, test.column_name, test.test_name)
            for test_id, test in enumerate(tests)
        ],
        "number int, layer string, table_name string, column_name string, test_name string",
    )

    test_name = col("test_name")
    rows_tested = F.max(when(test_name == _ROW_COUNT, col("failures"))).over(
        Window.partitionBy("table_name")
    )
    return (
        merge_summaries(test_metadata, failure_counts, by=["number"])
        .withColumn("failures", zeroifnull("failures"))
        .withColumns({"passed": col("failures") == 0, "rows_tested": rows_tested})
        .filter(test_name != _ROW_COUNT)
        .sortWithinPartitions("number")
        .select("layer", *TEST_KEY_COLUMNS, "failures", "passed", "rows_tested")
    )


def _count_failures(
    tests: Mapping[int, Constraint], tables: Mapping[str, DataFrame]
) -> Iterator[DataFrame]:
    """Yield aggregated DataFrames with the `number` and `failures` of each test on the given tables."""
    for name, df in tables.items():
        counts = {}
        for test_id, test in tests.items():
            if test.table_name == name and test.test_name in _PER_VALUE_TESTS:
                yield _count_failures_by_value(test, tables).toDF(
                    "failures"
                ).withColumn("number", lit(test_id))
            elif test.table_name == name:
                counts[test_id] = count_if(test.suspect())
        if counts:
            counts_by_test = map_from_arrays(lit(list(counts)), array(*counts.values()))
            yield df.agg(counts_by_test.alias("counts")).select(
                explode("counts").alias("number", "failures")
            )


def _count_failures_by_value(
    test: Constraint, tables: Mapping[str, DataFrame]
) -> DataFrame:
    values = (
        tables[test.table_name]
        .filter(test.suspect())
        .select(col(test.column_name).alias("value"))
    )
    if test.test_name == "accepted_values":
        return values.agg(count_distinct("value"))
    if test.test_name == "unique":
        return values.groupBy("value").count().agg(count_if(col("count") > 1))
    table, column = test.parent
    parent_keys = (
        tables[table].select(col(column).alias("value"))
        if table in tables
        else values.limit(0)
    )
    all_keys = union_by_name([values, parent_keys.withColumn("parent", lit(True))])
    key_counts = all_keys.groupBy("value").agg(
        count("*").alias("rows"), count("parent").alias("parents")
    )
    return key_counts.filter("parents = 0").agg(F.sum("rows"))


def require_passed(results: DataFrame) -> None:
    """Raise ConstraintsViolated if any test in the results of `evaluate` failed."""
    failed = results.filter(~col("passed")).select(*TEST_KEY_COLUMNS).collect()
    if failed:
        names = ", ".join(f"{test}({table}.{column})" for table, column, test in failed)
        raise ConstraintsViolated(f"failed tests: {names}", len(failed))


def find_violations(
    constraints: Sequence[Constraint],
    tables: Mapping[str, DataFrame],
    id_columns: Mapping[str, str],
) -> DataFrame:
    """Return one row per test and failing row. `id_columns` maps each table to its row identifier column."""

    def build_test_key(constraint: Constraint) -> list[Column]:
        return [lit(getattr(constraint, name)).alias(name) for name in TEST_KEY_COLUMNS]

    violations = []
    for table in sorted({constraint.table_name for constraint in constraints}):
        df = tables[table]
        row_id = col(id_columns[table]).alias("row_id")
        row_level_tests = []
        for constraint in (c for c in constraints if c.table_name == table):
            if constraint.test_name in ("unique", "relationships"):
                candidates = df.filter(constraint.suspect()).select(
                    row_id, col(constraint.column_name).alias("value")
                )
                violations.append(
                    _find_cross_row_violations(constraint, candidates, tables).select(
                        *build_test_key(constraint), "row_id"
                    )
                )
            else:
                row_level_tests.append(
                    when(constraint.suspect(), struct(*build_test_key(constraint)))
                )
        if row_level_tests:
            row_results = df.select(
                explode(array(*row_level_tests)).alias("test"), row_id
            )
            violations.append(
                row_results.filter(isnotnull("test")).select("test.*", "row_id")
            )
    return union_by_name(violations)


def _find_cross_row_violations(
    constraint: Constraint, candidates: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    if constraint.parent:
        table, column = constraint.parent
        parent_keys = tables[table].select(col(column).alias("value")).distinct()
        return salted_join(
            candidates, parent_keys, "value", spread_by="row_id", how="left_anti"
        )
    duplicate_values = candidates.groupBy("value").count().filter(col("count") > 1)
    return salted_join(
        candidates, duplicate_values, "value", spread_by="row_id", how="left_semi"
    )
