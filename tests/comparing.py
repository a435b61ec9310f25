"""Helpers for comparing results as multisets of rows, with a floating-point tolerance."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, converting timestamps to naive UTC datetimes."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unmatched: {(actual_rows[len(expected_rows) :] + expected_rows[len(actual_rows) :])[:3]}"


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table.stem} AS FROM read_parquet('{table}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the result matches the query's columns, types and rows. The query must return at least one row."""
    actual = result.toArrow()
    expected = run_sql(statement, data_dir)
    assert expected.num_rows > 0
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of rows written by each shuffle in its plan."""
    df.collect()
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes.extend(
            node.children().apply(index) for index in range(node.children().size())
        )
    return counts


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-numeric values first, then by numbers rounded so that floating-point error does not reorder rows."""
    numbers = [value for value in row if isinstance(value, int | float)]
    non_numeric = [
        (
            value.isoformat()
            if isinstance(value, datetime)
            else "" if isinstance(value, int | float) else repr(value)
        )
        for value in row
    ]
    rounded = [
        (1, 0) if math.isnan(value) else (0, round(value + 1e-7 / 3, 6))
        for value in numbers
    ]
    return non_numeric, rounded, [value for value in numbers if isinstance(value, int)]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
