"""Helpers for collecting and comparing query results."""

import duckdb
import pytest

from funnelwright.plans.statements import get_sql_statement
from funnelwright.sources.schemas import SCHEMAS


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (
            (0, 0)
            if value is None
            else (1, round(value, 6) if isinstance(value, float) else value)
        )
        for value in row
    )


def in_order(records) -> list[tuple]:
    """Sort row tuples deterministically, nulls first."""
    return sorted(records, key=_row_sort_key)


def rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def values(df, column) -> list:
    """Collect one column's values, preserving the DataFrame's row order."""
    return df.select(column).toArrow().column(0).to_pylist()


def run_reference_sql(job, data_dir) -> tuple[list[str], list[tuple]]:
    """Run the job's SQL in DuckDB on the tables in ``data_dir`` and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(get_sql_statement(job))
        return list(result.columns), in_order(result.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, allowing a small tolerance for floating-point values."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_values = (
                (
                    pytest.approx(value, rel=1e-9, abs=1e-9)
                    if isinstance(value, float)
                    else value
                )
                for value in expected_row
            )
            assert actual_row == tuple(approx_values)
