"""Compare results with expected rows, or with a job's SQL specification run in DuckDB."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from mealmart import specifications


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def run_specification_sql(job_name: str, data_dir: str | Path) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(specifications.build_sql(job_name)).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(column.to_pylist() for column in result.columns), strict=True)
        )
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sorted(to_tuples(actual), key=_sort_key)
    expected = sorted(to_tuples(expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_meets_specification(
    result: DataFrame, job_name: str, data_dir: str | Path
) -> None:
    """Assert that the column names, types and rows match the job's SQL specification."""
    actual = result.toArrow()
    expected = run_specification_sql(job_name, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
