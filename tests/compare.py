"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import io
import math
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from spellclock.sources.schemas import TABLE_SCHEMAS


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, in a sort order that is robust to floating-point noise."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = collect_sorted_rows(actual)
    expected = (
        sorted(expected, key=_row_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that `actual` has the same columns, types and rows as the DuckDB query result."""
    expected = open_tables(data_dir).sql(sql).to_arrow_table()
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_same_rows(actual, expected)


def plan_of(result: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        result.explain(mode)
    return buffer.getvalue()


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _row_sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        round(value, 9) for value in row if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-12)
    return got == wanted
