"""Helpers for comparing results, ignoring row order and floating-point rounding error."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.plans.sql import get_sql_statement
from tillwatch.schemas import LANDED_SCHEMAS
from tillwatch.sources.landing import landed_path


def run_duckdb_query(name: str, data_dir: str) -> pa.Table:
    """Run the named query in DuckDB against the landed tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in LANDED_SCHEMAS:
            if table in get_sql_statement(name):
                path = Path(landed_path(data_dir, table))
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(get_sql_statement(name)).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    return sort_rows(
        zip(
            *[column.to_pylist() for column in _to_normalised_arrow(result).columns],
            strict=True,
        )
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows that may contain nulls and NaN, comparing non-float values first."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:5]} against {expected_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same schema and rows."""
    actual = _to_normalised_arrow(actual)
    expected = _to_normalised_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ndiffers from\n{expected.schema}"
    assert_rows_equal(actual, collect_sorted_rows(expected))


def _to_normalised_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes, strict=True)))


def _values_match(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(value) and math.isnan(other)
        )
    return value == other
