"""Helpers for comparing actual and expected rows, ignoring order and allowing a float tolerance."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from marlstone.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def is_close(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=2e-9)
    return actual == expected


def _sorted_rows(table: pa.Table) -> list[list]:
    float_indices = [
        i
        for i, field in enumerate(table.schema)
        if "double" in str(field.type) or "float" in str(field.type)
    ]
    non_float_indices = [i for i in range(table.num_columns) if i not in float_indices]
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: [
            (row[i] is not None, row[i]) for i in non_float_indices + float_indices
        ],
    )


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
