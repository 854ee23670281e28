"""Helpers for comparing Spark results with DuckDB SQL results over the same Parquet tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from diurnal.queries.tables import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir, f"{table_name}.parquet"))
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles are compared with a tolerance."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _layout(actual.schema) == _layout(
        expected.schema
    ), f"{_layout(actual.schema)} != {_layout(expected.schema)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _layout(schema: pa.Schema) -> list[str]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {format_type(data_type.value_type)}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [f"{field.name}: {format_type(field.type)}" for field in schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
