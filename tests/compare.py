"""Helpers for querying a data folder with DuckDB and comparing tables regardless of row order."""

import math
import re
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from clickmart.statements import completed


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a self-contained SQL statement against the tables in a data folder."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def select(sql: str, data_dir: str, uses: str | None = None) -> pa.Table:
    """Run a test query, which may reference the library statements named in ``uses``."""
    return run_sql(completed(f"-- uses: {uses}\n{sql}") if uses else sql, data_dir)


def collect_records(df: DataFrame) -> list[dict]:
    """Return a DataFrame's rows as dicts. Unlike ``collect``, this keeps timestamps in UTC."""
    return df.toArrow().to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows, in any row order. Doubles may differ by 1e-9."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and base types, ignoring time zones and list element fields."""
    return [
        (field.name, re.split(r"[<\[]", str(field.type))[0]) for field in table.schema
    ]


def _comparable_values(column: pa.ChunkedArray) -> list:
    """Return values with timestamps as strings, since a window may start before Python's year 1."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.timestamp("us")).cast(pa.string())
    return column.to_pylist()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return (
            repr(non_floats),
            [f"{value:.6e}" for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted(
        zip(*map(_comparable_values, table.columns), strict=True), key=sort_key
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
