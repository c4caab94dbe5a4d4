"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from starbuild.crosscheck import build_reference_sql, with_shared_relations
from starbuild.sources.staging import SCHEMAS


def get_data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        return conn.sql(statement).to_arrow_table()


def query(data_dir: str, statement: str) -> list[tuple]:
    """Run a DuckDB statement, which may reference the shared relations, and return its rows."""
    return _to_tuples(run_sql(data_dir, with_shared_relations(statement)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC."""
    return sort_rows(_to_tuples(_normalize_types(df.toArrow())))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since they may have rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, job: Callable, data_dir: str) -> None:
    actual = _normalize_types(result.toArrow())
    expected = _normalize_types(run_sql(data_dir, build_reference_sql(job)))
    assert (
        actual.schema == expected.schema
    ), f"found {actual.schema}, expected {expected.schema}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def _normalize_types(table: pa.Table) -> pa.Table:
    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type):
            return pa.timestamp("us")
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))
