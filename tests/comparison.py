"""Compare a job's output with the result of a SQL statement run in DuckDB."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeledger.definitions import load_definitions
from wakeledger.sources.schemas import TABLES

RELATIVE_TOLERANCE = 1e-9


def run_sql(statement: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, folder: str) -> list[dict]:
    """Run a SQL definition and return its rows as dicts, for assertions in plain Python."""
    return run_sql(load_definitions()[name], folder).to_pylist()


def _normalize_and_sort(data: DataFrame | pa.Table) -> pa.Table:
    """Cast timestamps to timezone-naive UTC and sort the rows, by non-float columns first."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    normalized = table.cast(pa.schema(zip(table.column_names, types)))
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return normalized.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    actual_table = _normalize_and_sort(actual)
    expected_table = _normalize_and_sort(expected)
    assert list(actual_table.schema) == list(expected_table.schema)
    assert actual_table.num_rows == expected_table.num_rows
    for name, left, right in zip(
        actual_table.column_names, actual_table.columns, expected_table.columns
    ):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(
                left, right, rtol=RELATIVE_TOLERANCE, err_msg=name
            )
        elif not left.equals(right):
            row_index = next(
                i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]
            )
            assert (
                actual_table.slice(row_index, 1).to_pylist()
                == expected_table.slice(row_index, 1).to_pylist()
            )
